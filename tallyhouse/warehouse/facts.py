"""Validate and deduplicate staged rows to build fact tables.

The ``new_*`` functions return the rows to insert into an existing star schema. The other builders
derive facts directly from the sources, so analyses can run without a persisted warehouse. Their
output matches a single load into an empty warehouse, with names in place of surrogate keys.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import flag_to_boolean, is_trimmed
from tallyhouse.operators.joins import lookup_keys, semi_join
from tallyhouse.operators.keyed import deduplicate_by_key, get_rows_to_insert
from tallyhouse.plans.lookups import Lookup, lookup_join

RETAIL_KEY = ["date", "store_id", "product_id"]
MARKETPLACE_KEY = ["transaction_id"]
CAMPAIGN_KEY = [
    "campaign_id",
    "start_date",
    "end_date",
    "duration_days",
    "total_budget",
]

_NAME_COLUMNS = {
    "category": "category_name",
    "region": "region_name",
    "payment_method": "payment_method_name",
}

Dimensions = Mapping[str, DataFrame | Lookup]


def new_retail_facts(
    existing: DataFrame, retail: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return one fact per new (date, store, product) key with a known category and region."""
    new_facts = get_rows_to_insert(
        existing, lookup_keys(retail, dimensions), RETAIL_KEY
    )
    return new_facts.withColumn(
        "holiday_promotion", flag_to_boolean("holiday_promotion")
    )


def new_marketplace_facts(
    existing: DataFrame, marketplace: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return one fact per new transaction with a known category, region and payment method."""
    return get_rows_to_insert(
        existing, lookup_keys(marketplace, dimensions), MARKETPLACE_KEY
    )


def new_campaign_facts(existing: DataFrame, advertising: DataFrame) -> DataFrame:
    """Return distinct campaign periods and budgets not yet loaded, without validating them."""
    return get_rows_to_insert(existing, advertising.select(*CAMPAIGN_KEY), CAMPAIGN_KEY)


def has_loadable_names() -> Column:
    """Check for a non-null category and an unpadded region, as stored region names are trimmed."""
    return F.col("category").isNotNull() & is_trimmed("region")


def loadable_transactions(
    marketplace: DataFrame, categories: DataFrame | Lookup
) -> DataFrame:
    """Return marketplace rows that would pass all dimension lookups, given retail's categories."""
    valid_rows = marketplace.filter(
        has_loadable_names() & F.col("payment_method").isNotNull()
    )
    return lookup_join(valid_rows, categories, ["category"], "left_semi")


def retail_facts(retail: DataFrame, through: str | None = None) -> DataFrame:
    """Return retail facts with the source columns up to ``through`` (see ``lowest_per_key``)."""
    facts = lowest_per_key(retail.filter(has_loadable_names()), RETAIL_KEY, through)
    if "holiday_promotion" in facts.columns:
        facts = facts.withColumn(
            "holiday_promotion", flag_to_boolean("holiday_promotion")
        )
    return facts.withColumnsRenamed(_NAME_COLUMNS)


def marketplace_facts(
    marketplace: DataFrame, retail: DataFrame, through: str | None = None
) -> DataFrame:
    """Return marketplace facts with the source columns up to and including ``through``."""
    valid_rows = loadable_transactions(
        marketplace, retail.select("category").distinct()
    )
    return lowest_per_key(valid_rows, MARKETPLACE_KEY, through).withColumnsRenamed(
        _NAME_COLUMNS
    )


def campaign_facts(advertising: DataFrame, retail: DataFrame) -> DataFrame:
    """Return the periods, budgets, name and category of each campaign in a retail category."""
    matched = semi_join(
        advertising.select("campaign_id", "name", "category"), retail, ["category"]
    )
    campaigns = deduplicate_by_key(matched, ["campaign_id"])
    campaigns = campaigns.toDF("campaign_id", "campaign_name", "category_name")
    return lookup_join(
        advertising.select(*CAMPAIGN_KEY).distinct(), campaigns, ["campaign_id"]
    )


def lowest_per_key(
    rows: DataFrame, keys: Sequence[str], through: str | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts first by the other columns in schema order.

    If ``through`` is set, the columns after it are pruned. They only break ties between rows that
    match on all earlier columns, so this shrinks the scan and shuffle without changing any value.
    """
    if through is not None:
        rows = rows.select(*rows.columns[: rows.columns.index(through) + 1])
    return deduplicate_by_key(rows, keys)
