"""Map the platform's product IDs to each project's SKUs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.filters import drop_null_keys
from tallyhouse.operators.joins import enrich_left
from tallyhouse.operators.sets import count_copies
from tallyhouse.plans.concurrency import memoize
from tallyhouse.plans.lookups import Lookup, lookup_join
from tallyhouse.seller.settings import SellerSettings

PRODUCT_KEY = ["project", "product_id"]

NOT_IN_CATALOG = "not_in_catalog"
NO_SKU = "no_sku"
NO_NAME = "no_name"


def add_product_sku(catalog: DataFrame, settings: SellerSettings) -> DataFrame:
    """Derive ``product_sku`` from ``barcode`` or ``mp_sku``, as configured for each project."""
    sku = F.when(settings.uses_barcodes(), F.col("barcode")).otherwise(F.col("mp_sku"))
    return catalog.select(
        "project",
        F.col("mp_id").alias("product_id"),
        sku.alias("product_sku"),
        "product_name",
    )


class Catalog:
    """Seller catalog lookups, built once and shared by all reports that join to them."""

    def __init__(self, catalog: DataFrame, settings: SellerSettings):
        listings = drop_null_keys(add_product_sku(catalog, settings), PRODUCT_KEY)
        self._listings = memoize(
            lambda: Lookup(count_copies(drop_null_keys(listings, ["product_sku"])))
        )
        self._products = memoize(lambda: Lookup(_product_status(listings)))

    def attach_skus(self, df: DataFrame, *, costly_rows: bool = False) -> DataFrame:
        """Join each row to every listing of its product that has a SKU.

        Identical listings are collapsed into one row with a ``copies`` count, which avoids join
        fan-out when a frequently ordered product has many duplicate listings.
        """
        return lookup_join(df, self._listings(), PRODUCT_KEY, costly_rows=costly_rows)

    def attach_reason(self, df: DataFrame, *, needs_name: bool = False) -> DataFrame:
        """Add a reject ``reason`` for rows missing a SKU or a required name; null otherwise."""
        reason = F.when(F.col("_has_sku").isNull(), NOT_IN_CATALOG).when(
            ~F.col("_has_sku"), NO_SKU
        )
        if needs_name:
            reason = reason.when(F.col("_lacks_name"), NO_NAME)
        enriched = enrich_left(df, self._products(), PRODUCT_KEY)
        return enriched.select(*df.columns, reason.alias("reason"))


def _product_status(listings: DataFrame) -> DataFrame:
    has_sku = F.col("product_sku").isNotNull()
    return listings.groupBy(*PRODUCT_KEY).agg(
        F.bool_or(has_sku).alias("_has_sku"),
        F.bool_or(has_sku & F.col("product_name").isNull()).alias("_lacks_name"),
    )
