"""Tests for the partner sales load and the stock table's constraint enforcement."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.partner.sales import (
    PartnerSales,
    build_partner_product_lookup,
    validate_batches,
)
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.stock import sql
from tallyhouse.stock.levels import (
    COLUMNS,
    StockLevels,
    read_stock_constraints,
    stock_constraints,
)
from tests.builders import day, rows_to_dicts
from tests.compare import assert_matches_sql, assert_rows_equal


@pytest.fixture
def master(dataset):
    rows = [
        (10, "shared", None),
        (20, "shared", None),
        (1, "a", 10),
        (1, "b", 20),
        (2, "a", 99),
    ]
    return dataset(
        "product_master", *rows_to_dicts("id tenant cross_project_id", *rows)
    )


@pytest.fixture
def skus(dataset):
    rows = [
        (1, 8, "one", "a"),
        (1, 8, "both", "a"),
        (1, 8, "both", "b"),
        (2, 8, "lost", "a"),
    ]
    return dataset(
        "channel_skus",
        *rows_to_dicts("product_id channel_id sku tenant", *rows, rows[0]),
    )


def line(batch_id, sku, revenue=None, date="2024-03-01"):
    return {
        "batch_id": batch_id,
        "date": date,
        "ga_sku": sku,
        "revenue_in_shop_price": revenue,
    }


def test_lengths_are_counted_in_code_points(dataset):
    lines_df = dataset("partner_batch", line(1, "😀" * 100), line(2, "x" * 100 + " "))
    assert_rows_equal(
        validate_batches(lines_df).select("batch_id", "accepted"),
        [(1, True), (2, False)],
    )


def test_later_batches_take_precedence_and_reruns_are_idempotent(
    spark, dataset, skus, master, tmp_path
):
    sales = PartnerSales(spark, f"{tmp_path}/sales", f"{tmp_path}/rejects")
    product_lookup = build_partner_product_lookup(skus, master)
    later_df = dataset(
        "partner_batch",
        line(2, "one", "0.005"),
        line(2, "one", "0.005"),
        line(2, "lost"),
        line(3, "one", 500),
        line(3, "unknown", date=None),
    )
    earlier_df = dataset("partner_batch", line(1, "both", 7), line(1, None))
    load_counts = [
        list(sales.load(batch_df, product_lookup).values())
        for batch_df in (later_df, earlier_df, later_df)
    ]
    assert load_counts == [[1, 0, 1], [1, 0, 1], [0, 0, 0]]
    assert sales.table.manifest().writes == 2
    totals_df = sales.read().select("product_id", "revenue_in_shop_price", "amount")
    assert_rows_equal(totals_df, [(10, Decimal("0.02"), None), (20, 7, None)])
    assert_rows_equal(
        sales.read_rejects().select("batch_id", "ga_sku"), [(2, "lost"), (1, None)]
    )


def test_incremental_stock_loads_match_full_load(spark, rough_dir, tmp_path):
    stock_df = read_dataset(spark, rough_dir, "stock_levels")
    stock = StockLevels(spark, str(tmp_path))
    constraints = read_stock_constraints(spark, rough_dir)
    for bucket in range(2):
        stock.load(
            stock_df.filter(F.pmod(F.xxhash64(*COLUMNS), F.lit(2)) == bucket),
            constraints,
        )
    assert stock.load(stock_df, constraints) == {
        "inserted": 0,
        "changed": 0,
        "refused": 0,
    }
    assert_matches_sql(stock.read(), sql.STOCK_LEVELS_LOAD, rough_dir)
    assert_matches_sql(stock.read_refused(), sql.STOCK_LEVELS_REFUSED, rough_dir)
    (rejected_count,) = stock.read_refused().groupBy().sum("copies").first()
    assert stock.read().count() + rejected_count == stock_df.count()


def test_late_arriving_stock_row_replaces_existing_row_if_it_sorts_first(
    spark, dataset, skus, master, tmp_path
):
    def build_batch(*rows):
        return dataset("stock_levels", *[dict(zip(COLUMNS, row)) for row in rows])

    stock = StockLevels(spark, str(tmp_path))
    constraints = stock_constraints(master, skus)
    stock.load(
        build_batch(
            (5, "2024-03-02", 10, 8, 1, "Main"), (6, "2024-03-02", 10, 8, 1, "Annex")
        ),
        constraints,
    )
    late_df = build_batch(
        (5, "2024-02-01", 10, 8, 1, "Main"),
        (6, "2024-03-09", 10, 8, 1, "Annex"),
        (2, "2024-03-02", 1, 8, 1, "Main"),
        (3, "2024-03-02", 20, 8, -4, ""),
    )
    assert stock.load(late_df, constraints) == {
        "inserted": 2,
        "changed": 1,
        "refused": 3,
    }
    expected_dates = [
        (5, day("2024-02-01")),
        (6, day("2024-03-02")),
        (3, day("2024-03-02")),
    ]
    assert_rows_equal(stock.read().select("id", "last_updated_date"), expected_dates)
    expected_reasons = [
        (5, "primary_key"),
        (6, "primary_key"),
        (2, "foreign_key:product_id"),
    ]
    assert_rows_equal(stock.read_refused().select("id", "reason"), expected_reasons)
