"""Tests for the seller feeds. All API responses, including the malformed ones, are synthetic."""

import json

import pytest

from tallyhouse.functions.dates import ReportWindow
from tallyhouse.seller import pages, sql
from tallyhouse.seller.catalog import Catalog
from tallyhouse.seller.daily import run_daily
from tallyhouse.seller.feeds import OrdersFeed, SalesFeed
from tallyhouse.seller.page_store import PageStore
from tallyhouse.seller.queries import SETTINGS
from tallyhouse.seller.settings import SellerSettings
from tallyhouse.seller.store import SellerStore
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.table import Table
from tests.builders import EDGE_CASE_STRINGS, day, parse_timestamp, rows_to_dicts
from tests.compare import assert_matches_sql, assert_rows_equal, sorted_rows

DEFAULT_SETTINGS = SellerSettings()
TODAY, ORDERED = "2024-03-10", "2024-03-05"


@pytest.fixture
def catalog(dataset):
    products = [(1, "A", "Kite"), (2, None, "Top"), (3, "C", None)]
    listings = rows_to_dicts("mp_id mp_sku product_name", *products)
    rows = [
        {"project": project} | listing
        for project in ("p1", "p2")
        for listing in listings
    ]
    return Catalog(dataset("seller_catalog", *rows), DEFAULT_SETTINGS)


@pytest.fixture
def orders(dataset, catalog):
    def build_feed(*rows):
        report_df = dataset(
            "orders_report",
            *rows_to_dicts("project run_date nm_id dt orders_count", *rows),
        )
        return OrdersFeed(report_df, catalog, DEFAULT_SETTINGS)

    return build_feed


def page(endpoint, body, project="p1", requested_skus=None):
    return {
        "project": project,
        "run_date": TODAY,
        "endpoint": endpoint,
        "requested_skus": requested_skus,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def test_incremental_runs_with_rerun_match_full_run(spark, small_dir, tmp_path):
    report_df = read_dataset(spark, small_dir, "sales_report")
    run_dates = [
        run_date for (run_date,) in sorted_rows(report_df.select("run_date").distinct())
    ]
    for batch_dates in (run_dates[:5], run_dates[5:]):
        store = run_daily(spark, small_dir, str(tmp_path), SETTINGS, batch_dates)
    snapshots = {
        name: store.read(name) for name in ("orders_rejects", "orders_duplicates")
    }
    run_daily(spark, small_dir, str(tmp_path), SETTINGS, run_dates[2:6])

    assert_matches_sql(store.read_figures(OrdersFeed), sql.ORDERS_FEED_LOAD, small_dir)
    assert_matches_sql(store.read_figures(SalesFeed), sql.SALES_FEED_LOAD, small_dir)
    assert_matches_sql(store.read("delivery_log"), sql.SELLER_DAILY_RUN, small_dir)
    assert_matches_sql(store.read("unknown_skus"), sql.UNKNOWN_SKU_ORDERS, small_dir)
    assert_matches_sql(store.read_orders_reports(), sql.ORDERS_REPORT_EXPORT, small_dir)
    for name, snapshot_df in snapshots.items():
        assert_rows_equal(store.read(name), snapshot_df)


def test_duplicate_key_skips_only_affected_delivery_until_resent(
    spark, orders, tmp_path
):
    store = SellerStore(spark, str(tmp_path), DEFAULT_SETTINGS)
    row = ("p1", TODAY, 1, ORDERED, 7)
    store.load(orders(row, row, ("p1", "2024-03-09", 1, ORDERED, 5), ("p2", *row[1:])))
    columns = ["project_name", "orders_amount"]
    assert_rows_equal(
        store.read_figures(OrdersFeed).select(*columns), [("p1", 5), ("p2", 7)]
    )
    assert store.read("orders_duplicates").count() == 2

    store.load(orders((*row[:-1], None), ("p2", "2024-03-08", 1, ORDERED, 1)))
    assert_rows_equal(
        store.read_figures(OrdersFeed).select(*columns), [("p1", None), ("p2", 7)]
    )
    assert store.read("orders_duplicates").count() == 0


def test_delivery_without_catalog_matches_clears_project_report(
    spark, orders, tmp_path
):
    store = SellerStore(spark, str(tmp_path), DEFAULT_SETTINGS)
    store.publish_orders_reports(
        orders(*[(p, "2024-03-09", 1, ORDERED, 5) for p in ("p1", "p2")])
    )
    store.publish_orders_reports(orders(("p1", TODAY, 99, ORDERED, 5)))
    assert_rows_equal(
        store.read_orders_reports().select("project", "product_sku"), [("p2", "A")]
    )
    header = (
        "order_date,product_sku,orders_amount,orders_revenue,sales_amount,sales_revenue"
    )
    assert {file.read_text().splitlines()[0] for file in tmp_path.rglob("*.csv")} == {
        header
    }
    assert spark.read.csv(f"{tmp_path}/orders_report", header=True).count() == 1


def test_reports_support_special_characters_in_project_names(spark, dataset, tmp_path):
    projects = [*EDGE_CASE_STRINGS, "a*b/c=d+e~"]
    listings = [{"project": name, "mp_id": 1, "mp_sku": "A"} for name in projects]
    rows = rows_to_dicts(
        "project run_date nm_id dt", *[(name, TODAY, 1, ORDERED) for name in projects]
    )
    catalog = Catalog(dataset("seller_catalog", *listings), DEFAULT_SETTINGS)
    store = SellerStore(spark, str(tmp_path), DEFAULT_SETTINGS)
    for _ in range(2):
        store.publish_orders_reports(
            OrdersFeed(dataset("orders_report", *rows), catalog, DEFAULT_SETTINGS)
        )
    assert_rows_equal(
        store.read_orders_reports().select("project"), [(name,) for name in projects]
    )


def test_delivery_log_reattributes_insert_to_late_arriving_delivery(
    spark, orders, tmp_path
):
    store = SellerStore(spark, str(tmp_path), DEFAULT_SETTINGS)
    log_snapshots = []
    for run_date, products in ((TODAY, [1, 3]), ("2024-03-09", [1]), (TODAY, [1, 3])):
        feed = orders(*[("p1", run_date, product, ORDERED, 5) for product in products])
        store.load(feed)
        store.log_deliveries([feed])
        log_snapshots.append(
            store.read("delivery_log").select(
                "run_date", "inserted_rows", "updated_rows"
            )
        )
    for log_df in log_snapshots[1:]:
        assert_rows_equal(log_df, [(day("2024-03-09"), 1, 0), (day(TODAY), 1, 1)])


def test_rejected_orders_include_reason(orders):
    rows = [(1, ORDERED), (1, TODAY), (1, None), (2, ORDERED), (None, ORDERED)]
    feed = orders(*[("p1", TODAY, *row, n) for n, row in enumerate(rows)])
    expected = [
        (1, "outside_window"),
        (2, "outside_window"),
        (3, "no_sku"),
        (4, "not_in_catalog"),
    ]
    assert_rows_equal(feed.rejects().select("orders_amount", "reason"), expected)


def test_unsold_lines_are_rejected_with_zero_sale_cost(dataset, catalog, either_size):
    lines = rows_to_dicts(
        "product_id sale_date", (1, ORDERED), (1, None), (3, ORDERED), (9, ORDERED)
    )
    common_fields = {"project": "p1", "run_date": TODAY, "order_cost": 10}
    feed = SalesFeed(
        dataset("sales_report", *[common_fields | line for line in lines]),
        catalog,
        DEFAULT_SETTINGS,
    )
    expected = [("unsold", 0), ("no_name", 10), ("not_in_catalog", 10)]
    assert_rows_equal(feed.rejects().select("reason", "sale_cost"), expected)
    assert_rows_equal(
        feed.offered().select("product_sku", *feed.measures), [("A", 0, 10)]
    )


def test_unparseable_catalog_pages_are_counted_and_skipped(dataset, caplog):
    valid_body = {"result": [{"sku": 2**53 + 1, "barcode": "007", "name": None}, None]}
    bodies = [valid_body, json.dumps(valid_body)[:-1], None, {"message": "busy"}]
    raw_df = dataset("api_pages", *[page("products", body) for body in bodies])
    products_df = pages.extract_product_catalog(pages.read_endpoint(raw_df, "products"))
    expected = [("9007199254740993", "007", None, None), (None,) * 4]
    assert_rows_equal(products_df.drop("project", "run_date"), expected)
    assert "2 unreadable pages and 1 without items" in caplog.text


def test_postings_report_respects_window_parameters(dataset):
    timestamps = [
        "2024-03-09T20:59:59Z",
        "2024-03-09T21:00:00Z",
        "2024-03-08T12:00",
        "pending",
    ]
    raw_df = dataset(
        "api_pages", page("postings_fbs", "\n".join(["processed_at", *timestamps]))
    )
    moscow_time_df = pages.postings_report(raw_df).select("processed_at")
    assert_rows_equal(
        moscow_time_df,
        [
            (parse_timestamp("2024-03-09T23:59:59"),),
            (parse_timestamp("2024-03-08T15:00"),),
        ],
    )
    single_day_df = pages.postings_report(
        raw_df, ReportWindow(offset=2, period=0, zone="UTC")
    )
    assert_rows_equal(
        single_day_df.select("processed_at"), [(parse_timestamp("2024-03-08T12:00"),)]
    )


def test_all_invalid_stock_calls_are_reported(spark, dataset, caplog, tmp_path):
    item = {"sku": 7, "offer_id": "A", "available_stock_count": 2}
    raw_df = dataset(
        "api_pages",
        page("stocks", {"items": [item, item, {**item, "sku": 8}]}, "good", ["-8"]),
        page("stocks", None, "good", ["007", "7"]),
        *[
            page("stocks", {"items": [item]}, f"no ids {n}", [" 7", "0", None])
            for n in range(150)
        ],
        *[
            page("stocks", {"items": [item | {field: None}]}, f"no {field}", ["7"])
            for field in item
        ],
    )
    amounts = {"good": 4, "no available_stock_count": 0}
    expected = [
        (project, day(TODAY), "A", amount, "OZ") for project, amount in amounts.items()
    ]
    assert_rows_equal(pages.extract_stock(raw_df, str(tmp_path)), expected)
    assert "153 stock calls were unusable" in caplog.text
    error_table = Table(spark, str(tmp_path))
    assert_rows_equal(
        error_table.read().groupBy("error").count(),
        [("no_valid_id", 150), ("missing_field", 3)],
    )

    corrected_df = dataset(
        "api_pages", page("stocks", {"items": [item]}, "no sku", ["7"])
    )
    pages.extract_stock(corrected_df, str(tmp_path))
    assert error_table.read().count() == 152


def test_daily_page_loads_in_reverse_order_with_rerun_match_full_run(
    spark, small_dir, tmp_path
):
    raw_df = read_dataset(spark, small_dir, "api_pages")
    store = PageStore(spark, str(tmp_path))
    run_dates = sorted_rows(raw_df.select("run_date").distinct())
    for run_date in [*run_dates[::-1], run_dates[0]]:
        store.load(raw_df, run_date)
    assert_matches_sql(store.coverage(), sql.SELLER_PAGES_DAILY_RUN, small_dir)
    unparseable_dfs = [
        pages.parse_endpoint(raw_df, name).filter("NOT readable")
        for name in pages.ENDPOINT_ITEM_SPECS
    ]
    assert (
        store.read("unreadable_pages").count()
        == sum(df.count() for df in unparseable_dfs)
        > 0
    )
