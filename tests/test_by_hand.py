"""Tests for analytical queries on small synthetic inputs with hand-calculated expected results."""

import datetime
import json
import math

import pyarrow.parquet as pq
import pytest

from tallyhouse.insights import queries as insights
from tallyhouse.models import queries as models
from tallyhouse.recruiting import queries as recruiting
from tallyhouse.reporting.periods import Period
from tallyhouse.seller import queries as seller
from tallyhouse.sources.datasets import SCHEMAS, dataset_path
from tallyhouse.warehouse import queries as warehouse
from tests import builders, example
from tests.builders import day, parse_timestamp, rows_to_dicts
from tests.compare import assert_rows_equal

LISTING = {"store_id": "S", "product_id": "P", "category": "Toys", "region": "North"}
DELIVERY = {"project": "p", "run_date": "2024-03-10"}


@pytest.fixture
def folder(spark, tmp_path):
    """Return a function that writes rows by dataset to a data directory. Omitted datasets are empty."""

    def write_datasets(**rows_by_dataset):
        for name in SCHEMAS:
            table = builders.dataset_table(name, rows_by_dataset.get(name, []))
            pq.write_table(table, dataset_path(str(tmp_path), name))
        return str(tmp_path)

    return write_datasets


def retail(columns, *rows):
    return [LISTING | row for row in rows_to_dicts(columns, *rows)]


def make_delivery_rows(columns, *rows):
    return [DELIVERY | row for row in rows_to_dicts(columns, *rows)]


def march_date(day_number):
    return day("2024-02-29") + datetime.timedelta(day_number)


def test_campaign_uplift_and_shared_attribution(spark, folder):
    campaigns = [
        (1, "Toys", march_date(3), march_date(4)),
        (2, "Toys", march_date(4), march_date(4)),
    ]
    data_dir = folder(
        retail=retail(
            "date units_sold price", *[(march_date(n), n, 10) for n in (1, 2, 3, 4)]
        ),
        advertising=rows_to_dicts(
            "campaign_id category start_date end_date", *campaigns
        ),
    )
    expected_uplift = [(*campaigns[0], 70, 30, 7 / 3), (*campaigns[1], 40, 30, 4 / 3)]
    assert_rows_equal(
        insights.campaign_category_uplift(spark, data_dir), expected_uplift
    )
    expected_attribution = [(*campaigns[0], 2, 30 + 40 / 2), (*campaigns[1], 1, 40 / 2)]
    assert_rows_equal(
        insights.campaign_shared_attribution(spark, data_dir), expected_attribution
    )


def test_monthly_trend_and_abc_classes(spark, folder):
    sales = [
        ("2023-12-31", "P1", 1, 80),
        ("2024-01-01", "P2", 1, 15),
        ("2024-03-01", "P3", 1, 5),
    ]
    data_dir = folder(retail=retail("date product_id units_sold price", *sales))
    trend_df = insights.monthly_category_trend(spark, data_dir).drop(
        "channel", "category", "month"
    )
    assert_rows_equal(
        trend_df, [(80, None, None, 80), (15, 80, 15 / 80, 15), (5, None, None, 20)]
    )
    expected_classes = [
        ("P1", 80, 1, 0.8, "A"),
        ("P2", 15, 2, 0.95, "B"),
        ("P3", 5, 3, 1.0, "C"),
    ]
    assert_rows_equal(insights.product_abc_classes(spark, data_dir), expected_classes)


def test_coverage_stockout_runs_and_forecast_accuracy(spark, folder):
    daily_rows = [
        (march_date(1), 0, 4, 1),
        (march_date(2), -1, 2, 3),
        (march_date(4), 0, 6, 6),
        (march_date(5), 12, 4, None),
    ]
    data_dir = folder(
        retail=retail("date inventory_level demand_forecast units_sold", *daily_rows)
    )
    assert_rows_equal(
        insights.store_product_coverage(spark, data_dir),
        [("S", "P", march_date(5), 12, 4.0, 3.0)],
    )
    expected_runs = [
        ("S", "P", march_date(1), march_date(2), 2, 6),
        ("S", "P", march_date(4), march_date(4), 1, 6),
    ]
    assert_rows_equal(insights.stockout_runs(spark, data_dir), expected_runs)
    expected_accuracy = [(march_date(1), "Toys", "North", 3, 10, 2, 4, 0.4)]
    assert_rows_equal(insights.forecast_accuracy(spark, data_dir), expected_accuracy)


def test_demand_smoothing_forecast(spark, folder):
    # Level is 0.3 * 20 + 0.7 * 10 = 13 and trend is 0.1 * 3, so the 7-day forecast is 7 * 13 + 28 * 0.3.
    data_dir = folder(
        retail=retail("date units_sold", (march_date(1), 10), (march_date(5), 20))
    )
    assert_rows_equal(
        models.demand_smoothing_forecast(spark, data_dir),
        [("S", "P", 2, march_date(5), 13.0, 99.4)],
    )


def test_price_elasticity(spark, folder):
    # Halving the price triples the units sold.
    daily_rows = [(march_date(n), *[(10, 0), (30, 50)][n % 2], 8) for n in range(30)]
    data_dir = folder(retail=retail("date units_sold discount price", *daily_rows))
    assert_rows_equal(
        models.price_elasticity(spark, data_dir), [("Toys", 30, -math.log2(3))]
    )


def test_revenue_price_volume_split(spark, folder):
    prior_sales = [(march_date(1), "P", 10, 2), (march_date(2), "dropped", 1, 5)]
    current_sales = [(march_date(3), "P", 15, 3), (march_date(4), "new", 1, 7)]
    data_dir = folder(
        retail=retail("date product_id units_sold price", *prior_sales, *current_sales)
    )
    split_df = insights.revenue_price_volume_split(
        spark, data_dir, Period(march_date(3), march_date(99))
    )
    assert_rows_equal(
        split_df,
        [("retail", "Toys", march_date(3), march_date(4), 52, 25, 45, 20, 1.5, 1.5)],
    )
    default_period_df = insights.revenue_price_volume_split(
        spark, data_dir, period=None
    )
    assert_rows_equal(
        default_period_df,
        [("retail", "Toys", march_date(1), march_date(4), 77, 0, 0, 0, None, None)],
    )


@pytest.mark.parametrize("revenue, is_anomaly", [("25.00", False), ("25.01", True)])
def test_daily_revenue_anomaly_threshold(spark, folder, revenue, is_anomaly):
    # Revenues 1 to 14 have a median of 7.5 and a median absolute deviation of 3.5, so the threshold is 25.
    daily_rows = [
        (march_date(-14), 1, 999),
        *[(march_date(n), 1, n) for n in range(1, 15)],
        (march_date(15), 1, revenue),
    ]
    anomalies_df = insights.daily_revenue_anomalies(
        spark, folder(retail=retail("date units_sold price", *daily_rows))
    )
    actual_df = anomalies_df.filter("date IN ('2024-03-13', '2024-03-15')").select(
        anomalies_df.columns[-4:]
    )
    assert_rows_equal(actual_df, [(13, None, None, None), (14, 7.5, 3.5, is_anomaly)])


def test_loss_audit_and_dimension_drift(spark, folder):
    changed_region_row = example.ROWS["retail"][0] | {
        "date": "2024-03-04",
        "region": "South",
        "units_sold": 1,
    }
    data_dir = folder(
        **example.ROWS | {"retail": [*example.ROWS["retail"], changed_region_row]}
    )
    expected_outcomes = [
        ("retail", "loaded", 3, 90),
        ("retail", "repeated_key", 1, 5),
        ("retail", "padded_region", 1, 22.5),
        ("marketplace", "loaded", 1, 11),
        ("marketplace", "unknown_category", 1, 20),
        ("marketplace", "null_payment_method", 1, 9),
    ]
    assert_rows_equal(
        warehouse.warehouse_loss_audit(spark, data_dir), expected_outcomes
    )
    data_dir = folder(
        retail=retail("date region", (march_date(1), "North"), (march_date(2), "South"))
    )
    expected_drift = [
        ("dim_stores", "region_name", "S", "South", march_date(2), "North")
    ]
    assert_rows_equal(warehouse.dimension_drift(spark, data_dir), expected_drift)


def test_unmatched_and_unknown_skus(spark, folder):
    listings = rows_to_dicts("mp_id mp_sku", (1, "known"), (2, "unknown"), (3, None))
    data_dir = folder(
        seller_catalog=[{"project": "p"} | listing for listing in listings],
        channel_skus=rows_to_dicts(
            "tenant channel_id sku", ("p", 1, "known"), ("p", 2, "unknown")
        ),
        orders_report=make_delivery_rows(
            "nm_id dt orders_sum_rub", *[(n, "2024-03-05", 10**n) for n in (1, 2, 3, 4)]
        ),
    )
    unmatched_df = seller.feed_unmatched_products(spark, data_dir).select(
        "product_id", "reason", "revenue"
    )
    assert_rows_equal(
        unmatched_df, [(3, "no_sku", 1000), (4, "not_in_catalog", 10_000)]
    )
    unknown_df = seller.unknown_sku_orders(spark, data_dir).select(
        "product_sku", "orders_revenue"
    )
    assert_rows_equal(unknown_df, [("unknown", 100)])
    expected_stats = (
        "WB",
        "p",
        march_date(10),
        2,
        1,
        1,
        2,
        1,
        110,
        100,
        2,
        2,
        11_000,
        0,
        0.5,
        "loaded",
    )
    assert_rows_equal(seller.sku_statistics_report(spark, data_dir), [expected_stats])


def test_buyouts_and_restatements(spark, folder):
    orders = [
        ("2024-03-08", 1, "2024-03-05", 8, 2),
        ("2024-03-10", 1, "2024-03-05", 10, 6),
    ]
    sales = [
        (1, "2024-03-05", "2024-03-07", 5),
        (1, "2024-03-05", None, 3),
        (1, "2024-01-01", "2024-03-07", 9),
    ]
    data_dir = folder(
        orders_report=make_delivery_rows(
            "run_date nm_id dt orders_count buyouts_count", *orders
        ),
        sales_report=make_delivery_rows(
            "product_id order_date sale_date products_count", *sales
        ),
    )
    expected_reconciliation = [
        ("p", march_date(8), 1, 8, 2, 0, 2, 0.25),
        ("p", march_date(10), 1, 10, 6, 5, 1, 0.6),
    ]
    assert_rows_equal(
        seller.buyout_reconciliation(spark, data_dir), expected_reconciliation
    )
    assert_rows_equal(
        seller.orders_restatement_by_age(spark, data_dir), [("p", 3, 1, 1, 1.0, 2, 4)]
    )


def test_cross_channel_product_sales(spark, folder):
    data_dir = folder(
        product_master=rows_to_dicts(
            "id tenant cross_project_id", (7, "shared", None), (1, "p", 7)
        ),
        channel_skus=rows_to_dicts(
            "product_id tenant channel_id sku", (1, "p", 1, "A"), (1, "p", 8, "B")
        ),
        seller_catalog=rows_to_dicts(
            "project mp_id mp_sku product_name", ("p", 5, "A", "Kite")
        ),
        sales_report=make_delivery_rows(
            "product_id sale_date products_count order_cost", (5, "2024-03-07", 2, 30)
        ),
        partner_batch=rows_to_dicts(
            "batch_id date ga_sku amount revenue_in_shop_price",
            *[
                (1, march_date(2), "B", 9, 90),
                (2, march_date(2), "B", 1, 12),
                (2, march_date(0), "B", 3, 40),
            ],
        ),
    )
    expected = [(7, march_date(1), 2, 30, 1, 12), (7, day("2024-02-01"), 0, 0, 3, 40)]
    assert_rows_equal(insights.cross_channel_product_sales(spark, data_dir), expected)


def test_time_to_hire_and_temporal_fields(spark, folder):
    base_vacancy = {
        "account_division": "Stores",
        "recruiter": "R",
        "created": "2024-03-01",
    }
    payloads = [
        ("vacancy", base_vacancy | {"id": 1, "updated": "2024-03-02"}),
        ("vacancy", base_vacancy | {"id": 2, "updated": "soon"}),
        (
            "applicant_log",
            {
                "vacancy": 1,
                "applicant_id": 5,
                "status": "Hired",
                "created": "2024-03-03T15:00+03",
            },
        ),
        (
            "applicant_log",
            {
                "vacancy": 1,
                "applicant_id": 6,
                "status": "Hired",
                "created": "2024-03-09",
            },
        ),
    ]
    rows = [
        (n, entity, "2024-03-10", json.dumps(payload))
        for n, (entity, payload) in enumerate(payloads)
    ]
    data_dir = folder(
        recruiting_records=rows_to_dicts("record_id entity run_date payload", *rows)
    )
    assert_rows_equal(
        recruiting.recruiter_time_to_hire(spark, data_dir),
        [("Stores", "R", 2, 2, 1, 2.5)],
    )
    expected_fields = [
        ("vacancy", "created", 2, 0, True, *[parse_timestamp("2024-03-01T00:00Z")] * 2),
        ("vacancy", "updated", 2, 1, False, None, None),
        (
            "applicant_log",
            "created",
            2,
            0,
            True,
            parse_timestamp("2024-03-03T12:00Z"),
            parse_timestamp("2024-03-09T00:00Z"),
        ),
    ]
    assert_rows_equal(recruiting.temporal_field_check(spark, data_dir), expected_fields)
