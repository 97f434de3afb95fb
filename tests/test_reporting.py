"""Tests for KPIs, breakdowns, ad-hoc reports and the dashboard, using manually verified example data."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import EmptyInputError, MissingColumnsError
from tallyhouse.reporting import breakdowns, kpis
from tallyhouse.reporting.adhoc import Aggregation, Report, export_report, run_report
from tallyhouse.reporting.breakdowns import Scope
from tallyhouse.reporting.dashboard import read_dashboard, refresh_dashboard
from tallyhouse.reporting.periods import Period, get_mart_date_range, resolve_period
from tallyhouse.sources.exports import read_report
from tallyhouse.sources.table import Table
from tallyhouse.warehouse import marts
from tallyhouse.warehouse.star import Warehouse
from tests.builders import day
from tests.compare import assert_rows_equal
from tests.example import example_batch

FRIDAY = day("2024-03-01")
MONDAY = day("2024-03-04")


@pytest.fixture(scope="module")
def marts_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("example")
    Warehouse(spark, f"{root}/warehouse").load(example_batch(spark))
    marts.publish_marts(spark, f"{root}/warehouse", f"{root}/marts")
    return f"{root}/marts"


@pytest.fixture
def mart(spark, marts_dir):
    return lambda name: marts.mart_scan(spark, marts_dir, name)


@pytest.mark.parametrize(
    "preset, first, start",
    [
        ("full", "2024-02-01", "2024-02-01"),
        ("last_7", "2024-02-01", "2024-03-03"),
        ("last_90", "2024-02-01", "2024-02-01"),
        ("custom", "2024-01-01", "2024-02-09"),
        (Period(day("2020-01-01"), day("2030-01-01")), "2024-02-01", "2024-02-01"),
        ("current_month", "2024-03-05", "2024-03-01"),
    ],
)
def test_resolve_period_presets(preset, first, start):
    end = day("2024-03-10")
    assert resolve_period(preset, Period(day(first), end)) == (day(start), end)


def test_dashboard_for_full_period(spark, marts_dir, tmp_path):
    refresh_dashboard(spark, marts_dir, str(tmp_path))
    expected = {
        "kpis": [(FRIDAY, MONDAY, 101, 22, 101 / 22, MONDAY, 90, 15.0, 6.0, 22 / 90)],
        "revenue_by_channel": [
            ("retail", 90, 20, 90 / 101, 1),
            ("marketplace", 11, 2, 11 / 101, 2),
        ],
        "weekday_pattern": [("Monday", 1, 20.5, 4.0), ("Friday", 5, 30.0, 7.0)],
        "revenue_pivot": [("Toys", [("North", 80)]), ("Food", [("South", 10)])],
        "campaign_summary": [
            ("Spring", 150, 90, 3.5, 5, 150 / 90, 1),
            ("Late", 0, 10, 0.0, 2, 0.0, 2),
            ("Free", 30, 0, 0.0, 1, None, 3),
        ],
    }
    for name, rows in expected.items():
        assert_rows_equal(read_dashboard(spark, str(tmp_path), name), rows)


def test_kpis_ignore_filters_and_campaigns_ignore_period(spark, marts_dir, tmp_path):
    scope = Scope(Period(MONDAY, MONDAY), channels=["marketplace"], regions=["Nowhere"])
    row_counts = refresh_dashboard(spark, marts_dir, str(tmp_path), scope)
    kpis_df = read_dashboard(spark, str(tmp_path), "kpis")
    assert_rows_equal(kpis_df.select("total_revenue", "avg_daily_demand"), [(41, 15.0)])
    daily_df = read_dashboard(spark, str(tmp_path), "daily_by_channel")
    assert_rows_equal(daily_df, [(MONDAY, "marketplace", 11, 2)])
    assert (row_counts["revenue_pivot"], row_counts["campaign_summary"]) == (0, 3)


def test_scope_selects_regions_metrics_and_stock_breakdown(spark, marts_dir, tmp_path):
    scope = Scope(
        regions=["South", "North"],
        campaign_metrics=["roi"],
        stock_breakdowns=["region"],
    )
    refresh_dashboard(spark, marts_dir, str(tmp_path), scope)
    read_table = partial(read_dashboard, spark, str(tmp_path))
    assert_rows_equal(
        read_table("revenue_pivot"), [("Toys", None, 80), ("Food", 10, None)]
    )
    assert read_table("campaign_summary").columns == [
        "campaign_name",
        "roi",
        "sort_position",
    ]
    stock_df = read_table("inventory_series_by_dimension").select(
        "member", "date", "inventory_level"
    )
    assert_rows_equal(
        stock_df, [("North", FRIDAY, 100), ("South", FRIDAY, 50), ("North", MONDAY, 90)]
    )
    with pytest.raises(ValueError, match="weather"):
        Scope(stock_breakdowns=["weather"])


def test_reports_handle_high_cardinality_regions_and_prune_month_partitions(
    spark, frame, tmp_path
):
    schema = "date date, channel string, category_name string, region_name string"
    date_region_pairs = [
        ("2023-01-05", "old"),
        ("2023-06-05", "old"),
        *[("2024-03-31", n) for n in range(1001)],
    ]
    sales_df = frame(
        schema,
        *[(date, "retail", "Toys", f"R{region}") for date, region in date_region_pairs],
    )
    sales_df = sales_df.withColumns(
        dict.fromkeys(["units_sold", "revenue", "inventory_level"], F.lit(1))
    )
    for name in marts.MONTHLY_FACTS:
        marts.publish_mart(sales_df, str(tmp_path), name)
    date_range = get_mart_date_range(
        spark, str(tmp_path), marts.INVENTORY, until=day("2024-03-30")
    )
    assert date_range == (day("2023-01-05"), day("2023-06-05"))
    for file in tmp_path.glob("*/month=2023-06-01/*.parquet"):
        # Corrupt the file so the test fails if this partition is read instead of pruned.
        file.write_text("unreadable")

    refresh_dashboard(spark, str(tmp_path), f"{tmp_path}/out", Scope("last_30"))
    (row,) = read_dashboard(spark, f"{tmp_path}/out", "revenue_pivot").collect()
    assert row.revenue_by_region == {f"R{n}": 1 for n in range(1001)}
    assert (
        export_report(
            spark, str(tmp_path), marts.SALES, Report("last_30"), f"{tmp_path}/r"
        )
        == 1001
    )


def test_dashboard_requires_only_sales_mart(spark, mart, tmp_path):
    input_dir = f"{tmp_path}/marts"
    output_dir = f"{tmp_path}/out"
    Table(spark, f"{output_dir}/campaign_chart").replace(mart(marts.CAMPAIGNS))
    with pytest.raises(FileNotFoundError):
        refresh_dashboard(spark, input_dir, output_dir)
    marts.publish_mart(mart(marts.SALES).limit(0), input_dir, marts.SALES)
    with pytest.raises(EmptyInputError):
        refresh_dashboard(spark, input_dir, output_dir)
    marts.publish_mart(mart(marts.SALES).drop("revenue"), input_dir, marts.SALES)
    with pytest.raises(MissingColumnsError, match="revenue"):
        refresh_dashboard(spark, input_dir, output_dir)

    marts.publish_mart(mart(marts.SALES), input_dir, marts.SALES)
    row_counts = refresh_dashboard(spark, input_dir, output_dir)
    assert set(row_counts) == {
        "kpis",
        "daily_by_channel",
        "revenue_by_channel",
        "weekday_pattern",
    }
    kpis_df = read_dashboard(spark, output_dir, "kpis").select(
        "total_revenue", "snapshot_date", "itr"
    )
    assert_rows_equal(kpis_df, [(101, None, None)])
    assert_rows_equal(read_dashboard(spark, output_dir, "campaign_chart"), [])


def test_demand_falls_back_to_sales_only_without_forecast_column(mart, frame):
    periods_df = frame(
        "period_start date, period_end date, total_units int",
        ("2024-03-01", "2024-03-04", 22),
        ("2024-02-01", "2024-02-29", 5),
    )

    def compute_demand_kpis(df):
        return kpis.inventory_kpis(df, periods_df).select(
            "avg_daily_demand", "coverage_days"
        )

    inventory_df = mart(marts.INVENTORY)
    assert_rows_equal(
        compute_demand_kpis(inventory_df.drop("demand_forecast")),
        [(5.5, 90 / 5.5), (None, None)],
    )
    null_forecast_df = inventory_df.withColumn(
        "demand_forecast", F.lit(None).cast("decimal(18,4)")
    )
    assert_rows_equal(
        compute_demand_kpis(null_forecast_df), [(0.0, None), (None, None)]
    )


def test_inventory_series_requires_only_date_and_inventory_level(mart):
    minimal_df = mart(marts.INVENTORY).select("date", "inventory_level")
    expected = [(FRIDAY, "inventory_level", 150), (MONDAY, "inventory_level", 90)]
    assert_rows_equal(breakdowns.inventory_series(minimal_df), expected)
    assert_rows_equal(breakdowns.inventory_series_by_dimension(minimal_df), [])
    with pytest.raises(MissingColumnsError, match="inventory_level"):
        breakdowns.inventory_series(minimal_df.drop("inventory_level"))


def test_campaign_summary_accepts_alternate_name_column_and_selected_metrics(mart):
    campaigns_df = mart(marts.CAMPAIGNS).withColumnRenamed("campaign_name", "campaign")
    scope = Scope(campaigns=["Spring", "Free"], campaign_metrics=["roi"])
    assert_rows_equal(
        breakdowns.campaign_summary(campaigns_df, scope),
        [("Spring", 3.5, 1), ("Free", 0.0, 2)],
    )
    with pytest.raises(ValueError, match="campaign_id"):
        breakdowns.campaign_summary(
            campaigns_df, Scope(campaign_metrics=["campaign_id"])
        )


def test_report_rejects_invalid_config(mart):
    with pytest.raises(ValueError, match="median"):
        Aggregation("median", "revenue")
    for config in (
        Report(period="yesterday"),
        Report(period=Period(MONDAY, FRIDAY)),
        Report(filters={"revenue": ["1"]}),
        Report(aggregation=Aggregation("sum", "channel")),
        Report(aggregation=Aggregation("sum", "revenue", ["units_sold"])),
    ):
        with pytest.raises(ValueError):
            run_report(mart(marts.SALES), config)


def test_export_overwrites_report_unless_no_rows_match(spark, marts_dir, tmp_path):
    def export(*channels):
        config = Report("last_7", {"channel": channels}, Aggregation("sum", "revenue"))
        return export_report(spark, marts_dir, marts.SALES, config, str(tmp_path))

    assert (export(), export("retail"), export("mail order")) == (1, 1, None)
    assert_rows_equal(read_report(spark, str(tmp_path)), [(90,)])
