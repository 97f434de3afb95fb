"""Tests for warehouse jobs: load results, idempotent reruns and failure handling."""

import pyarrow.parquet as pq
import pytest

from tallyhouse.errors import StepsFailedError
from tallyhouse.sources.datasets import read_datasets
from tallyhouse.warehouse import direct, facts, marts, staging
from tallyhouse.warehouse.refresh import refresh
from tallyhouse.warehouse.star import SCHEMAS, Batch, Warehouse
from tests.compare import assert_rows_equal
from tests.example import write_example_csv


@pytest.fixture
def input_dir(spark, tmp_path):
    return write_example_csv(spark, f"{tmp_path}/in")


def test_refresh_resumes_after_failure_and_is_idempotent(
    spark, input_dir, tmp_path, monkeypatch
):
    output_dir = f"{tmp_path}/out"
    with monkeypatch.context() as patch, pytest.raises(StepsFailedError):
        patch.setattr(facts, "new_marketplace_facts", lambda *_: 1 / 0)
        refresh(spark, input_dir, output_dir)
    insert_counts = refresh(
        spark, input_dir, output_dir, stages=["warehouse", "marts"]
    )["warehouse"]
    assert [name for name, count in insert_counts.items() if count] == [
        "fact_marketplace_sales"
    ]

    campaigns_df = marts.mart_scan(spark, f"{output_dir}/marts", marts.CAMPAIGNS)
    assert_rows_equal(
        campaigns_df.select(
            "campaign_id", "revenue_during_campaign", "roi", "roi_rank"
        ),
        [(3, 30, None, 1), (1, 60, 2.0, 2), (2, 90, 1.5, 3), (4, 0, 0.0, 4)],
    )
    sales_df = marts.mart_scan(spark, f"{output_dir}/marts", marts.SALES).select(
        "channel", "revenue"
    )
    assert_rows_equal(
        sales_df, [("retail", 50), ("retail", 10), ("retail", 30), ("marketplace", 11)]
    )
    rerun_result = refresh(
        spark, input_dir, output_dir, stages=["staging", "warehouse"]
    )
    assert rerun_result["warehouse"] == dict.fromkeys(SCHEMAS, 0)


def test_malformed_or_missing_file_fails_only_its_own_table(spark, input_dir, tmp_path):
    staging_dir = f"{tmp_path}/staging"
    next_input_dir = tmp_path / "later"
    staging.load_staging(spark, input_dir, staging_dir)
    next_input_dir.mkdir()
    # Synthetic input: a campaign has an invalid start date, and the retail file is missing.
    (next_input_dir / "advertising.csv").write_text(
        "header\n5,Bad,Toys,soon,2024-01-01,1,1\n"
    )
    (next_input_dir / "marketplace.csv").write_text('header\n9,,"",,,,,,,\n')
    with pytest.raises(StepsFailedError) as exc_info:
        staging.load_staging(spark, str(next_input_dir), staging_dir)
    assert set(exc_info.value.failures) == {"retail", "advertising"}
    staged_dfs = {
        name: staging.read_staged(spark, staging_dir, name) for name in staging.SOURCES
    }
    assert (staged_dfs["retail"].count(), staged_dfs["advertising"].count()) == (4, 4)
    assert_rows_equal(staged_dfs["marketplace"], [(9, None, "", *[None] * 7)])


def test_incremental_loads_preserve_existing_dimension_rows(spark, dataset, tmp_path):
    def make_batch(*stores):
        rows = [{"store_id": store_id, "region": region} for store_id, region in stores]
        return Batch(
            dataset("retail", *rows), dataset("marketplace"), dataset("advertising")
        )

    warehouse = Warehouse(spark, str(tmp_path))
    tables = ["dim_regions", "dim_stores"]
    warehouse.load(
        make_batch(("S1", "north"), ("S1", "North"), ("S2", " Край "), ("S3", None)),
        tables,
    )
    warehouse.load(
        make_batch(("S1", "East"), ("S2", "NORTH"), ("S2", "КРАЙ"), (None, "Край")),
        tables,
    )
    expected_regions = [
        (1, "North", 1),
        (2, "north", 1),
        (3, "Край", 1),
        (4, "East", 2),
    ]
    assert_rows_equal(warehouse.read("dim_regions"), expected_regions)
    assert_rows_equal(
        warehouse.read_named("dim_stores"), [("S1", "North", 1), (None, "Край", 2)]
    )


def test_published_marts_match_direct_marts_and_fail_independently(
    spark, rough_dir, tmp_path, monkeypatch
):
    warehouse_dir = f"{tmp_path}/warehouse"
    marts_dir = f"{tmp_path}/marts"
    Warehouse(spark, warehouse_dir).load(
        Batch(*read_datasets(spark, rough_dir, *staging.SOURCES))
    )
    marts.publish_marts(spark, warehouse_dir, marts_dir)
    with monkeypatch.context() as patch, pytest.raises(
        StepsFailedError, match=marts.SALES
    ):
        patch.setattr(marts, "sales_overview", lambda *_: 1 / 0)
        marts.publish_marts(
            spark, warehouse_dir, marts_dir, [marts.SALES, marts.INVENTORY]
        )
    assert (
        len(
            marts.get_mart_table(spark, marts_dir, marts.INVENTORY).superseded_folders()
        )
        == 1
    )
    for name in marts.MARTS:
        published_df = marts.mart_scan(spark, marts_dir, name).drop("roi_rank")
        assert_rows_equal(published_df, getattr(direct, name)(spark, rough_dir))


def test_only_months_with_new_facts_are_republished(
    spark, dataset, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    marts_dir = tmp_path / "marts"
    common_fields = {"category": "Toys", "region": "North", "inventory_level": 1}

    def load_retail(*dates):
        retail_df = dataset(
            "retail", *[{"date": date} | common_fields for date in dates]
        )
        tables = ["dim_categories", "dim_regions", "fact_retail_sales"]
        warehouse.load(
            Batch(retail_df, dataset("marketplace"), dataset("advertising")), tables
        )

    def publish_inventory():
        paths = warehouse.path, str(marts_dir)
        return marts.publish_marts(spark, *paths, [marts.INVENTORY], changed_only=True)

    load_retail(*[f"2024-01-{day}" for day in (31, 12, 25, 10, 19)], "2024-02-09")
    assert publish_inventory() == {marts.INVENTORY: 6}
    (january_file,) = marts_dir.glob("*/month=2024-01-01/*.parquet")
    load_retail("2024-01-12", "2024-02-01", None)
    with monkeypatch.context() as patch, pytest.raises(StepsFailedError):
        patch.setattr(marts, "inventory_vs_demand", lambda *_: 1 / 0)
        publish_inventory()
    assert (publish_inventory(), publish_inventory()) == (
        {marts.INVENTORY: 3},
        {marts.INVENTORY: 0},
    )

    assert [date.day for date in pq.read_table(january_file)["date"].to_pylist()] == [
        10,
        12,
        19,
        25,
        31,
    ]
    full_mart_df = marts.build_mart(warehouse, marts.INVENTORY)
    assert_rows_equal(
        spark.read.parquet(f"{marts_dir}/{marts.INVENTORY}").drop("month"), full_mart_df
    )
    assert_rows_equal(
        pq.read_table(marts_dir / marts.INVENTORY, columns=full_mart_df.columns),
        full_mart_df,
    )
    assert sorted(
        marts.get_last_load_by_month(spark, str(marts_dir), marts.INVENTORY).values()
    ) == [1, 2, 2]


@pytest.mark.parametrize("through", ["product_id", "region", "price"])
def test_pruning_trailing_columns_preserves_fact_rows(spark, rough_dir, through):
    pruned_df = direct.retail_facts(spark, rough_dir, through)
    assert_rows_equal(
        pruned_df, direct.retail_facts(spark, rough_dir).select(*pruned_df.columns)
    )
