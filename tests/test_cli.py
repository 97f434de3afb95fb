"""Tests that each CLI subcommand runs its job and prints a summary."""

import json

import pytest

from tallyhouse.cli import main
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.exports import read_report
from tests.compare import assert_rows_equal
from tests.example import write_example_csv


@pytest.fixture
def run(spark, capsys, small_dir, tmp_path):
    """Return a CLI runner that expands ``{data}`` to the small datasets and ``{out}`` to a temp directory."""

    def run_command(command: str):
        main([arg.format(data=small_dir, out=tmp_path) for arg in command.split()])
        return json.loads(capsys.readouterr().out)

    return run_command


def test_csv_to_reports_end_to_end(spark, run, tmp_path):
    write_example_csv(spark, f"{tmp_path}/in")
    staging_summary = run("staging {out}/in {out}/by_name --by-header")[
        "marketplace_sales"
    ]
    assert (
        staging_summary["rows"],
        staging_summary["inferred_types"]["units_sold"],
    ) == (3, "int")
    assert run("refresh {out}/in {out} --stages staging")["staging"]["retail"] == 4
    assert run("warehouse {out}/staging {out}/warehouse")["fact_retail_sales"] == 3
    assert run("marts {out}/warehouse {out}/marts --only sales_overview") == {
        "sales_overview": 4
    }
    incremental_counts = run(
        "marts {out}/warehouse {out}/marts --changed-only --only sales_overview"
    )
    assert incremental_counts == {"sales_overview": 0}
    assert run("snapshot {out}/warehouse {out}/snapshots 2024-03-04") == 2
    options = "--period custom --channels retail --stock-breakdowns region --campaign-metrics roi"
    assert run("dashboard {out}/marts {out}/board " + options)["daily_by_channel"] == 2
    run(
        "report {out}/marts {out}/report sales_overview --period 2024-03-02.."
        " --filter channel retail marketplace --aggregate sum revenue --group-by channel"
    )
    assert_rows_equal(
        read_report(spark, f"{tmp_path}/report"), [("retail", 30), ("marketplace", 11)]
    )
    assert spark.read.parquet(f"{tmp_path}/marts/sales_overview").count() == 4
    assert run("superseded {out}/marts/sales_overview") == []


def test_feed_commands(run):
    seller_options = "--run-dates 2025-03-19 --barcode-projects project4"
    assert run("seller {data} {out}/seller " + seller_options)["loaded"] > 0
    assert run("seller-pages {data} {out}/pages --run-dates 2025-03-19")["stock"] > 0
    assert (
        run("partner {data} {out}/partner {out}/rejects --batches -1")["inserted"] == 0
    )
    assert run("partner {data} {out}/partner {out}/rejects")["inserted"] > 0
    assert run("stock {data} {out}/stock")["inserted"] > 0
    assert run("recruiting {data} {out}/recruiting")["vacancy"]["records_read"] > 0
    load_counts = run("feeds {data} {out}/feeds --batches 1 2 --dates 2000-01-01")
    assert [table for table, counts in load_counts.items() if counts["input_rows"]] == [
        "partner_sales"
    ]


def test_stream_and_query_commands(spark, run, small_dir, tmp_path):
    read_dataset(spark, small_dir, "retail").write.parquet(f"{tmp_path}/landing")
    run("stream {data} {out}/landing {out}/stream latest_stock")
    assert run("folders {out}/stream/stock")
    assert "reporting.weekday_pattern" in run("queries")
    assert run("query {data} {out}/result reporting.weekday_pattern") == 7
    with pytest.raises(SystemExit):
        run("query {data} {out}/result reporting.no_such_report")
