"""Test that streams match batch results across arrival orders, batch boundaries, restarts and replays."""

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse.partner.sql import PARTNER_SALES_REJECTS
from tallyhouse.plans.lookups import Lookup
from tallyhouse.sources import keyed_table
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.streaming import sql
from tallyhouse.streaming.jobs import STREAMS, create_stream_job
from tallyhouse.streaming.totals import MarketplaceDaily
from tallyhouse.streaming.upserts import ApplicantStatus, OrdersUpsert, PartnerUpsert
from tests.builders import day, rows_to_dicts
from tests.compare import assert_matches_sql, assert_rows_equal


def stop(*_, **__):
    raise OSError("stopped on purpose")


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_stream_matches_batch_after_failure_and_replay(
    spark, rough_dir, tmp_path, monkeypatch, name
):
    landing_dir = f"{tmp_path}/landing"
    tables_dir = f"{tmp_path}/tables"
    job = create_stream_job(spark, name, rough_dir, tables_dir)
    source_df = read_dataset(spark, rough_dir, job.dataset)
    bucket_col = F.pmod(
        F.xxhash64(
            *(["batch_id"] if "batch_id" in source_df.columns else source_df.columns)
        ),
        3,
    )

    def write_landing_files(*buckets):
        for bucket in buckets:
            source_df.filter(bucket_col == bucket).coalesce(1).write.mode(
                "append"
            ).parquet(landing_dir)

    write_landing_files(0)
    original_apply = job.apply
    monkeypatch.setattr(job, "apply", lambda batch_df: stop(original_apply(batch_df)))
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.catch_up(landing_dir)

    write_landing_files(1, 2)
    restarted_job = create_stream_job(spark, name, rough_dir, tables_dir)
    result_df = restarted_job.catch_up(landing_dir, max_files=1)
    assert_matches_sql(result_df, getattr(sql, f"STREAM_{name.upper()}"), rough_dir)
    if name == "partner_upsert":
        assert_matches_sql(
            restarted_job.sales.read_rejects(), PARTNER_SALES_REJECTS, rough_dir
        )


def test_correction_is_counted_once_after_failure_and_retry(
    spark, dataset, tmp_path, monkeypatch
):
    def make_transaction(date, revenue):
        dimensions = {"category": "Toys", "region": "North", "payment_method": "Card"}
        row = {"transaction_id": 1, "date": date, "total_revenue": revenue}
        return dataset("marketplace", row | dimensions)

    job = MarketplaceDaily(
        spark, str(tmp_path), dataset("retail", {"category": "Toys"})
    )
    job.apply(make_transaction("2024-03-05", 10))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(job.ledger, "upsert", stop)
        job.apply(make_transaction("2024-03-01", 7))
    job.apply(make_transaction("2024-03-01", 7))
    job.apply(make_transaction("2024-03-03", 99))
    assert_rows_equal(job.read(), [(day("2024-03-01"), "Card", 1, 0, 7)])


def test_correction_to_null_removes_applicant_status(spark, dataset, tmp_path):
    def make_event(record_id, status):
        payload = {
            "vacancy": 1,
            "applicant_id": 2,
            "created": "2024-03-01",
            "status": status,
        }
        record = {
            "record_id": record_id,
            "entity": "applicant_log",
            "run_date": "2024-03-02",
        }
        return dataset("recruiting_records", record | {"payload": json.dumps(payload)})

    job = ApplicantStatus(spark, str(tmp_path))
    job.apply(make_event(1, "Hired"))
    assert_rows_equal(job.read().select("status"), [("Hired",)])
    job.apply(make_event(2, None))
    assert_rows_equal(job.read(), [])


def test_batch_reads_and_compacts_only_affected_id_ranges(
    spark, dataset, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "IDS_PER_RANGE", 10)
    monkeypatch.setattr(keyed_table, "BATCHES_PER_COMPACTION", 1)

    def make_transactions(ids, date):
        dimensions = {
            "category": "Toys",
            "region": "North",
            "payment_method": "Card",
            "date": date,
        }
        return dataset(
            "marketplace", *[{"transaction_id": n} | dimensions for n in ids]
        )

    def make_events(ids, date):
        payloads = [
            {"vacancy": n, "applicant_id": n, "created": date, "status": date}
            for n in ids
        ]
        record = {"record_id": 1, "entity": "applicant_log", "run_date": date}
        return dataset(
            "recruiting_records",
            *[record | {"payload": json.dumps(p)} for p in payloads],
        )

    totals_job = MarketplaceDaily(
        spark, f"{tmp_path}/a", dataset("retail", {"category": "Toys"})
    )
    status_job = ApplicantStatus(spark, f"{tmp_path}/b")
    totals_job.apply(make_transactions(range(50), "2024-03-05"))
    status_job.apply(make_events(range(50), "2024-03-05"))
    file_backups = {
        file: file.read_bytes() for file in tmp_path.glob("*/*/*/part=[1-4]/*.parquet")
    }
    assert len(file_backups) == 3 * 4
    for file in file_backups:
        # Corrupt the unaffected ID ranges so that any attempt to read or compact them fails.
        file.write_text("unreadable")
    totals_job.apply(make_transactions([3, 55], "2024-03-01"))
    status_job.apply(make_events([3, 55], "2024-03-09"))
    for file, content in file_backups.items():
        file.write_bytes(content)

    counts_df = totals_job.read().select("date", "transaction_count")
    assert_rows_equal(counts_df, [(day("2024-03-01"), 2), (day("2024-03-05"), 49)])
    assert_rows_equal(
        status_job.read().groupBy("status").count(),
        [("2024-03-09", 2), ("2024-03-05", 49)],
    )


def test_partner_batch_can_span_micro_batches(spark, dataset, frame, tmp_path):
    def write_landing_file(*rows):
        df = dataset(
            "partner_batch", *rows_to_dicts("batch_id date ga_sku amount", *rows)
        )
        df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")

    def run_stream():
        amounts_df = job.catch_up(f"{tmp_path}/landing", max_files=1).select("amount")
        return amounts_df.first().amount, job.sales.read_rejects().count()

    product_lookup = Lookup(frame("ga_sku string, product_id bigint", ("A", 1)))
    sale_date = "2024-03-01"
    job = PartnerUpsert(spark, f"{tmp_path}/tables", product_lookup)
    write_landing_file((1, sale_date, "A", 5), (1, sale_date, "unknown", 1))
    write_landing_file((1, sale_date, "A", 7), (1, sale_date, "unknown", 1))
    assert run_stream() == (12, 2)
    # Batch 2 is accepted until an invalid row in its second file causes the whole batch to be rejected.
    write_landing_file((2, sale_date, "A", 99), (2, sale_date, "unknown", 1))
    assert run_stream() == (99, 3)
    write_landing_file((2, None, "A", 1))
    assert run_stream() == (12, 2)


def test_empty_landing_dir_produces_empty_table(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    assert_rows_equal(
        OrdersUpsert(spark, f"{tmp_path}/tables").catch_up(f"{tmp_path}/landing"), []
    )
