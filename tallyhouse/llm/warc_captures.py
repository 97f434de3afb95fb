"""Assemble WARC records into one nested row per capture."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import store

CAPTURE_TYPES = ("response", "revisit", "resource")
MESSAGE_COLUMNS = [
    "record_id",
    "start_line",
    "fields",
    "payload_bytes",
    "payload_digest",
    "payload",
]


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join each response, revisit or resource with the request and metadata of its transaction.

    Crawlers differ in which record carries ``concurrent_to``, so links are treated as bidirectional.
    Metadata linked to a request belongs to that request's capture. Records may be spread across
    files and appear in any order.

    Each capture has ``record_id``, ``record_type``, ``target_uri``, ``date``, ``refers_to``,
    ``file``, ``response``, ``request`` (null if missing, the lowest ID if there are several) and
    ``metadata`` (sorted by ID). Records are deduplicated by ID, and those with no ID or no matching
    capture are dropped. Other columns are not read.
    """
    capture_cols = ["record_type", "target_uri", "date", "refers_to", "file"]
    records = records.select(*capture_cols, "concurrent_to", *MESSAGE_COLUMNS).dropna(
        subset="record_id"
    )
    # Materialize to parse the archives once. Later scans read only the columns and rows they need.
    records = store(records, "warc-records")
    is_first_copy = (
        F.row_number().over(Window.partitionBy("record_id").orderBy("file")) == 1
    )

    def get_deduplicated_records(*record_types: str) -> DataFrame:
        filtered = records.filter(F.col("record_type").isin(*record_types))
        return filtered.withColumn("is_first", is_first_copy).filter("is_first")

    message = F.struct(*MESSAGE_COLUMNS)
    record_type = F.col("record_type")
    sorted_metadata = F.array_sort(
        F.collect_list(F.when(record_type == "metadata", message)),
        lambda left, right: F.when(
            left["record_id"] < right["record_id"], -1
        ).otherwise(1),
    )
    related_records = (
        get_deduplicated_records("request", "metadata")
        .join(_map_records_to_captures(records), "record_id")
        .groupBy(F.col("capture_id").alias("record_id"))
        .agg(
            F.min_by(
                message, F.when(record_type == "request", F.col("record_id"))
            ).alias("request"),
            sorted_metadata.alias("metadata"),
        )
    )
    captures = get_deduplicated_records(*CAPTURE_TYPES).select(
        "record_id", *capture_cols, message.alias("response")
    )
    assembled = captures.join(related_records, "record_id", "left")
    return assembled.withColumn("metadata", F.coalesce("metadata", F.array()))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an ``original`` column with the ``response`` and ``metadata`` each revisit refers to.

    The column is null for non-revisits and when the original is missing from ``captures``.
    """
    captures = store(captures.drop("original"), "captures")
    is_revisit = F.col("record_type") == "revisit"
    originals = captures.filter(~is_revisit).select(
        F.struct("response", "metadata").alias("original")
    )
    join_condition = F.col("refers_to") == F.col("original.response.record_id")
    # Both sides are plain scans, so Spark can split partitions skewed by often-revisited originals.
    revisits = captures.filter(is_revisit).join(originals, join_condition, "left")
    return captures.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _map_records_to_captures(records: DataFrame) -> DataFrame:
    """Map each ``record_id`` to every candidate ``capture_id``, linked directly or via a request."""
    forward_links = records.select(
        "record_id", F.explode("concurrent_to").alias("capture_id")
    )
    links = forward_links.union(forward_links.select("capture_id", "record_id"))

    def get_record_ids(*record_types: str) -> DataFrame:
        return records.filter(F.col("record_type").isin(*record_types)).select(
            "record_id"
        )

    # Assign each request to one capture, so a shared request can't cause a many-to-many join.
    request_to_capture = (
        links.join(
            get_record_ids(*CAPTURE_TYPES).toDF("capture_id"), "capture_id", "left_semi"
        )
        .groupBy("record_id")
        .agg(F.min("capture_id").alias("answer"))
        .join(get_record_ids("request"), "record_id", "left_semi")
    )
    indirect_links = links.join(request_to_capture, "record_id").select(
        "capture_id", "answer"
    )
    return links.union(indirect_links).repartition("record_id").distinct()
