"""Helpers for reading corpus tables and materializing intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.workspace import get_shared_dir, new_work_dir
from tallyhouse.sources.datasets import dataset_path
from tallyhouse.sources.files import temporary_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    # Evaluation items that must be excluded from the training data.
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch is held off-heap twice: by the executor and by its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}

Store = Callable[[DataFrame, str], DataFrame]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Eagerly materialize ``rows`` as Parquet in the shared directory and read it back.

    Later steps then don't depend on executor state, so this step's shuffle files are released
    immediately. A job only needs enough disk for its largest step, not for all steps combined.
    """
    return _write(rows, new_work_dir(rows.sparkSession, purpose))


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a ``store``-like function whose intermediate tables are deleted on exit."""
    with temporary_folder(
        spark, f"{get_shared_dir(spark)}/tallyhouse/{purpose}"
    ) as temp_dir:
        yield lambda rows, name: _write(rows, f"{temp_dir}/{name}")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def hint_shuffle_hash(rows: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for narrow per-document rows that will be joined to their texts.

    These rows grow with the corpus, so they aren't broadcast. A shuffle hash join avoids sorting
    the texts, which a sort-merge join would require.
    """
    return rows.hint("shuffle_hash")


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_docs`` on ``doc_id``, using null-safe equality."""
    join_key = unique_column_name(docs, "unwanted")
    excluded_ids = excluded_docs.select(F.col("doc_id").alias(join_key))
    return docs.join(
        excluded_ids, F.col("doc_id").eqNullSafe(F.col(join_key)), "left_anti"
    )


def _write(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    original_conf = {key: spark.conf.get(key) for key in STEP_SETTINGS}
    try:
        _apply_spark_conf(spark, STEP_SETTINGS)
        rows.write.parquet(path)
    finally:
        _apply_spark_conf(spark, original_conf)
    return spark.read.schema(rows.schema).parquet(path)


def _apply_spark_conf(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)
