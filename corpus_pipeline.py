"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last return documents with the input columns. To run as a job::

    spark-submit corpus_pipeline.py DATA_DIR SEQUENCES_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.line_dedup import remove_duplicate_chunks
from tallyhouse.llm.packing import assemble_sequences, pack_pieces
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.queries import training_pieces
from tallyhouse.llm.tables import read_table, scratch, unique_column_name, store
from tallyhouse.session import build_session


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``docs``, including null or blank ones."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages, update ``n_chars`` and drop documents left blank as a result.

    Documents with no removed lines pass through unchanged, even if null or blank.
    """
    removed_count_col = unique_column_name(docs, "removed_lines")
    has_removed_lines = F.col(removed_count_col) > 0
    return (
        remove_duplicate_chunks(docs, count_as=removed_count_col)
        .filter(~has_removed_lines | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars",
            F.when(has_removed_lines, F.length("text")).otherwise(F.col("n_chars")),
        )
        .drop(removed_count_col)
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles).

    Documents with no words or a null id never match and are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap half of a benchmark item. Null and short texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids``, ``sequence_id`` and ``offset``.

    A null or empty text yields a single end-of-document token.
    """
    return pack_pieces(training_pieces(docs))


STAGES = [
    ("quality_filter", quality_filter),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    All tables are written to the shared directory, and only the final one is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    with scratch(spark, "pipeline") as write_intermediate:
        for name, stage in STAGES:
            write = store if name == STAGES[-1][0] else write_intermediate
            docs = write(stage(spark, docs, sf_dir), name)
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Run the pipeline on a data directory and write the sequences to a new one as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("sequences_dir")
    args = parser.parse_args(arguments)
    pieces_df = run(build_session("corpus pipeline"), args.data_dir)
    assemble_sequences(pieces_df).write.parquet(args.sequences_dir)


if __name__ == "__main__":
    main()
