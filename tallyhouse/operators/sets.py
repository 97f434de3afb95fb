"""Unions and multiset operations that represent duplicate rows as a count."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES_COLUMN = "copies"

_COPIES_PER_BLOCK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column position, keeping duplicates and widening numeric types."""
    return reduce(DataFrame.union, dfs)


def union_distinct(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column position and deduplicate the result."""
    return union_all(dfs).distinct()


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(COPIES_COLUMN))


def subtract_copies(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the multiset difference ``df`` minus ``other_df`` as distinct rows with ``copies``."""
    signed_df = df.withColumn(COPIES_COLUMN, F.lit(1)).unionByName(
        other_df.withColumn(COPIES_COLUMN, F.lit(-1))
    )
    return (
        signed_df.groupBy(*df.columns)
        .agg(F.sum(COPIES_COLUMN).alias(COPIES_COLUMN))
        .filter(F.col(COPIES_COLUMN) > 0)
    )


def expand_copies(df: DataFrame) -> DataFrame:
    """Invert ``count_copies``. Large counts are split into blocks and exploded in parallel."""
    copies = F.col(COPIES_COLUMN)
    block_offsets = F.sequence(F.lit(0), copies - 1, F.lit(_COPIES_PER_BLOCK))
    blocks_df = (
        df.filter(copies > _COPIES_PER_BLOCK)
        .withColumn("_start", F.explode(block_offsets))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_start"
        )
        .withColumn(
            COPIES_COLUMN, F.least(copies - F.col("_start"), F.lit(_COPIES_PER_BLOCK))
        )
        .drop("_start")
    )
    bounded_df = df.filter(copies <= _COPIES_PER_BLOCK).unionByName(blocks_df)
    explode_expr = F.explode(F.array_repeat(F.lit(0), copies.cast("int")))
    return bounded_df.withColumn("_copy", explode_expr).drop("_copy", COPIES_COLUMN)
