"""Join a large, possibly skewed table to a lookup table of unknown size.

The lookup is materialized and measured. If it fits ``spark.sql.autoBroadcastJoinThreshold`` it is
broadcast, which avoids shuffling the large side. Otherwise both sides are shuffled, with the large
side's hot keys salted across several tasks. Spark's own size estimate is unreliable here: it treats
twenty distinct categories from a huge table as roughly the size of the table itself.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tallyhouse.plans.workspace import materialize, materialize_with_metrics

# Lookups up to this size are broadcast regardless of the session's threshold.
TINY_LOOKUP_BYTES = 32 * 1024
# Hash table overhead per row and per field, excluding variable-length content.
ROW_BYTES = 16
FIELD_BYTES = 16
# Only the hottest keys are salted. All others join unsalted, and each holds under 0.1% of the rows.
MAX_HOT_KEYS = 1000
MIN_HOT_ROWS = 1000

JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


class Lookup:
    """A materialized lookup table with its row count and estimated size, reusable across joins."""

    def __init__(self, rows: DataFrame):
        variable_bytes = F.sum(_variable_length_bytes(rows.schema))
        materialized_df, metrics = materialize_with_metrics(
            rows, count=F.count("*"), content=variable_bytes
        )
        fixed_bytes = ROW_BYTES + FIELD_BYTES * len(rows.columns)
        self.count: int = metrics["count"]
        self.size_bytes: int = self.count * fixed_bytes + (metrics["content"] or 0)
        # limit(0) tells the optimizer that this side is empty, so it can eliminate the join.
        self.rows = materialized_df if self.count else materialized_df.limit(0)

    @property
    def fits_broadcast(self) -> bool:
        sql_conf = self.rows.sparkSession._jsparkSession.sessionState().conf()
        return self.size_bytes <= max(
            sql_conf.autoBroadcastJoinThreshold(), TINY_LOOKUP_BYTES
        )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | Lookup,
    on: Sequence[str] | Mapping[str, str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    costly_rows: bool = False,
) -> DataFrame:
    """Equi-join ``rows`` to ``lookup``, appending the lookup's non-key columns.

    ``on`` lists shared join keys, or maps column names in ``rows`` to those in ``lookup``. A
    shuffle join first scans ``rows`` for hot keys. Set ``costly_rows`` to materialize expensive
    input, such as parsed or aggregated data, before that scan instead of computing it twice.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, not {how!r}")
    if not isinstance(lookup, Lookup):
        lookup = Lookup(lookup)
    join_keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    aliases = {left: f"_lookup_{left}" for left in join_keys}
    lookup_df = lookup.rows.withColumnsRenamed(
        {join_keys[left]: aliases[left] for left in join_keys}
    )
    condition = [
        (
            F.col(left).eqNullSafe(F.col(right))
            if nulls_match
            else F.col(left) == F.col(right)
        )
        for left, right in aliases.items()
    ]

    if lookup.fits_broadcast:
        joined_df = rows.join(F.broadcast(lookup_df), condition, how)
    else:
        rows = materialize(rows) if costly_rows else rows
        joined_df = _salted_join(rows, lookup_df, aliases, condition, how)
    return joined_df.drop(*aliases.values())


def _salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Mapping[str, str],
    condition: list[Column],
    how: str,
) -> DataFrame:
    """Run a shuffle join, salting hot keys and replicating their lookup rows for each salt."""
    row_hash = _key_hash(
        {left: lookup_df.schema[right].dataType for left, right in keys.items()}
    )
    lookup_hash = _key_hash(
        {right: rows.schema[left].dataType for left, right in keys.items()}
    )
    salt_counts = _hot_key_salt_counts(rows, row_hash)
    if not salt_counts:
        return rows.join(lookup_df, condition, how)
    # Salt by input partition id: it spreads even identical rows and, unlike a random salt, is
    # deterministic across task retries.
    salted_df = rows.withColumn(
        "_salt", F.spark_partition_id() % _salt_count(row_hash, salt_counts)
    )
    salt_values = F.sequence(F.lit(0), _salt_count(lookup_hash, salt_counts) - 1)
    replicated_df = lookup_df.withColumn("_lookup_salt", F.explode(salt_values))
    salt_condition = F.col("_salt") == F.col("_lookup_salt")
    return salted_df.join(replicated_df, [*condition, salt_condition], how).drop(
        "_salt", "_lookup_salt"
    )


def _key_hash(other_types: Mapping[str, DataType]) -> Column:
    """Hash the join keys after widening each to the common type of both sides of the join."""
    return F.xxhash64(
        *[F.coalesce(key, F.lit(None).cast(t)) for key, t in other_types.items()]
    )


def _variable_length_bytes(schema: StructType) -> Column:
    """Estimate the size in bytes of a row's variable-length fields."""
    variable_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    string_columns = [
        F.col(f.name).cast("string")
        for f in schema
        if isinstance(f.dataType, variable_types)
    ]
    return F.octet_length(F.concat_ws("", *string_columns))


def _hot_key_salt_counts(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Return salt counts by key hash for keys with too many rows for one shuffle partition."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    observation = Observation()
    top_keys = (
        rows.groupBy(key_hash.alias("key"))
        .agg(F.count("*").alias("size"))
        .observe(observation, F.sum("size").alias("size"))
        .orderBy(F.desc("size"))
        .take(min(num_partitions, MAX_HOT_KEYS))
    )
    if not top_keys:
        return {}
    rows_per_task = max(observation.get["size"] / num_partitions, MIN_HOT_ROWS)
    return {
        key: math.ceil(size / rows_per_task)
        for key, size in top_keys
        if size > rows_per_task
    }


def _salt_count(key_hash: Column, salt_counts: Mapping[int, int]) -> Column:
    count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    return F.when(key_hash.isin(list(salt_counts)), count_map[key_hash]).otherwise(1)
