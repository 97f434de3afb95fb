"""Upserts into a table keyed by an id that increases over time rather than by a date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import deduplicate_by_key
from tallyhouse.operators.ordering import SortKey
from tallyhouse.plans.lookups import Lookup, lookup_join
from tallyhouse.sources.table import Table

# Ranges of consecutive ids are assigned to partitions modulo PARTITIONS, which caps the number of
# directories when ids are sparse. Neither value may change once a table has been written.
IDS_PER_RANGE = 1 << 24
PARTITIONS = 4096
# A partition with more appended batches than this is compacted to one row per key.
BATCHES_PER_COMPACTION = 30


class KeyedTable:
    """A merge-on-read table that keeps the first row per key by ``order_by`` across all upserts.

    The table is range-partitioned on its first key, which must be an integer. Upserts append, reads
    deduplicate by key, and periodic compaction drops superseded rows, so a batch's reads and writes
    touch only its own id ranges. Without ``order_by``, the row that sorts lowest by the non-key
    columns is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order_by: Sequence[SortKey] | None = None,
    ):
        id_range = F.call_function("div", F.col(keys[0]), F.lit(IDS_PER_RANGE))
        self._table = Table(spark, path, partition=F.pmod(id_range, F.lit(PARTITIONS)))
        self._keys = keys
        self._order_by = order_by

    def exists(self) -> bool:
        return self._table.exists()

    def writes(self) -> int:
        """Return the commit count, which increases with every completed upsert."""
        return self._table.manifest().writes

    def upsert(self, batch: DataFrame, *, is_unique: bool = False) -> int:
        """Upsert a batch and return its number of distinct keys.

        Set ``is_unique`` if the batch is already deduplicated, to avoid a shuffle.
        """
        key_count = self._table.append(batch if is_unique else self._winners(batch))
        folders = self._table.manifest().folders
        if to_compact := [
            part for part in folders if len(folders[part]) > BATCHES_PER_COMPACTION
        ]:
            self._table.replace_partitions(
                self._winners(self._table.read(to_compact)), to_compact
            )
        return key_count

    def read(
        self, matching: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the current rows, optionally limited to the keys in ``matching``.

        ``matching`` must contain the first key column and may contain the others. ``where`` is a
        predicate on the key columns that is pushed down to Parquet for data skipping.
        """
        key_lookup = None if matching is None else Lookup(matching)
        partitions = key_lookup and self._table.partitions_of(key_lookup.rows)
        manifest = self._table.manifest()
        df = self._table.read(partitions, as_of=manifest)
        if where is not None:
            df = df.filter(where)
        if key_lookup is not None:
            df = lookup_join(
                df, key_lookup, matching.columns, "left_semi", nulls_match=True
            )
        return self._winners(df) if manifest.writes > 1 else df

    def _winners(self, rows: DataFrame) -> DataFrame:
        return deduplicate_by_key(rows, self._keys, self._order_by)
