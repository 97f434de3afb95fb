"""Load raw recruiting records into four keyed tables."""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import any_of
from tallyhouse.operators.aggregates import distinct_rows
from tallyhouse.operators.filters import drop_null_keys
from tallyhouse.operators.keyed import get_upsert_changes, get_rows_to_insert
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.plans.lookups import Lookup, lookup_join
from tallyhouse.plans.workspace import materialize_with_metrics
from tallyhouse.recruiting.entities import (
    ENTITIES,
    VERSION_COLUMNS,
    Entity,
    cast_records,
    latest_first_order,
    project,
)
from tallyhouse.sources.json_files import round_trip_json_records
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.table import Table

log = logging.getLogger(__name__)


class LoadCounts(NamedTuple):
    """Input record and written row counts for one entity's load.

    Dropped records have an invalid payload or an unparseable ID. Rejected records are change log
    records with an unparseable timestamp or a parent that has not been loaded yet.
    """

    records_read: int
    dropped_records: int
    rejected_records: int
    inserted_rows: int
    changed_rows: int


class RecruitingTables:
    """The vacancy and applicant tables and their change logs, stored under ``root``.

    Orphan change log records are held in a ``pending_`` table and loaded once their parent arrives.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def read(self, entity: Entity) -> DataFrame:
        """Return the current rows of an entity's table, without the version columns."""
        return self._table(entity).read().drop(*VERSION_COLUMNS)

    def pending(self, entity: Entity) -> Table:
        """Return the table of change log records whose parent has not been loaded yet."""
        return Table(self._spark, f"{self._root}/pending_{entity.table}")

    def load(
        self,
        records: DataFrame,
        entities: Sequence[Entity] = ENTITIES,
        handoff_dir: str | None = None,
    ) -> dict[str, LoadCounts]:
        """Upsert the records of ``entities``, loading parents before their change logs.

        Only the latest version of each key is written, regardless of arrival order. Daily loads in
        any order therefore match a single full load, and a rerun writes no rows. If ``handoff_dir``
        is set, the projected records are staged there as JSON files, one directory per table,
        which other systems can also consume.
        """
        counts: dict[str, LoadCounts] = {}

        def load_parent_and_logs(parent: Entity) -> None:
            for entity in sorted(
                entities, key=lambda entity: entity.parent is not None
            ):
                if (entity.parent or entity) is parent:
                    counts[entity.name] = self._load(
                        *parse_results[entity.name], entity
                    )

        parse_tasks = {
            entity.name: partial(_parse_records, records, entity, handoff_dir)
            for entity in entities
        }
        parse_results = run_concurrently(self._spark, parse_tasks)
        parents = [entity.parent or entity for entity in entities]
        run_concurrently(
            self._spark,
            {parent.name: partial(load_parent_and_logs, parent) for parent in parents},
        )
        return {entity.name: counts[entity.name] for entity in entities}

    def _load(
        self, source_df: DataFrame, metrics: dict[str, int], entity: Entity
    ) -> LoadCounts:
        orphan_count, *upsert_counts = (
            self._load_log(source_df, entity)
            if entity.parent
            else (0, *self._upsert(source_df, entity))
        )
        rejected_count = metrics["keyless"] - metrics["dropped"] + orphan_count
        counts = LoadCounts(
            metrics["read"], metrics["dropped"], rejected_count, *upsert_counts
        )
        level = logging.WARNING if metrics["keyless"] or orphan_count else logging.INFO
        message = (
            "%s: read %d records, dropped %d, rejected %d; inserted %d rows, changed %d"
        )
        log.log(level, message, entity.name, *counts)
        return counts

    def _load_log(self, source_df: DataFrame, entity: Entity) -> tuple[int, int, int]:
        """Load new and pending records. Return counts of new orphans, inserts and updates."""
        pending_table = self.pending(entity)
        parent_table = self._table(entity.parent)
        join_keys = entity.parent.ids
        if not pending_table.exists():
            parent_lookup = Lookup(parent_table.read().select(*join_keys))
            upsert_counts = self._upsert(
                lookup_join(source_df, parent_lookup, join_keys, "left_semi"), entity
            )
            return (
                pending_table.append(
                    lookup_join(source_df, parent_lookup, join_keys, "left_anti")
                ),
                *upsert_counts,
            )

        pending_df = pending_table.read()
        candidates_df = source_df.unionByName(pending_df)
        parent_lookup = Lookup(
            parent_table.read(matching=distinct_rows(candidates_df, join_keys)).select(
                *join_keys
            )
        )
        # Upsert before removing records from the pending table, so a failure in between loses none.
        upsert_counts = self._upsert(
            lookup_join(candidates_df, parent_lookup, join_keys, "left_semi"), entity
        )
        orphans = Lookup(lookup_join(source_df, parent_lookup, join_keys, "left_anti"))
        new_pending_df = get_rows_to_insert(
            pending_df, orphans.rows, [*entity.key, *VERSION_COLUMNS]
        )
        if lookup_join(pending_df, parent_lookup, join_keys, "left_semi").isEmpty():
            pending_table.append(new_pending_df)
        else:
            pending_table.replace(
                lookup_join(
                    pending_df, parent_lookup, join_keys, "left_anti"
                ).unionByName(new_pending_df)
            )
        return orphans.count, *upsert_counts

    def _upsert(self, source_df: DataFrame, entity: Entity) -> tuple[int, int]:
        """Upsert rows with a new key or newer version. Return the inserted and changed counts."""
        table = self._table(entity)
        if not table.exists():
            return table.upsert(source_df), 0
        target_df = table.read(matching=distinct_rows(source_df, entity.key))
        changes = get_upsert_changes(target_df, source_df, entity.key, VERSION_COLUMNS)
        table.upsert(changes.rows, is_unique=True)
        return changes.inserted, changes.changed

    def _table(self, entity: Entity) -> KeyedTable:
        return KeyedTable(
            self._spark,
            f"{self._root}/{entity.table}",
            entity.key,
            latest_first_order(),
        )


def _parse_records(
    records: DataFrame, entity: Entity, handoff_dir: str | None
) -> tuple[DataFrame, dict[str, int]]:
    """Return the entity's records with valid keys, plus the read, dropped and null-key counts."""
    projected_df = project(records, entity)
    if handoff_dir is not None:
        projected_df = round_trip_json_records(
            projected_df, f"{handoff_dir}/{entity.table}"
        )
    typed_df, metrics = materialize_with_metrics(
        cast_records(projected_df, entity),
        read=F.count("*"),
        dropped=F.count_if(any_of(map(F.isnull, entity.ids))),
        keyless=F.count_if(any_of(map(F.isnull, entity.key))),
    )
    return drop_null_keys(typed_df, entity.key), metrics
