"""Define the four recruiting entities and parse their raw JSON payloads into typed rows."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import iso_instant
from tallyhouse.functions.payloads import parse_json_object
from tallyhouse.functions.text import full_name
from tallyhouse.operators.filters import drop_null_keys, filter_equals, parse_ids
from tallyhouse.operators.keyed import deduplicate_by_key

# Deduplication keeps the record with the highest values in these columns for each key.
VERSION_COLUMNS = ["run_date", "record_id"]
TIME_COLUMNS = ("created", "changed_at")


@dataclass(frozen=True)
class Entity:
    """A record type and its target table.

    ``payload`` is the schema of the JSON fields to extract, with IDs and timestamps as raw strings.
    A change log has a ``parent`` entity, and its records must reference existing parent rows.
    """

    name: str
    table: str
    payload: str
    ids: list[str]
    renames: Mapping[str, str] = field(default_factory=dict)
    reshape: Callable[[DataFrame], DataFrame] | None = None
    parent: "Entity | None" = None

    @property
    def key(self) -> list[str]:
        return [*self.ids, "changed_at"] if self.parent else self.ids


def _with_full_name(applicants: DataFrame) -> DataFrame:
    name = full_name("first_name", "last_name", "middle_name").alias("full_name")
    return applicants.select(
        "applicant_id", name, "expected_money", "phone", *VERSION_COLUMNS
    )


VACANCY = Entity(
    name="vacancy",
    table="vacancies",
    payload="""
        id string, position string, account_division string, money string, priority int,
        hidden boolean, state string, created string, agreement_top string, recruiter string""",
    ids=["vacancy_id"],
    renames={
        "id": "vacancy_id",
        "account_division": "division",
        "state": "current_state",
    },
)
APPLICANT = Entity(
    name="applicant",
    table="applicants",
    payload="""
        id string, first_name string, last_name string, middle_name string, money string,
        phone string""",
    ids=["applicant_id"],
    renames={"id": "applicant_id", "money": "expected_money"},
    reshape=_with_full_name,
)
VACANCY_LOG = Entity(
    name="vacancy_log",
    table="vacancy_logs",
    payload="vac_id string, state string, created string, account_vacancy_close_reason string",
    ids=["vacancy_id"],
    renames={"vac_id": "vacancy_id", "created": "changed_at"},
    parent=VACANCY,
)
APPLICANT_LOG = Entity(
    name="applicant_log",
    table="applicant_logs",
    payload="vacancy string, applicant_id string, created string, type string, status string",
    ids=["vacancy_id", "applicant_id"],
    renames={"vacancy": "vacancy_id", "created": "changed_at"},
    parent=APPLICANT,
)
ENTITIES = (VACANCY, APPLICANT, VACANCY_LOG, APPLICANT_LOG)


def latest_first_order() -> list[Column]:
    """Return sort expressions that put the latest version of a record first."""
    return [F.desc(name) for name in VERSION_COLUMNS]


def project(records: DataFrame, entity: Entity) -> DataFrame:
    """Extract the entity's payload fields as columns, which are all null for an invalid payload."""
    payload = parse_json_object("payload", f"struct<{entity.payload}>").alias("payload")
    parsed_df = filter_equals(records, "entity", entity.name).select(
        *VERSION_COLUMNS, payload
    )
    projected_df = parsed_df.select("payload.*", *VERSION_COLUMNS).withColumnsRenamed(
        dict(entity.renames)
    )
    return entity.reshape(projected_df) if entity.reshape else projected_df


def cast_records(projected_df: DataFrame, entity: Entity) -> DataFrame:
    """Cast IDs to integers and time columns to timestamps; unparseable values become null."""
    timestamp_exprs = {
        name: iso_instant(name) for name in TIME_COLUMNS if name in projected_df.columns
    }
    return parse_ids(projected_df, entity.ids).withColumns(timestamp_exprs)


def get_valid_key_records(records: DataFrame, entity: Entity) -> DataFrame:
    """Return all versions of the entity's records whose key columns are non-null after parsing."""
    return drop_null_keys(cast_records(project(records, entity), entity), entity.key)


def get_latest_records(records: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest record for each valid key, without checking that its parent exists."""
    return deduplicate_by_key(
        get_valid_key_records(records, entity), entity.key, latest_first_order()
    )
