"""Predefined recruiting queries. Each takes a SparkSession and a raw dataset directory.

Load queries write their tables to a new working directory and read the results back from it.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.sets import union_all
from tallyhouse.plans.workspace import new_work_dir
from tallyhouse.recruiting import reports
from tallyhouse.recruiting.entities import (
    APPLICANT,
    APPLICANT_LOG,
    ENTITIES,
    VACANCY,
    VACANCY_LOG,
    Entity,
    get_latest_records,
)
from tallyhouse.recruiting.load import RecruitingTables
from tallyhouse.sources.datasets import read_dataset

REPORT_TIME = datetime.datetime(2025, 3, 19, tzinfo=datetime.UTC)
RECORD_COUNTS = ("records_read", "dropped_records", "rejected_records")


def recruiting_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four tables and return the read, dropped, rejected and stored counts per entity."""
    tables = RecruitingTables(spark, new_work_dir(spark, "recruiting"))
    counts = tables.load(
        _read_records(spark, data_dir), handoff_dir=new_work_dir(spark, "handoff")
    )

    def summarize_entity(entity: Entity) -> DataFrame:
        metrics = counts[entity.name]._asdict()
        return tables.read(entity).agg(
            F.lit(entity.name).alias("entity"),
            *[
                F.lit(metrics[name]).cast("bigint").alias(name)
                for name in RECORD_COUNTS
            ],
            F.count("*").alias("stored_rows"),
        )

    return union_all(map(summarize_entity, ENTITIES)).filter(F.col("records_read") > 0)


def vacancies_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of each vacancy."""
    return _load_entity(spark, data_dir, VACANCY)


def applicants_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of each applicant, building the full name from its parts."""
    return _load_entity(spark, data_dir, APPLICANT)


def vacancy_logs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the state changes and close reasons for existing vacancies."""
    return _load_entity(spark, data_dir, VACANCY_LOG)


def applicant_logs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the events that reference an existing applicant and have a vacancy ID."""
    return _load_entity(spark, data_dir, APPLICANT_LOG)


def recruiting_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application count and average days to reach each status, per monthly cohort."""
    return reports.hiring_funnel(
        get_latest_records(_read_records(spark, data_dir), APPLICANT_LOG)
    )


def vacancy_time_in_state(
    spark: SparkSession, data_dir: str, as_of: datetime.datetime = REPORT_TIME
) -> DataFrame:
    """Return how long each vacancy has been open, on hold or closed."""
    return reports.time_in_state(
        get_latest_records(_read_records(spark, data_dir), VACANCY_LOG), as_of
    )


def recruiter_time_to_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filled vacancy count and average time to hire per division and recruiter."""
    records = _read_records(spark, data_dir)
    vacancies, events = (
        get_latest_records(records, entity) for entity in (VACANCY, APPLICANT_LOG)
    )
    return reports.time_to_hire(vacancies, events)


def temporal_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which payload fields with date-like names can be parsed as timestamps."""
    return reports.check_temporal_fields(_read_records(spark, data_dir))


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "recruiting_records")


def _load_entity(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    tables = RecruitingTables(spark, new_work_dir(spark, "recruiting"))
    tables.load(
        _read_records(spark, data_dir),
        [entity.parent, entity] if entity.parent else [entity],
    )
    return tables.read(entity)
