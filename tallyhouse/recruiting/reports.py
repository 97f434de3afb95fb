"""Hiring and service-level reports from the change logs, and a check of the feed's date fields."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import any_of
from tallyhouse.functions.dates import to_local_timestamp, iso_instant, month_start
from tallyhouse.functions.numbers import safe_ratio, total
from tallyhouse.functions.payloads import parse_json_object
from tallyhouse.operators.joins import enrich_left
from tallyhouse.operators.ordering import with_next_value

APPLICATION_KEY = ["vacancy_id", "applicant_id"]
HIRED = "Hired"
# A feed field is expected to hold timestamps if its name contains one of these substrings.
TEMPORAL_MARKERS = ("date", "created", "changed")

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def hiring_funnel(events: DataFrame) -> DataFrame:
    """Return the application count and average days to reach each status, per monthly cohort.

    An application starts at its first event of any type. Its cohort is that event's UTC month.
    """
    first_reached = events.groupBy(*APPLICATION_KEY, "status").agg(
        F.min("changed_at").alias("reached_at")
    )
    # Both windows run over aggregated data: one row per status in each application or cohort.
    application_window = Window.partitionBy(*APPLICATION_KEY).orderBy("reached_at")
    started_at = F.first("reached_at").over(application_window)
    elapsed_micros = F.unix_micros("reached_at") - F.unix_micros(started_at)
    steps = first_reached.select(
        month_start(to_local_timestamp(started_at)).alias("cohort_month"),
        "status",
        (elapsed_micros / _MICROS_PER_DAY).alias("days"),
        (F.row_number().over(application_window) == 1).alias("is_start"),
    )
    cohort_size = F.sum(F.count_if("is_start")).over(Window.partitionBy("cohort_month"))
    funnel = steps.groupBy("cohort_month", "status").agg(
        F.count("*").alias("applications"),
        safe_ratio(F.count("*"), cohort_size).alias("cohort_share"),
        F.avg("days").alias("avg_days"),
    )
    return funnel.filter(F.col("status").isNotNull())


def application_status(events: DataFrame) -> DataFrame:
    """Return each application's latest status, event count, and first and last event times.

    Only events with a non-null status count. An application with none has an ``event_count`` of 0.
    """
    status_changed_at = F.when(F.col("status").isNotNull(), F.col("changed_at"))
    return events.groupBy(*APPLICATION_KEY).agg(
        F.max_by("status", status_changed_at).alias("status"),
        F.max(status_changed_at).alias("changed_at"),
        F.min(status_changed_at).alias("first_changed_at"),
        F.count(status_changed_at).alias("event_count"),
    )


def time_in_state(changes: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Return how often and how long each vacancy was in each state before ``as_of``.

    A state lasts until the vacancy's next change or until ``as_of``, which must be timezone-aware.
    """
    if as_of.tzinfo is None:
        raise ValueError("as_of needs a time zone")
    filtered = changes.filter(
        F.col("state").isNotNull() & (F.col("changed_at") < as_of)
    )
    transitions = filtered.select("vacancy_id", "state", "changed_at")
    intervals = with_next_value(transitions, ["vacancy_id"], "changed_at", "until")
    duration_micros = F.unix_micros(F.coalesce("until", F.lit(as_of))) - F.unix_micros(
        "changed_at"
    )
    return intervals.groupBy("vacancy_id", "state").agg(
        F.count("*").alias("times_entered"),
        F.min("changed_at").alias("first_entered"),
        F.call_function("div", F.sum(duration_micros), F.lit(_MICROS_PER_SECOND)).alias(
            "total_seconds"
        ),
    )


def time_to_hire(vacancies: DataFrame, events: DataFrame) -> DataFrame:
    """Return vacancy and application counts and average days to hire per division and recruiter.

    Time to hire is measured from a vacancy's creation to its first ``HIRED`` event.
    """
    hired_at = F.when(F.col("status") == HIRED, F.col("changed_at"))
    outcomes = events.groupBy("vacancy_id").agg(
        F.count_distinct("applicant_id").alias("applications"),
        F.min(hired_at).alias("filled_at"),
    )
    days_to_hire = (
        F.unix_micros("filled_at") - F.unix_micros("created")
    ) / _MICROS_PER_DAY
    return (
        enrich_left(vacancies, outcomes, ["vacancy_id"])
        .groupBy("division", "recruiter")
        .agg(
            F.count("*").alias("vacancies"),
            total("applications").alias("applications"),
            F.count("filled_at").alias("filled_vacancies"),
            F.avg(days_to_hire).alias("avg_days_to_hire"),
        )
    )


def check_temporal_fields(
    records: DataFrame, markers: Sequence[str] = TEMPORAL_MARKERS
) -> DataFrame:
    """Check whether each top-level payload field with a marker in its name parses as a timestamp.

    ``converted`` is true only if every non-null value is an ISO 8601 string.
    """
    payloads = records.withColumn(
        "fields", parse_json_object("payload", "map<string,string>")
    )
    fields = payloads.select("entity", F.explode("fields").alias("field_name", "value"))
    is_temporal = any_of(F.col("field_name").contains(marker) for marker in markers)
    parsed = fields.filter(is_temporal).withColumn("instant", iso_instant("value"))
    invalid_count = F.count("value") - F.count("instant")
    return parsed.groupBy("entity", "field_name").agg(
        F.count("value").alias("value_count"),
        invalid_count.alias("unreadable_count"),
        (invalid_count == 0).alias("converted"),
        F.when(invalid_count == 0, F.min("instant")).alias("earliest"),
        F.when(invalid_count == 0, F.max("instant")).alias("latest"),
    )
