"""Date and timestamp expressions. All results are independent of the session time zone."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column

# Capture groups: date, hour, minutes, seconds with fraction, offset.
_ISO_8601 = (
    r"\A(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2})(?:(:\d{2})(:\d{2}(?:[.,]\d+)?)?)?(Z|[+-]\d{2}(?::?\d{2})?)?)?\z"
)


def date_literal(day: datetime.date | None) -> Column:
    """Return a date literal. Unlike ``lit``, this accepts very early years found in dirty data."""
    return F.lit(day and day.isoformat()).cast("date")


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return F.trunc(as_column(date_col).cast("date"), "month")


def weekday_name(date_col: ColumnOrName) -> Column:
    """Return the full English name of the weekday."""
    return F.date_format(date_col, "EEEE")


def iso_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string as a timestamp, returning null if it is invalid.

    The time defaults to midnight and the offset to UTC. A plain cast would also accept a bare year
    or time, and would assume the session time zone.
    """
    day, hour, minutes, seconds, offset = (
        F.nullif(F.regexp_extract(text, _ISO_8601, group), F.lit(""))
        for group in range(1, 6)
    )
    normalized = F.concat(
        day,
        F.lit("T"),
        F.coalesce(hour, F.lit("00")),
        F.coalesce(minutes, F.lit(":00")),
        F.coalesce(F.translate(seconds, ",", "."), F.lit(":00")),
        F.coalesce(offset, F.lit("Z")),
    )
    is_normalized = as_column(text).rlike(
        r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)\z"
    )
    return (
        F.when(is_normalized, as_column(text))
        .otherwise(normalized)
        .try_cast("timestamp")
    )


def to_local_timestamp(timestamp: ColumnOrName, zone: str = "UTC") -> Column:
    """Convert a timestamp to local time in ``zone``, as a ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_timestamp)


@dataclass(frozen=True)
class ReportWindow:
    """The lookback window of dates restated by a daily delivery.

    The window ends ``offset`` days before the run date and begins ``period`` days before that, so
    it spans ``period + 1`` full days. Timestamps are converted to dates in time zone ``zone``.
    """

    offset: int = 1
    period: int = 45
    zone: str = "Europe/Moscow"

    def __post_init__(self) -> None:
        if self.period < 0:
            raise ValueError(f"period must not be negative, got {self.period}")

    def holds(
        self, date_col: ColumnOrName, run_date: ColumnOrName | datetime.date
    ) -> Column:
        """Check whether a date or local timestamp is in the ``run_date`` window; false for null."""
        run_date_col = (
            date_literal(run_date) if isinstance(run_date, datetime.date) else run_date
        )
        age_days = F.datediff(run_date_col, as_column(date_col).cast("date"))
        return age_days.isNotNull() & age_days.between(
            self.offset, self.offset + self.period
        )
