"""Helpers for load timestamps, months and report periods. Timestamps are timezone-naive and interpreted as UTC."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, date_format, lit

# The watermark of a datamart that has never been loaded.
INITIAL_WATERMARK = date(1900, 1, 1)

UNDATED = "undated"


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_now() -> datetime:
    return to_naive_utc(datetime.now(UTC))


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A plain ``lit`` would shift the value by the system time zone offset."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def midnight_literal(day: date) -> Column:
    return timestamp_literal(datetime.combine(day, time.min))


def to_period(date_column: Column | str) -> Column:
    """Format a date as a ``yyyy-MM`` period."""
    return date_format(date_column, "yyyy-MM")


def period_or_undated(date_column: Column | str) -> Column:
    return coalesce(to_period(date_column), lit(UNDATED))


def with_report_period(df: DataFrame) -> DataFrame:
    """Convert ``order_month`` to ``report_period``. Grouping by the date first avoids formatting every order row."""
    return df.withColumn("order_month", to_period("order_month")).withColumnRenamed(
        "order_month", "report_period"
    )


def periods_between(first: str, last: str) -> list[str]:
    """Return all ``yyyy-MM`` periods from ``first`` to ``last``, inclusive."""
    start, end = (
        parsed.year * 12 + parsed.month - 1
        for parsed in (datetime.strptime(period, "%Y-%m") for period in (first, last))
    )
    if end < start:
        raise ValueError(f"the last period, {last}, lies before the first, {first}")
    return [
        f"{month_index // 12:04d}-{month_index % 12 + 1:02d}"
        for month_index in range(start, end + 1)
    ]
