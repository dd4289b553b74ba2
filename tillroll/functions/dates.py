"""Date and time arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ensure_timestamp(time: Column) -> Column:
    """Cast strings or dates to ``timestamp_ntz``. A no-op if the column already has that type."""
    return time.try_cast("timestamp_ntz")


def calendar_parts(time: Column) -> dict[str, Column]:
    """Return the year, month, day of month and hour, keyed by column name."""
    return {
        "year": F.year(time),
        "month": F.month(time),
        "day": F.dayofmonth(time),
        "hour": F.hour(time),
    }


def year_month_label(year: Column, month: Column) -> Column:
    """Return a label such as ``2024-03``, or null if either input is null."""
    return F.when(
        year.isNotNull() & month.isNotNull(), F.format_string("%d-%02d", year, month)
    )


def month_index(year: Column, month: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year * 12 + month - 1


def month_parts(index: Column) -> list[Column]:
    """Split a :func:`month_index` into ``year`` and ``month`` columns."""
    return [
        F.floor(index / 12).cast("int").alias("year"),
        (F.pmod(index, 12) + 1).alias("month"),
    ]


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def clock_micros(time: Column) -> Column:
    """Return wall-clock microseconds since 1970-01-01, for numeric durations and ordering."""
    elapsed = time - F.lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("long")


def timestamp_text(time: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, adding a six-digit fraction only if it is nonzero."""
    text = time.cast("string")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)
