"""Date and time parsing of feed text, and calendar attributes.

``try_cast`` to a date accepts ``2024`` and trailing junk, so each shape is
guarded by a pattern before it is parsed; impossible dates such as
``2025-02-30`` parse to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import col_of, lit_sql, trim_ws_sql

# ISO date-time with 'T' or a space between date and time, and an optional fraction of a second.
ISO_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"
# ISO calendar date.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Year, month and day with one or two digits for month and day.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# Batch stamp of a feed file: yyyyMMdd_HHmmss.
STAMP_PATTERN = r"^[0-9]{8}_[0-9]{6}$"


def parse_iso_datetime_sql(x: str) -> str:
    """Timestamp (no zone) of ISO date-time text, else NULL."""
    t = trim_ws_sql(x)
    return (f"CASE WHEN {t} RLIKE {lit_sql(ISO_DATETIME_PATTERN)} "
            f"THEN try_cast(replace({t}, ' ', 'T') AS timestamp_ntz) END")


def parse_iso_date_or_datetime_sql(x: str) -> str:
    """Timestamp of ISO date-time text, or midnight of ISO date text, else NULL."""
    t = trim_ws_sql(x)
    return (f"CASE WHEN {t} RLIKE {lit_sql(ISO_DATETIME_PATTERN)} "
            f"THEN try_cast(replace({t}, ' ', 'T') AS timestamp_ntz) "
            f"WHEN {t} RLIKE {lit_sql(ISO_DATE_PATTERN)} THEN CAST(try_cast({t} AS date) AS timestamp_ntz) END")


def parse_ymd_sql(x: str) -> str:
    """Date of ``yyyy-M-d`` text (one- or two-digit month and day), else NULL."""
    t = trim_ws_sql(x)
    return f"CASE WHEN {t} RLIKE {lit_sql(YMD_PATTERN)} THEN try_to_date({t}, 'yyyy-M-d') END"


def parse_iso_datetime(c: str) -> Column:
    return F.expr(parse_iso_datetime_sql(c))


def parse_iso_date_or_datetime(c: str) -> Column:
    return F.expr(parse_iso_date_or_datetime_sql(c))


def parse_ymd(c: str) -> Column:
    return F.expr(parse_ymd_sql(c))


def stamp_time(c: Column | str) -> Column:
    """Timestamp (no zone) of a ``yyyyMMdd_HHmmss`` batch stamp."""
    c = col_of(c)
    return F.when(c.rlike(STAMP_PATTERN), F.to_timestamp_ntz(c, F.lit("yyyyMMdd_HHmmss")))


def stamp_date(c: Column | str) -> Column:
    """Calendar date of a ``yyyyMMdd_HHmmss`` batch stamp."""
    c = col_of(c)
    return F.when(c.rlike(STAMP_PATTERN), F.to_date(F.substring(c, 1, 8), "yyyyMMdd"))


def hours_between(later: Column, earlier: Column) -> Column:
    """Signed hours from ``earlier`` to ``later`` as a double, to the microsecond."""
    return F.timestamp_diff("MICROSECOND", earlier, later).cast("double") / F.lit(3_600_000_000.0)


def month_start(c: Column | str) -> Column:
    return F.trunc(F.to_date(col_of(c)), "month")


def month_name(c: Column | str) -> Column:
    """English month name, unpadded (``January``)."""
    return F.date_format(col_of(c), "MMMM")


def day_name(c: Column | str) -> Column:
    """English day name, unpadded (``Monday``)."""
    return F.date_format(col_of(c), "EEEE")
