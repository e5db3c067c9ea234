"""Timestamp expressions that do not depend on the session time zone.

Manifests store their run time as ISO-8601 text in three spellings:
``2024-01-01T00:00:00+00:00``, ``2024-01-01T00:00:00Z`` and
``2024-01-01 00:00:00`` (no zone, meaning UTC). Fractional seconds are
optional. Text that is none of these parses to NULL instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_WITH_OFFSET = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
_MICROS_PER_DAY = 86_400_000_000


def parse_utc_timestamp(text: Column | str) -> Column:
    """ISO-8601 text -> TIMESTAMP, reading zone-less text as UTC."""
    c = F.col(text) if isinstance(text, str) else text
    s = F.trim(c)
    # A space between date and time is the same as 'T'.
    s = F.regexp_replace(s, r"^(\d{4}-\d{2}-\d{2}) ", "$1T")
    s = F.regexp_replace(s, r"Z$", "+00:00")
    s = F.when(s.rlike(r"[+-]\d{2}:\d{2}$"), s).otherwise(F.concat(s, F.lit("+00:00")))
    return F.try_to_timestamp(s, F.lit(_ISO_WITH_OFFSET))


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone is."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the timestamp's UTC month."""
    return F.trunc(utc_day(ts), "month")
