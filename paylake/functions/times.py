"""UTC time parsing and formatting.

Spark's own string-to-timestamp cast is lenient: it accepts a bare year or a bare
time of day. The lake only accepts ISO 8601 date-times, so every cast is guarded by
a pattern first. Text without a zone is read as UTC whatever the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, T or space, HH:mm:ss, optional fraction, optional Z or +-HH:MM.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_ZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def parse_utc_sql(name: str) -> str:
    """SQL text of :func:`parse_utc` for a column name."""
    c = _quoted(name)
    full = ISO_TIME_PATTERN.replace("\\", "\\\\")
    zone = _ZONE_PATTERN.replace("\\", "\\\\")
    return (f"CASE WHEN {c} RLIKE '{full}' THEN try_cast(CASE WHEN {c} RLIKE '{zone}' THEN {c} "
            f"ELSE concat({c}, 'Z') END AS TIMESTAMP) END")


def parse_utc(c: Column | str) -> Column:
    """ISO 8601 text to a UTC timestamp; anything else, impossible dates included, is NULL."""
    if isinstance(c, str):
        return F.expr(parse_utc_sql(c))
    text = _col(c)
    zoned = F.when(text.rlike(_ZONE_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIME_PATTERN), zoned.try_cast("timestamp"))


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC (the session is pinned to UTC)."""
    return F.to_date(_col(c))


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since the epoch, for range windows and exact differences."""
    return F.unix_micros(_col(c))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end, truncated toward zero."""
    diff = epoch_micros(end) - epoch_micros(start)
    return F.when(diff >= 0, F.floor(diff / F.lit(1_000_000))).otherwise(
        -F.floor(-diff / F.lit(1_000_000))
    ).cast("bigint")


def format_iso(c: Column | str) -> Column:
    """UTC text with a +00:00 suffix; microseconds only when they are not zero."""
    ts = _col(c)
    micros = F.pmod(epoch_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(
        F.lit("")
    )
    return F.when(
        ts.isNotNull(),
        F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00")),
    )
