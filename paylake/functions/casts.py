"""Casts that give NULL instead of failing, with the rounding the staged tables use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact_decimal(c: Column | str) -> Column:
    # JSON numbers and numeric text, including exponents such as 1e3.
    return _col(c).try_cast("decimal(38,18)")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def safe_bigint_sql(name: str) -> str:
    """SQL text of :func:`safe_bigint` for a column name."""
    return f"try_cast(round(try_cast({_quoted(name)} AS DECIMAL(38,18)), 0) AS BIGINT)"


def safe_bigint(c: Column | str) -> Column:
    """Text to bigint, rounded half up (12.5 -> 13, 1e3 -> 1000); NULL on failure or overflow."""
    if isinstance(c, str):
        return F.expr(safe_bigint_sql(c))
    return F.round(_exact_decimal(c), 0).try_cast("bigint")


def safe_decimal_sql(name: str, precision: int, scale: int) -> str:
    """SQL text of :func:`safe_decimal` for a column name."""
    return f"try_cast(round(try_cast({_quoted(name)} AS DECIMAL(38,18)), {scale}) AS DECIMAL({precision},{scale}))"


def safe_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Text to decimal(precision, scale), rounded half up; NULL on failure or overflow."""
    if isinstance(c, str):
        return F.expr(safe_decimal_sql(c, precision, scale))
    return F.round(_exact_decimal(c), scale).try_cast(f"decimal({precision},{scale})")


def safe_date_sql(name: str) -> str:
    """SQL text of :func:`safe_date` for a column name."""
    pattern = _DATE_PATTERN.replace("\\", "\\\\")
    return f"CASE WHEN {_quoted(name)} RLIKE '{pattern}' THEN try_cast({_quoted(name)} AS DATE) END"


def safe_date(c: Column | str) -> Column:
    """yyyy-MM-dd text to a date; anything else, impossible dates included, is NULL."""
    if isinstance(c, str):
        return F.expr(safe_date_sql(c))
    text = _col(c)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def normalize_status(c: Column | str, default: str = "LOADED") -> Column:
    """A status with NULL read as ``default`` and case folded to upper; no trimming."""
    return F.upper(F.coalesce(_col(c), F.lit(default)))
