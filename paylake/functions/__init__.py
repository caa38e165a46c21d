"""Column helpers: safe casts, UTC time parsing and formatting, JSON text and keys.

All of them are built from Spark's built-in expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from paylake.functions.casts import normalize_status, safe_bigint, safe_date, safe_decimal
from paylake.functions.jsontext import canonical_json, has_json_key, json_fields
from paylake.functions.keys import md5_bigint, payload_hash, surrogate_key
from paylake.functions.times import (
    ISO_TIME_PATTERN,
    epoch_micros,
    format_iso,
    parse_utc,
    utc_date,
    whole_seconds_between,
)

__all__ = [
    "ISO_TIME_PATTERN",
    "canonical_json",
    "epoch_micros",
    "format_iso",
    "has_json_key",
    "json_fields",
    "md5_bigint",
    "normalize_status",
    "payload_hash",
    "parse_utc",
    "safe_bigint",
    "safe_date",
    "safe_decimal",
    "surrogate_key",
    "utc_date",
    "whole_seconds_between",
]
