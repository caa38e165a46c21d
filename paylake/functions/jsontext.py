"""Reading and writing JSON text without leaving the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_fields(payload: Column | str, names: Sequence[str]) -> Column:
    """Top-level fields as text in one parse; absent keys and JSON null give NULL.

    Returns a generator column: use it in ``select`` with ``.alias(*names)``.
    """
    return F.json_tuple(F.col(payload) if isinstance(payload, str) else payload, *names)


def has_json_key(payload: Column | str, key: str) -> Column:
    """True when the text is a JSON object that has the key, whatever its value."""
    text = F.col(payload) if isinstance(payload, str) else payload
    return F.coalesce(F.array_contains(F.json_object_keys(text), F.lit(key)), F.lit(False))


def canonical_json(payload: Column | str) -> Column:
    """Compact JSON text with sorted keys; NULL when the text is not valid JSON."""
    text = F.col(payload) if isinstance(payload, str) else payload
    return F.to_json(F.try_parse_json(text))
