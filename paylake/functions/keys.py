"""Deterministic keys derived from values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "__null__"
SEPARATOR = "|"


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 of the values as text joined by a pipe, with __null__ standing in for NULL.

    Order matters and nothing is escaped, so ('a|b', 'c') and ('a', 'b|c') collide.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_TOKEN)) for c in cols]
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def md5_bigint(text: Column) -> Column:
    """A stable bigint id: the first 15 hex digits of md5(text)."""
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def payload_hash(*cols: Column | str) -> Column:
    """MD5 of the named columns as compact JSON with sorted keys, so column order does not matter.

    NULL fields are kept as JSON null, so a missing value and an absent column differ.
    """
    named = sorted(((c if isinstance(c, str) else c._jc.toString()), c) for c in cols)
    struct = F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(n) for n, c in named])
    return F.md5(F.to_json(struct, {"ignoreNullFields": "false"}))
