"""Declared data tests on the staged models, offending values, and business rules.

Every test is driven by the feed specs: not_null on each key and on the declared
columns, unique on each key, accepted_values on the declared domains, and
relationships along the declared foreign keys: 46 tests over the eight models.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paylake import feeds
from paylake.operators.references import with_parent_known

NOT_NULL, UNIQUE, ACCEPTED, RELATIONSHIPS = "not_null", "unique", "accepted_values", "relationships"
VIOLATION_SCHEMA = StructType([
    StructField("model", StringType()), StructField("column_name", StringType()),
    StructField("check_name", StringType()), StructField("value", StringType()),
    StructField("occurrences", LongType()),
])


class QualityGateError(RuntimeError):
    """Raised after the report is written when any declared test fails."""


def declared_tests() -> list[tuple[str, str, str]]:
    """(model, column_name, check_name) of every declared test, in declaration order."""
    tests = []
    for spec in feeds.FEEDS.values():
        tests.append((spec.name, spec.key, NOT_NULL))
        tests.extend((spec.name, c, NOT_NULL) for c in spec.not_null)
        tests.append((spec.name, spec.key, UNIQUE))
        tests.extend((spec.name, c, ACCEPTED) for c in spec.accepted)
        tests.extend((spec.name, c, RELATIONSHIPS) for c, _ in spec.relationships)
    return tests


def _checked_values(spec: feeds.FeedSpec, staged: DataFrame) -> DataFrame:
    """One narrow row per (row, applicable check): the key for the unique test, each NULL or out-of-domain
    value for not_null and accepted_values, and each foreign key with the model it points at (``target``)."""
    def entry(column: str, check: str, value: Column, target: str = spec.name) -> Column:
        return F.struct(F.lit(column).alias("column_name"), F.lit(check).alias("check_name"),
                        F.lit(target).alias("target"), value.cast("string").alias("value"))

    entries = [F.when(F.col(spec.key).isNotNull(), entry(spec.key, UNIQUE, F.col(spec.key)))]
    for c in (spec.key, *spec.not_null):
        entries.append(F.when(F.col(c).isNull(), entry(c, NOT_NULL, F.lit(None))))
    for c, domain in spec.accepted.items():
        entries.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(domain)), entry(c, ACCEPTED, F.col(c))))
    for c, parent in spec.relationships:
        entries.append(F.when(F.col(c).isNotNull(), entry(c, RELATIONSHIPS, F.col(c), parent)))
    return staged.select(F.lit(spec.name).alias("model"),
                         F.explode(F.array_compact(F.array(*entries))).alias("v")).select("model", "v.*")


def quality_violation_rows(staged: Mapping[str, DataFrame]) -> DataFrame:
    """One row per failing test and offending value, with the number of staged rows carrying it.

    Every staged model is read once. All checks go through one aggregation, and the keys counted for
    the unique test also tell which foreign keys have a parent, so the suite adds two shuffles to the
    staged models however many tests it runs.
    """
    values = reduce(DataFrame.unionByName, [_checked_values(spec, staged[spec.name]) for spec in feeds.FEEDS.values()])
    counted = values.groupBy("model", "column_name", "check_name", "target", "value").agg(
        F.count(F.lit(1)).alias("occurrences"))
    check, parents = F.col("check_name"), {parent for spec in feeds.FEEDS.values() for _, parent in spec.relationships}
    # Keys seen once matter only where foreign keys point at them.
    needed = counted.where((check != UNIQUE) | (F.col("occurrences") > 1) | F.col("model").isin(sorted(parents)))
    failed = F.when(check == UNIQUE, F.col("occurrences") > 1).when(check == RELATIONSHIPS, ~F.col("known")).otherwise(True)
    return with_parent_known(needed, check == UNIQUE).where(failed).select(
        "model", "column_name", "check_name", "value", "occurrences")


def staging_quality_report(spark: SparkSession, violations: DataFrame) -> DataFrame:
    """All 46 tests with their failure counts and verdicts.

    Failures: NULL rows for not_null, duplicated values for unique, distinct
    outside values for accepted_values, orphan rows for relationships.
    """
    tests = spark.createDataFrame(declared_tests(), "model string, column_name string, check_name string")
    failures = violations.groupBy("model", "column_name", "check_name").agg(
        F.sum(F.when(F.col("check_name").isin(NOT_NULL, RELATIONSHIPS), F.col("occurrences")).otherwise(1)).alias(
            "failures"))
    # 46 test rows: a bounded, tiny side.
    report = F.broadcast(tests).join(failures, ["model", "column_name", "check_name"], "left")
    failures_col = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    return report.select("model", "column_name", "check_name", failures_col.alias("failures"),
                         (failures_col == 0).alias("passed"))


def enforce_quality_gate(report: DataFrame, path: str) -> DataFrame:
    """Write the report to a new path, then fail the run when any test failed."""
    report.write.mode("errorifexists").parquet(path)
    return require_passed(report.sparkSession.read.parquet(path))


def require_passed(written: DataFrame) -> DataFrame:
    """The stored report, or an error that names its failed tests."""
    failed = written.where(~F.col("passed")).select("model", "column_name", "check_name", "failures").collect()
    if failed:
        listed = ", ".join(f"{r.model}.{r.column_name} {r.check_name} ({r.failures})" for r in failed)
        raise QualityGateError(f"{len(failed)} data tests failed: {listed}")
    return written


# Business rules ------------------------------------------------------------------------------
def business_rule_violations(staged: Mapping[str, DataFrame]) -> DataFrame:
    """One row per staged record and broken rule; a rule with a NULL operand is not broken."""
    def broken(model: str, key: str, rule: str, condition) -> DataFrame:
        return staged[model].where(F.coalesce(condition, F.lit(False))).select(
            F.lit(model).alias("model"), F.col(key).alias("record_key"), F.lit(rule).alias("rule_name"))

    amount, fee = F.col("amount_minor"), F.col("fee_minor")
    parts = [
        broken("payment_events", "payment_event_id", "amount_positive", amount <= 0),
        broken("chargebacks", "chargeback_id", "amount_positive", amount <= 0),
        broken("payment_events", "payment_event_id", "fee_within_amount",
               fee.isNotNull() & amount.isNotNull() & ((fee < 0) | (fee > amount))),
        broken("risk_events", "risk_event_id", "score_in_unit_range",
               (F.col("risk_score") < 0) | (F.col("risk_score") > 1)),
        broken("fx_rates", "fx_rate_id", "rate_positive", F.col("conversion_rate") <= 0),
        broken("accounts", "account_id", "opened_before_update", F.col("opened_at") > F.col("updated_at")),
        broken("cards", "card_id", "issued_before_update", F.col("issued_at") > F.col("updated_at")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Single checks: each returns the violating rows, and no rows means a pass ----------------------
def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once, with their counts."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")).where(
        F.col("occurrences") > 1)


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Values outside a case-sensitive list, with their counts; NULL passes."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values))).groupBy(column).agg(
        F.count(F.lit(1)).alias("occurrences"))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent."""
    keys = parent.select(F.col(field).alias("_parent_key"))
    return child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


# Reference SQL (DuckDB) for the data tests and business rules, used by the tests.
def _quality_sql() -> dict[str, str]:
    from paylake.operators.staging import STAGED_SQL

    parts = []
    for spec in feeds.FEEDS.values():
        model = STAGED_SQL[spec.name]
        for c in (spec.key, *spec.not_null):
            parts.append(f"SELECT '{spec.name}' AS model, '{c}' AS column_name, 'not_null' AS check_name, "
                         f"NULL::VARCHAR AS value, count(*) AS occurrences FROM ({model}) WHERE {c} IS NULL "
                         f"HAVING count(*) > 0")
        parts.append(f"SELECT '{spec.name}', '{spec.key}', 'unique', CAST({spec.key} AS VARCHAR), count(*) "
                     f"FROM ({model}) WHERE {spec.key} IS NOT NULL GROUP BY {spec.key} HAVING count(*) > 1")
        for c, domain in spec.accepted.items():
            listed = ", ".join(f"'{v}'" for v in domain)
            parts.append(f"SELECT '{spec.name}', '{c}', 'accepted_values', CAST({c} AS VARCHAR), count(*) "
                         f"FROM ({model}) WHERE {c} IS NOT NULL AND {c} NOT IN ({listed}) GROUP BY {c}")
        for c, parent in spec.relationships:
            pk = feeds.feed(parent).key
            parts.append(f"SELECT '{spec.name}', '{c}', 'relationships', CAST({c} AS VARCHAR), count(*) "
                         f"FROM ({model}) x WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM "
                         f"({STAGED_SQL[parent]}) p WHERE p.{pk} = x.{c}) GROUP BY {c}")
    violations = " UNION ALL ".join(parts)
    tests = " UNION ALL ".join(f"SELECT '{m}' AS model, '{c}' AS column_name, '{k}' AS check_name"
                               for m, c, k in declared_tests())
    report = (
        f"WITH v AS ({violations}), t AS ({tests}) SELECT t.model, t.column_name, t.check_name, "
        f"CAST(coalesce((SELECT CASE WHEN t.check_name IN ('not_null', 'relationships') THEN sum(v.occurrences) "
        f"ELSE count(*) END FROM v WHERE v.model = t.model AND v.column_name = t.column_name AND v.check_name = "
        f"t.check_name), 0) AS BIGINT) AS failures, coalesce((SELECT count(*) FROM v WHERE v.model = t.model AND "
        f"v.column_name = t.column_name AND v.check_name = t.check_name), 0) = 0 AS passed FROM t"
    )
    pe, cb, ri, fx = (STAGED_SQL[n] for n in ("payment_events", "chargebacks", "risk_events", "fx_rates"))
    rules = (
        f"SELECT 'payment_events' AS model, payment_event_id AS record_key, 'amount_positive' AS rule_name FROM ({pe}) "
        f"WHERE amount_minor <= 0 UNION ALL "
        f"SELECT 'chargebacks', chargeback_id, 'amount_positive' FROM ({cb}) WHERE amount_minor <= 0 UNION ALL "
        f"SELECT 'payment_events', payment_event_id, 'fee_within_amount' FROM ({pe}) WHERE NOT (fee_minor >= 0 "
        f"AND fee_minor <= amount_minor) UNION ALL "
        f"SELECT 'risk_events', risk_event_id, 'score_in_unit_range' FROM ({ri}) WHERE NOT (risk_score >= 0 "
        f"AND risk_score <= 1) UNION ALL "
        f"SELECT 'fx_rates', fx_rate_id, 'rate_positive' FROM ({fx}) WHERE conversion_rate <= 0 UNION ALL "
        f"SELECT 'accounts', account_id, 'opened_before_update' FROM ({STAGED_SQL['accounts']}) "
        f"WHERE opened_at > updated_at UNION ALL "
        f"SELECT 'cards', card_id, 'issued_before_update' FROM ({STAGED_SQL['cards']}) WHERE issued_at > updated_at"
    )
    return {"quality_violation_rows": violations, "staging_quality_report": report,
            "business_rule_violations": rules}


QUALITY_SQL = _quality_sql()
QUALITY_VIOLATION_ROWS_SQL = QUALITY_SQL["quality_violation_rows"]
STAGING_QUALITY_REPORT_SQL = QUALITY_SQL["staging_quality_report"]
BUSINESS_RULE_VIOLATIONS_SQL = QUALITY_SQL["business_rule_violations"]
