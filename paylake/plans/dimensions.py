"""Conformed dimensions with md5 surrogate keys, and type 2 histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.feeds import FeedSpec
from paylake.functions import surrogate_key
from paylake.operators.history import scd2_history


def _key_if_present(child: DataFrame, fk: str, parent: DataFrame, parent_key: str, alias: str) -> DataFrame:
    """Add the parent's surrogate key when the child's foreign key exists in the parent.

    The parent is unique on its key, so the left join keeps the child's grain.
    """
    present = parent.select(F.col(parent_key).alias(f"_p_{alias}"))
    joined = child.join(present, F.col(fk) == F.col(f"_p_{alias}"), "left")
    return joined.withColumn(alias, F.when(F.col(f"_p_{alias}").isNotNull(), surrogate_key(fk))).drop(
        f"_p_{alias}"
    )


def dim_customers(stage_customers: DataFrame) -> DataFrame:
    """One row per staged customer with its key and a KYC-approved flag."""
    return stage_customers.select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        F.coalesce(F.col("kyc_status") == F.lit("approved"), F.lit(False)).alias("is_kyc_approved"),
        "customer_segment",
        "country_code",
        "preferred_currency",
        "kyc_status",
        "risk_band",
        "updated_at",
    )


def dim_accounts(stage_accounts: DataFrame, stage_customers: DataFrame) -> DataFrame:
    """One row per staged account with its key and its customer's key (NULL for orphans)."""
    with_customer = _key_if_present(stage_accounts, "customer_id", stage_customers, "customer_id", "customer_key")
    return with_customer.select(
        surrogate_key("account_id").alias("account_key"),
        "account_id",
        "customer_key",
        "customer_id",
        "product_type",
        "account_status",
        "country_code",
        "currency_code",
        "opened_at",
        "updated_at",
    )


def dim_cards(stage_cards: DataFrame, accounts_dim: DataFrame) -> DataFrame:
    """One row per staged card with card, account and customer keys."""
    parents = accounts_dim.select(
        F.col("account_id").alias("_a_account_id"), "account_key", F.col("customer_key").alias("_a_customer_key")
    )
    joined = stage_cards.join(parents, F.col("account_id") == F.col("_a_account_id"), "left")
    return joined.select(
        surrogate_key("card_id").alias("card_key"),
        "card_id",
        "account_key",
        F.col("_a_customer_key").alias("customer_key"),
        "account_id",
        "card_brand",
        "card_type",
        "card_status",
        "issued_at",
        "updated_at",
    )


def dim_merchants(stage_merchants: DataFrame) -> DataFrame:
    """One row per staged merchant; the name keeps padding, case and Unicode as sent."""
    return stage_merchants.select(
        surrogate_key("merchant_id").alias("merchant_key"),
        "merchant_id",
        "merchant_name",
        "merchant_country",
        "merchant_category_code",
        "pricing_tier",
        "updated_at",
    )


def entity_history(versions: DataFrame, spec: FeedSpec) -> DataFrame:
    """Type 2 history of a staged entity's tracked attributes, by updated_at."""
    tie_order = [c for c in spec.order_columns if c != spec.version_column]
    return scd2_history(versions, spec.key, spec.version_column, tie_order, spec.tracked)


# Reference SQL (DuckDB) for the dimensions and histories, used by the tests.
def _dimension_sql() -> dict[str, str]:
    from paylake import feeds
    from paylake.operators.staging import STAGED_SQL, VERSIONS_SQL

    sc, sa, scd, sm = (STAGED_SQL[n] for n in ("customers", "accounts", "cards", "merchants"))
    sql = {
        "dim_customers": f"SELECT md5(coalesce(customer_id, '__null__')) AS customer_key, customer_id, "
        f"coalesce(kyc_status = 'approved', false) AS is_kyc_approved, customer_segment, country_code, "
        f"preferred_currency, kyc_status, risk_band, updated_at FROM ({sc})",
        "dim_accounts": f"SELECT md5(coalesce(a.account_id, '__null__')) AS account_key, a.account_id, "
        f"CASE WHEN c.customer_id IS NOT NULL THEN md5(c.customer_id) END AS customer_key, a.customer_id, "
        f"a.product_type, a.account_status, a.country_code, a.currency_code, a.opened_at, a.updated_at "
        f"FROM ({sa}) a LEFT JOIN ({sc}) c ON a.customer_id = c.customer_id",
        "dim_merchants": f"SELECT md5(coalesce(merchant_id, '__null__')) AS merchant_key, merchant_id, "
        f"merchant_name, merchant_country, merchant_category_code, pricing_tier, updated_at FROM ({sm})",
    }
    sql["dim_cards"] = (
        f"SELECT md5(coalesce(k.card_id, '__null__')) AS card_key, k.card_id, d.account_key, d.customer_key, "
        f"k.account_id, k.card_brand, k.card_type, k.card_status, k.issued_at, k.updated_at "
        f"FROM ({scd}) k LEFT JOIN ({sql['dim_accounts']}) d ON k.account_id = d.account_id"
    )
    for name in ("customers", "accounts", "cards", "merchants"):
        spec = feeds.feed(name)
        ties = ", ".join(f"{c} DESC NULLS LAST" for c in spec.order_columns if c != "updated_at")
        tracked = ", ".join(spec.tracked)
        changed = " OR ".join(
            f"{c} IS DISTINCT FROM lag({c}) OVER (PARTITION BY {spec.key} ORDER BY updated_at NULLS FIRST)"
            for c in spec.tracked
        )
        sql[f"{spec.name[:-1]}_history"] = (
            f"WITH v AS (SELECT *, row_number() OVER (PARTITION BY {spec.key}, updated_at ORDER BY {ties}) AS n "
            f"FROM ({VERSIONS_SQL[name]}) WHERE {spec.key} IS NOT NULL), "
            f"one AS (SELECT * FROM v WHERE n = 1), "
            f"marked AS (SELECT *, row_number() OVER (PARTITION BY {spec.key} ORDER BY updated_at NULLS FIRST) AS k, "
            f"({changed}) AS changed FROM one), "
            f"kept AS (SELECT * FROM marked WHERE k = 1 OR changed) "
            f"SELECT {spec.key}, updated_at AS valid_from, "
            f"lead(updated_at) OVER (PARTITION BY {spec.key} ORDER BY updated_at NULLS FIRST) AS valid_to, "
            f"lead(1) OVER (PARTITION BY {spec.key} ORDER BY updated_at NULLS FIRST) IS NULL AS is_current, "
            f"{tracked} FROM kept"
        )
    return sql


_DIMENSION_SQL = _dimension_sql()
DIM_CUSTOMERS_SQL = _DIMENSION_SQL["dim_customers"]
DIM_ACCOUNTS_SQL = _DIMENSION_SQL["dim_accounts"]
DIM_CARDS_SQL = _DIMENSION_SQL["dim_cards"]
DIM_MERCHANTS_SQL = _DIMENSION_SQL["dim_merchants"]
CUSTOMER_HISTORY_SQL = _DIMENSION_SQL["customer_history"]
ACCOUNT_HISTORY_SQL = _DIMENSION_SQL["account_history"]
CARD_HISTORY_SQL = _DIMENSION_SQL["card_history"]
MERCHANT_HISTORY_SQL = _DIMENSION_SQL["merchant_history"]
