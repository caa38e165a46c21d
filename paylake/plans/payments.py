"""Payment activity rollups over staged events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions import utc_date


def daily_payment_totals(staged_events: DataFrame) -> DataFrame:
    """Events, amount and fees per UTC day, currency and status of the staged events.

    NULL values form their own groups; text is neither trimmed nor case-folded.
    The aggregate is partial before the shuffle, so hot groups stay cheap.
    """
    return (
        staged_events.groupBy(
            utc_date("event_ts").alias("event_date"), "currency_code", "payment_status"
        ).agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("amount_minor").alias("amount_minor"),
            F.sum("fee_minor").alias("fee_minor"),
        )
    )


# Reference SQL (DuckDB): daily totals over the staged payment events.
def _daily_totals_sql() -> str:
    from paylake.operators.staging import STAGE_PAYMENT_EVENTS_SQL

    return (
        "SELECT CAST(event_ts AS DATE) AS event_date, currency_code, payment_status,\n"
        "       count(*) AS events, CAST(sum(amount_minor) AS BIGINT) AS amount_minor,\n"
        "       CAST(sum(fee_minor) AS BIGINT) AS fee_minor\n"
        f"FROM ({STAGE_PAYMENT_EVENTS_SQL})\nGROUP BY ALL"
    )


DAILY_PAYMENT_TOTALS_SQL = _daily_totals_sql()
