"""The eight payment feeds: their keys, typed payload fields and accepted values.

One spec per feed drives parsing, staging, histories and the declared data tests.
"""

from __future__ import annotations

from dataclasses import dataclass, field

TEXT = "text"
BIGINT = "bigint"
TIME = "time"
DATE = "date"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str = TEXT
    precision: int = 0
    scale: int = 0
    # Payload times with a fallback take the envelope's event time when they do not parse.
    fallback_to_envelope: bool = False

    @property
    def spark_type(self) -> str:
        if self.kind == TEXT:
            return "string"
        if self.kind == BIGINT:
            return "bigint"
        if self.kind == TIME:
            return "timestamp"
        if self.kind == DATE:
            return "date"
        return f"decimal({self.precision},{self.scale})"


def decimal(name: str, precision: int, scale: int) -> Field:
    return Field(name, "decimal", precision, scale)


@dataclass(frozen=True)
class FeedSpec:
    """How one feed's payload becomes a typed, current-state staged table."""

    name: str
    key: str
    fields: tuple[Field, ...]
    # Entity feeds version by the payload's updated_at; event feeds by event_ts.
    version_column: str
    is_entity: bool
    tracked: tuple[str, ...] = ()
    accepted: dict[str, tuple[str, ...]] = field(default_factory=dict)
    not_null: tuple[str, ...] = ()
    relationships: tuple[tuple[str, str], ...] = ()

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"

    @property
    def staged_columns(self) -> list[str]:
        business = [self.key] + [f.name for f in self.fields]
        if self.is_entity:
            lineage = ["ingestion_batch_id", "source_endpoint", "event_ts", "arrived_at", "payload_hash",
                       "file_name", "loaded_at"]
        else:
            lineage = ["ingestion_batch_id", "source_endpoint", "arrived_at", "payload_hash", "file_name",
                       "loaded_at"]
        return business + lineage

    @property
    def order_columns(self) -> list[str]:
        """Columns deciding the latest delivery of a key, most significant first, all descending."""
        if self.is_entity:
            return ["updated_at", "event_ts", "arrived_at", "loaded_at", "payload_hash", "ingestion_batch_id"]
        return ["event_ts", "arrived_at", "loaded_at", "payload_hash", "ingestion_batch_id"]


# Accepted values of the declared data tests; case-sensitive.
CUSTOMER_SEGMENTS = ("consumer", "small_business", "enterprise")
KYC_STATUSES = ("pending", "approved", "rejected")
RISK_BANDS = ("low", "medium", "high")
PRODUCT_TYPES = ("checking", "savings", "wallet", "merchant_settlement")
ACCOUNT_STATUSES = ("active", "restricted", "closed")
CARD_BRANDS = ("visa", "mastercard", "amex")
CARD_TYPES = ("debit", "credit", "virtual")
CARD_STATUSES = ("active", "blocked", "expired")
PRICING_TIERS = ("standard", "plus", "strategic")
PAYMENT_STATUSES = ("authorized", "captured", "settled", "refunded")
CHARGEBACK_REASONS = ("fraud", "duplicate", "product_not_received", "merchant_dispute")
CHARGEBACK_STATUSES = ("open", "won", "lost")
RISK_REASONS = ("velocity", "ip_mismatch", "device_reuse", "chargeback_history", "sanctions_match")
RISK_DECISIONS = ("approve", "review", "decline")
BASE_CURRENCIES = ("USD",)

CUSTOMERS = FeedSpec(
    name="customers",
    key="customer_id",
    fields=(Field("customer_segment"), Field("country_code"), Field("preferred_currency"), Field("kyc_status"),
            Field("risk_band"), Field("updated_at", TIME, fallback_to_envelope=True)),
    version_column="updated_at",
    is_entity=True,
    tracked=("customer_segment", "country_code", "preferred_currency", "kyc_status", "risk_band"),
    accepted={"customer_segment": CUSTOMER_SEGMENTS, "kyc_status": KYC_STATUSES, "risk_band": RISK_BANDS},
)

ACCOUNTS = FeedSpec(
    name="accounts",
    key="account_id",
    fields=(Field("customer_id"), Field("product_type"), Field("account_status"), Field("country_code"),
            Field("currency_code"), Field("opened_at", TIME), Field("updated_at", TIME, fallback_to_envelope=True)),
    version_column="updated_at",
    is_entity=True,
    tracked=("customer_id", "product_type", "account_status", "country_code", "currency_code"),
    accepted={"product_type": PRODUCT_TYPES, "account_status": ACCOUNT_STATUSES},
    not_null=("customer_id",),
    relationships=(("customer_id", "customers"),),
)

CARDS = FeedSpec(
    name="cards",
    key="card_id",
    fields=(Field("account_id"), Field("card_brand"), Field("card_type"), Field("card_status"),
            Field("issued_at", TIME), Field("updated_at", TIME, fallback_to_envelope=True)),
    version_column="updated_at",
    is_entity=True,
    tracked=("account_id", "card_brand", "card_type", "card_status"),
    accepted={"card_brand": CARD_BRANDS, "card_type": CARD_TYPES, "card_status": CARD_STATUSES},
    not_null=("account_id",),
    relationships=(("account_id", "accounts"),),
)

MERCHANTS = FeedSpec(
    name="merchants",
    key="merchant_id",
    fields=(Field("merchant_name"), Field("merchant_country"), Field("merchant_category_code"),
            Field("pricing_tier"), Field("updated_at", TIME, fallback_to_envelope=True)),
    version_column="updated_at",
    is_entity=True,
    tracked=("merchant_name", "merchant_country", "merchant_category_code", "pricing_tier"),
    accepted={"pricing_tier": PRICING_TIERS},
)

PAYMENT_EVENTS = FeedSpec(
    name="payment_events",
    key="payment_event_id",
    fields=(Field("payment_id"), Field("customer_id"), Field("account_id"), Field("card_id"), Field("merchant_id"),
            Field("payment_status"), Field("country_code"), Field("currency_code"), Field("amount_minor", BIGINT),
            Field("fee_minor", BIGINT), Field("event_ts", TIME, fallback_to_envelope=True),
            Field("ingested_at", TIME)),
    version_column="event_ts",
    is_entity=False,
    accepted={"payment_status": PAYMENT_STATUSES},
    not_null=("payment_id", "amount_minor", "fee_minor"),
    relationships=(("customer_id", "customers"), ("account_id", "accounts"), ("card_id", "cards"),
                   ("merchant_id", "merchants")),
)

CHARGEBACKS = FeedSpec(
    name="chargebacks",
    key="chargeback_id",
    fields=(Field("payment_id"), Field("merchant_id"), Field("chargeback_reason"), Field("chargeback_status"),
            Field("amount_minor", BIGINT), Field("event_ts", TIME, fallback_to_envelope=True)),
    version_column="event_ts",
    is_entity=False,
    accepted={"chargeback_reason": CHARGEBACK_REASONS, "chargeback_status": CHARGEBACK_STATUSES},
    not_null=("amount_minor",),
)

RISK_EVENTS = FeedSpec(
    name="risk_events",
    key="risk_event_id",
    fields=(Field("payment_id"), Field("device_id"), Field("risk_reason"), decimal("risk_score", 10, 4),
            Field("decision"), Field("event_ts", TIME, fallback_to_envelope=True)),
    version_column="event_ts",
    is_entity=False,
    accepted={"decision": RISK_DECISIONS, "risk_reason": RISK_REASONS},
    not_null=("risk_score",),
)

FX_RATES = FeedSpec(
    name="fx_rates",
    key="fx_rate_id",
    fields=(Field("base_currency"), Field("quote_currency"), Field("rate_date", DATE),
            decimal("conversion_rate", 18, 6), Field("event_ts", TIME, fallback_to_envelope=True)),
    version_column="event_ts",
    is_entity=False,
    accepted={"base_currency": BASE_CURRENCIES},
    not_null=("quote_currency", "conversion_rate"),
)

FEEDS: dict[str, FeedSpec] = {
    spec.name: spec
    for spec in (CUSTOMERS, ACCOUNTS, CARDS, MERCHANTS, PAYMENT_EVENTS, CHARGEBACKS, RISK_EVENTS, FX_RATES)
}
FEED_NAMES = tuple(FEEDS)


def feed(name: str) -> FeedSpec:
    """The spec of a known feed; unknown feeds are rejected."""
    try:
        return FEEDS[name]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; expected one of {', '.join(FEED_NAMES)}") from None
