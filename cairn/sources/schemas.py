"""Declared schemas of the raw tables and of the landed API payloads.

Raw tables are read with these schemas instead of inferring one per file, so a batch in
which a column happens to be all-NULL or all-integer cannot change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Market listing fields, in the order the market feed delivers them.
ASSET_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", S), ("symbol", S), ("name", S),
    ("current_price", D), ("market_cap", D), ("market_cap_rank", L), ("total_volume", D),
    ("high_24h", D), ("low_24h", D), ("price_change_24h", D), ("price_change_percentage_24h", D),
    ("market_cap_change_24h", D), ("market_cap_change_percentage_24h", D),
    ("circulating_supply", D), ("total_supply", D), ("max_supply", D), ("ath", D), ("atl", D),
    ("last_updated", S),
]

ASSET_QUOTES = _struct(*ASSET_FIELDS, ("ingested_at", S))

FX_QUOTES = _struct(
    ("base_currency", S), ("target_currency", S), ("rate", D), ("date", S), ("ingested_at", S)
)

# Fields of a day's sentiment, all read as text.
SENTIMENT_FIELDS = ["value", "value_classification", "timestamp", "time_until_update"]

SENTIMENT_READINGS = _struct(*[(name, S) for name in SENTIMENT_FIELDS], ("ingested_at", S))

GLOBAL_SNAPSHOTS = _struct(
    ("active_cryptocurrencies", L), ("total_market_cap_usd", D), ("total_volume_usd", D),
    ("market_cap_percentage_btc", D), ("market_cap_percentage_eth", D),
    ("market_cap_change_percentage_24h", D), ("ingested_at", S),
)

FEED_PAYLOADS = _struct(
    ("payload_id", L), ("feed", S), ("run_at", S), ("fetched_at", TS), ("status_code", I),
    ("payload", S),
)

TRACK_EVENTS = _struct(
    ("event_id", S), ("user_id", S), ("anonymous_id", S), ("event_name", S), ("timestamp", TS),
    ("properties", S), ("_ingested_at", TS),
)

SHOP_ORDERS = _struct(
    ("order_id", S), ("order_number", L), ("customer_id", S), ("customer_email", S),
    ("financial_status", S), ("fulfillment_status", S), ("total_price", S),
    ("subtotal_price", S), ("total_discounts", S), ("total_tax", S), ("currency", S),
    ("line_items_count", L), ("source_name", S), ("referring_site", S),
    ("shipping_address_country", S), ("shipping_address_city", S), ("created_at", S),
    ("updated_at", S), ("processed_at", S), ("_ingested_at", TS),
)

CARD_CHARGES = _struct(
    ("charge_id", S), ("payment_intent_id", S), ("customer_id", S), ("amount", L),
    ("amount_refunded", L), ("currency", S), ("status", S), ("payment_method_type", S),
    ("card_brand", S), ("card_last4", S), ("subscription_id", S), ("invoice_id", S),
    ("failure_code", S), ("failure_message", S), ("created", S), ("_ingested_at", TS),
)

FX_DIRECT_QUOTES = FX_QUOTES

IDENTIFY_CALLS = _struct(
    ("call_id", S), ("user_id", S), ("anonymous_id", S), ("method", S), ("identified_at", TS), ("_ingested_at", TS),
)

# The shop's checkout exports charges without payment intents, subscriptions and invoices; those columns read as NULL.
CHECKOUT_CHARGES = CARD_CHARGES

CARD_CUSTOMERS = _struct(("customer_id", S), ("shop_customer_id", S))

RAW_TABLES: dict[str, T.StructType] = {
    "asset_quotes": ASSET_QUOTES,
    "fx_quotes": FX_QUOTES,
    "sentiment_readings": SENTIMENT_READINGS,
    "global_snapshots": GLOBAL_SNAPSHOTS,
    "feed_payloads": FEED_PAYLOADS,
    "track_events": TRACK_EVENTS,
    "shop_orders": SHOP_ORDERS,
    "card_charges": CARD_CHARGES,
    "fx_direct_quotes": FX_DIRECT_QUOTES,
    "identify_calls": IDENTIFY_CALLS,
    "checkout_charges": CHECKOUT_CHARGES,
    "card_customers": CARD_CUSTOMERS,
}
