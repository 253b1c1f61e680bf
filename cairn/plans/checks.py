"""The declared data checks of the ten checked models, and the report that gates publishing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from cairn.functions.bands import PERFORMANCE_BANDS, PERFORMANCE_DEFAULT, RISK_SIGNALS, SENTIMENT_DEFAULT, SENTIMENT_ZONES
from cairn.functions.events import CLEAN_EVENT_NAMES
from cairn.operators.quality import ACCEPTED_VALUES, NOT_NULL, UNIQUE, Rule, check_report
from cairn.plans.commerce import BUSINESS_LINES

PERFORMANCE_LABELS = tuple(label for _, label in PERFORMANCE_BANDS) + (PERFORMANCE_DEFAULT,)
ZONE_LABELS = tuple(label for _, label in SENTIMENT_ZONES) + (SENTIMENT_DEFAULT,)


def _nn(*cols: str) -> list[Rule]:
    return [Rule(c, NOT_NULL) for c in cols]


# Declared checks per model (47 in all).
MODEL_RULES: dict[str, list[Rule]] = {
    "stg_markets": _nn("coin_id", "coin_symbol", "current_price_usd", "ingestion_date") + [Rule("coin_id", UNIQUE)],
    "stg_sentiment": _nn("fear_greed_value", "sentiment_date"),
    "stg_fx_rates": _nn("target_currency", "exchange_rate", "rate_date"),
    "stg_global_market": _nn("total_market_cap_usd", "btc_dominance_pct"),
    "mart_asset_performance": _nn("coin_id", "coin_symbol", "current_price_usd", "market_cap_rank",
                                  "performance_category")
    + [Rule("coin_id", UNIQUE), Rule("performance_category", ACCEPTED_VALUES, PERFORMANCE_LABELS)],
    "mart_market_sentiment": _nn("fear_greed_value", "sentiment_zone", "market_risk_signal")
    + [Rule("sentiment_zone", ACCEPTED_VALUES, ZONE_LABELS),
       Rule("market_risk_signal", ACCEPTED_VALUES, tuple(RISK_SIGNALS))],
    "mart_multi_currency_prices": _nn("coin_symbol", "current_price_usd", "price_zar", "market_cap_rank"),
    "stg_events": _nn("event_id", "unified_user_id", "event_name_clean", "timestamp", "_ingested_at")
    + [Rule("event_id", UNIQUE), Rule("event_name_clean", ACCEPTED_VALUES, tuple(CLEAN_EVENT_NAMES))],
    "fct_revenue_by_channel": _nn("transaction_id", "business_line", "net_revenue", "revenue_month")
    + [Rule("transaction_id", UNIQUE), Rule("business_line", ACCEPTED_VALUES, tuple(BUSINESS_LINES))],
    "fct_user_retention": _nn("cohort_month", "months_since_acquisition", "cohort_users", "retained_users",
                              "acquired_via_nfc")
    + [Rule("acquired_via_nfc", ACCEPTED_VALUES, (0, 1))],
}

MARKET_MODELS = ["stg_markets", "stg_sentiment", "stg_fx_rates", "stg_global_market",
                 "mart_asset_performance", "mart_market_sentiment", "mart_multi_currency_prices"]
COMMERCE_CHECKED_MODELS = ["stg_events", "fct_revenue_by_channel", "fct_user_retention"]


def model_report(name: str, df: DataFrame) -> DataFrame:
    return check_report(name, df, MODEL_RULES[name])


def quality_report(models: dict[str, DataFrame]) -> DataFrame:
    """One row per declared check of every given model."""
    return reduce(DataFrame.unionByName, [model_report(name, df) for name, df in models.items()])
