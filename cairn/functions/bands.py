"""Threshold bands and signals as column expressions (first matching band wins)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Daily price change bands, in percent points: value >= threshold gets the label.
PERFORMANCE_BANDS: list[tuple[float, str]] = [
    (10, "Strong Gainer"),
    (2, "Gainer"),
    (-2, "Stable"),
    (-10, "Loser"),
]
PERFORMANCE_DEFAULT = "Strong Loser"

# Sentiment index zones (score 0..100): value >= threshold gets the label.
SENTIMENT_ZONES: list[tuple[float, str]] = [
    (75, "Extreme Greed"),
    (55, "Greed"),
    (45, "Neutral"),
    (25, "Fear"),
]
SENTIMENT_DEFAULT = "Extreme Fear"

# Market risk signal labels.
HIGH_CAPITULATION_RISK = "High Capitulation Risk"
OVERHEATING_MARKET = "Overheating Market"
NORMAL_CONDITIONS = "Normal Conditions"
RISK_SIGNALS = [HIGH_CAPITULATION_RISK, OVERHEATING_MARKET, NORMAL_CONDITIONS]


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(value: Column | str, bands: Sequence[tuple[float, str]], default: str) -> Column:
    """CASE chain: the label of the first band whose threshold ``value`` reaches, else default.

    NULL falls through to the default. NaN is turned into NULL first, because NaN compares
    greater than every number in Spark and would otherwise land in the top band.
    """
    v = as_column(value)
    v = F.when(F.isnan(v), F.lit(None)).otherwise(v)
    expr = None
    for threshold, label in bands:
        cond = v >= F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def performance_category(pct_change: Column | str) -> Column:
    return band(pct_change, PERFORMANCE_BANDS, PERFORMANCE_DEFAULT)


def sentiment_zone(score: Column | str) -> Column:
    return band(score, SENTIMENT_ZONES, SENTIMENT_DEFAULT)


def risk_signal(score: Column | str, cap_change: Column | str) -> Column:
    """Fear with a falling market is capitulation risk; greed with a rising market is
    overheating; anything else, NULLs included, is normal."""
    s, c = as_column(score), as_column(cap_change)
    return (
        F.when((s < 25) & (c < 0), F.lit(HIGH_CAPITULATION_RISK))
        .when((s > 75) & (c > 0), F.lit(OVERHEATING_MARKET))
        .otherwise(F.lit(NORMAL_CONDITIONS))
    )
