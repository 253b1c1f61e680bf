"""Flatten landed API responses into the raw market tables.

Each landed response is a row of ``feed_payloads``. A response is parsed once into a Variant
on the executors; its shape is validated, its fields are read with type guards, and arrays
are exploded in place. No step needs a shuffle except choosing one response per run (the
smallest payload_id among accepted responses landed for the same run), which is a grouped
top-1 with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.json_numbers import number_as_sent
from cairn.operators.cleaning import stamp_ingestion
from cairn.operators.dedup import top_row_per_key
from cairn.sources.schemas import ASSET_FIELDS, SENTIMENT_FIELDS

REQUESTED_CURRENCIES = ["ZAR", "GBP", "EUR", "AUD"]
FEEDS_IN_ORDER = ["markets", "sentiment", "fx", "global"]

# Paths a global response must hold as non-NULL numbers, with their output columns.
GLOBAL_FIELDS: list[tuple[str, str, str]] = [
    ("active_cryptocurrencies", "$.data.active_cryptocurrencies", "bigint"),
    ("total_market_cap_usd", "$.data.total_market_cap.usd", "double"),
    ("total_volume_usd", "$.data.total_volume.usd", "double"),
    ("market_cap_percentage_btc", "$.data.market_cap_percentage.btc", "double"),
    ("market_cap_percentage_eth", "$.data.market_cap_percentage.eth", "double"),
    ("market_cap_change_percentage_24h", "$.data.market_cap_change_percentage_24h_usd", "double"),
]

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_number(t: Column) -> Column:
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def _typed(v: Column, path: str, dtype: T.DataType) -> Column:
    """Field at ``path`` as ``dtype`` when its JSON type matches (text for strings, numbers
    for numeric columns), else NULL."""
    t = _type_of(v, path)
    if isinstance(dtype, T.StringType):
        return F.when(t == "STRING", F.try_variant_get(v, path, "string"))
    return F.when(_is_number(t), F.try_variant_get(v, path, dtype.simpleString()))


def _scalar_text(v: Column, field: str, document: Column, place: Column) -> Column:
    """A JSON string as is, a JSON number as the text that was sent, else NULL. ``v`` is the
    element at ``place`` of a list in the ``document``."""
    t, text = _type_of(v, f"$.{field}"), F.try_variant_get(v, f"$.{field}", "string")
    number = number_as_sent(document, field, F.try_variant_get(v, f"$.{field}", "double"), place)
    return F.when(t == "STRING", text).when(_is_number(t), F.coalesce(number, text))


def _elements(v: Column, path: str = "$") -> Column:
    """The elements of a JSON array, NULL for anything else."""
    return F.try_variant_get(v, path, "array<variant>")


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def classify_responses(payloads: DataFrame, feed: str, shape_error) -> DataFrame:
    """Rows of one feed with the parsed payload and a rejection ``reason`` (NULL when the
    response is accepted). ``shape_error(variant)`` returns a reason for a bad shape."""
    rows = payloads.where(F.col("feed") == feed).withColumn("__v", F.try_parse_json("payload"))
    v = F.col("__v")
    reason = (
        F.when(F.col("status_code") != 200, F.concat(F.lit("status_"), F.col("status_code").cast("string")))
        .when(v.isNull(), F.lit("unparsable_json"))
        .otherwise(shape_error(v))
    )
    return rows.withColumn("reason", reason)


def counted_responses(classified: DataFrame) -> DataFrame:
    """Accepted responses, one per run: the smallest payload_id, so a response landed twice
    loads once."""
    accepted = classified.where(F.col("reason").isNull())
    return top_row_per_key(accepted, ["run_at"], [F.col("payload_id").asc()])


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected responses with payload_id and reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "payload_id", "feed", "run_at", "status_code", "reason")


# ---- markets ---------------------------------------------------------------------------------

def _markets_shape(v: Column) -> Column:
    return F.when(_elements(v).isNull(), F.lit("not_an_array")).when(
        ~F.forall(_elements(v), _is_object), F.lit("element_not_an_object"))


def classify_market_payloads(payloads: DataFrame) -> DataFrame:
    return classify_responses(payloads, "markets", _markets_shape)


def ingest_market_payloads(payloads: DataFrame) -> DataFrame:
    """One raw asset row per array element of each counted markets response."""
    counted = counted_responses(classify_market_payloads(payloads))
    elements = stamp_ingestion(counted, F.col("run_at")).select(
        "ingested_at", F.explode(_elements(F.col("__v"))).alias("__e"),
    )
    e = F.col("__e")
    return elements.select(
        *[_typed(e, f"$.{name}", dtype).alias(name) for name, dtype in ASSET_FIELDS], "ingested_at"
    ).select(*[name for name, _ in ASSET_FIELDS], "ingested_at")


# ---- sentiment -------------------------------------------------------------------------------

def _sentiment_shape(v: Column) -> Column:
    return (
        F.when(~_is_object(v), F.lit("not_an_object"))
        .when(_elements(v, "$.data").isNull(), F.lit("no_data_array"))
        .when(~F.forall(_elements(v, "$.data"), _is_object), F.lit("element_not_an_object"))
    )


def classify_sentiment_payloads(payloads: DataFrame) -> DataFrame:
    return classify_responses(payloads, "sentiment", _sentiment_shape)


def ingest_sentiment_payloads(payloads: DataFrame) -> DataFrame:
    """One raw sentiment row per element of ``data`` of each counted response, numbers with the text
    that was sent."""
    counted = counted_responses(classify_sentiment_payloads(payloads))
    elements = stamp_ingestion(counted, F.col("run_at")).select(
        "ingested_at", "payload", F.posexplode(_elements(F.col("__v"), "$.data")).alias("__at", "__e"))
    texts = [_scalar_text(F.col("__e"), name, F.col("payload"), F.col("__at")).alias(name) for name in SENTIMENT_FIELDS]
    return elements.select(*texts, "ingested_at")


# ---- fx --------------------------------------------------------------------------------------

def _fx_shape(v: Column) -> Column:
    return (
        F.when(~F.schema_of_variant(v).startswith("OBJECT"), F.lit("not_an_object"))
        .when(F.coalesce(_type_of(v, "$.date"), F.lit("")) != "STRING", F.lit("no_date_text"))
        .when(~F.coalesce(_type_of(v, "$.rates").startswith("OBJECT"), F.lit(False)), F.lit("no_rates_object"))
    )


def classify_fx_payloads(payloads: DataFrame) -> DataFrame:
    return classify_responses(payloads, "fx", _fx_shape)


def ingest_fx_payloads(payloads: DataFrame, currencies=REQUESTED_CURRENCIES) -> DataFrame:
    """One raw rate row per counted response and requested currency; a currency the
    provider omitted keeps its row with a NULL rate."""
    counted = counted_responses(classify_fx_payloads(payloads))
    per_code = counted.select(
        "run_at", "__v", F.explode(F.array(*[F.lit(c) for c in currencies])).alias("target_currency"))
    rates = F.try_variant_get("__v", "$.rates", "map<string,variant>")
    value = F.try_element_at(rates, F.col("target_currency"))
    value_type = F.schema_of_variant(value)
    rate = F.when(_is_number(value_type), F.try_variant_get(value, "$", "double"))
    return per_code.select(
        F.lit("USD").alias("base_currency"), "target_currency", rate.alias("rate"),
        F.try_variant_get("__v", "$.date", "string").alias("date"),
        F.col("run_at").alias("ingested_at"),
    )


# ---- global ----------------------------------------------------------------------------------

def _global_shape(v: Column) -> Column:
    expr = F.when(~F.schema_of_variant(v).startswith("OBJECT"), F.lit("not_an_object"))
    for _, path, _ in GLOBAL_FIELDS:
        ok = F.coalesce(_is_number(_type_of(v, path)), F.lit(False))
        expr = expr.when(~ok, F.lit(f"missing {path[2:]}"))
    return expr


def classify_global_payloads(payloads: DataFrame) -> DataFrame:
    return classify_responses(payloads, "global", _global_shape)


def ingest_global_payloads(payloads: DataFrame) -> DataFrame:
    """One flat raw row of six market-wide figures per counted global response."""
    counted = counted_responses(classify_global_payloads(payloads))
    return counted.select(
        *[F.try_variant_get("__v", path, dtype).alias(name) for name, path, dtype in GLOBAL_FIELDS],
        F.col("run_at").alias("ingested_at"),
    )


INGESTERS = {
    "markets": ("asset_quotes", ingest_market_payloads, classify_market_payloads),
    "sentiment": ("sentiment_readings", ingest_sentiment_payloads, classify_sentiment_payloads),
    "fx": ("fx_quotes", ingest_fx_payloads, classify_fx_payloads),
    "global": ("global_snapshots", ingest_global_payloads, classify_global_payloads),
}
