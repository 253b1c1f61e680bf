"""Event identity, event-name taxonomy and typed fields of the JSON properties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairn.functions.bands import as_column
from cairn.functions.json_numbers import number_as_sent

# Event-name taxonomy: raw spellings (matched after lower-casing, without trimming) and the
# clean name each maps to. Anything else, NULL included, is the default.
EVENT_TAXONOMY: dict[str, list[str]] = {
    "page_viewed": ["page viewed", "page_viewed"],
    "user_signed_up": ["signup", "sign_up"],
    "add_to_cart": ["add to cart", "add_to_cart"],
    "purchase": ["purchase", "order_completed"],
    "login": ["login"],
    "nfc_tap": ["nfc_tap", "card_tap"],
    "profile_view": ["profile_view", "profile viewed"],
}
UNKNOWN_EVENT = "unknown_event"
CLEAN_EVENT_NAMES = list(EVENT_TAXONOMY) + [UNKNOWN_EVENT]

# Text properties extracted from the JSON properties: output column -> JSON field.
TEXT_PROPERTIES: dict[str, str] = {
    "page": "page",
    "signup_method": "method",
    "product_id": "product_id",
    "order_id": "order_id",
    "card_id": "card_id",
    "profile_id": "profile_id",
}
NUMERIC_PROPERTIES: dict[str, str] = {"revenue": "revenue"}


def unified_user_id(user_id: Column | str = "user_id", anonymous_id: Column | str = "anonymous_id") -> Column:
    """The logged-in user id, else the device id (a per-row fallback)."""
    return F.coalesce(as_column(user_id), as_column(anonymous_id))


def clean_event_name(event_name: Column | str = "event_name") -> Column:
    """Map a raw event name onto the taxonomy; applied once, since it is not idempotent."""
    lowered = F.lower(as_column(event_name))
    expr = None
    for clean, spellings in EVENT_TAXONOMY.items():
        cond = lowered.isin(spellings)
        expr = F.when(cond, F.lit(clean)) if expr is None else expr.when(cond, F.lit(clean))
    return expr.otherwise(F.lit(UNKNOWN_EVENT))


# Casts also read Java's type suffixes, as in "12.5d"; such text is no number.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _field_type(variant: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{field}", "variant"))


def _is_scalar_text_or_number(type_name: Column) -> Column:
    return (type_name == "STRING") | type_name.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | type_name.startswith("DECIMAL")


def text_property(variant: Column, field: str, document: Column | str | None = None) -> Column:
    """A top-level JSON field as text when it is a string or a number, else NULL (objects,
    arrays, booleans, JSON null, absent fields and unparsable documents). Given the ``document``
    from which the variant was parsed, a number keeps the text that it has there."""
    type_name, text = _field_type(variant, field), F.try_variant_get(variant, f"$.{field}", "string")
    if document is None:
        return F.when(_is_scalar_text_or_number(type_name), text)
    number = number_as_sent(as_column(document), field, F.try_variant_get(variant, f"$.{field}", "double"))
    return F.when(type_name == "STRING", text).when(_is_scalar_text_or_number(type_name), F.coalesce(number, text))


def numeric_property(variant: Column, field: str) -> Column:
    """A top-level JSON field as a double when it is a number or numeric text, else NULL."""
    type_name = _field_type(variant, field)
    numeric = (type_name != "STRING") | F.try_variant_get(variant, f"$.{field}", "string").rlike(_NUMBER)
    return F.when(_is_scalar_text_or_number(type_name) & numeric,
                  F.try_variant_get(variant, f"$.{field}", "double"))


def parsed_properties(properties: Column | str = "properties") -> Column:
    """Parse the JSON properties once into a variant; unparsable text gives NULL."""
    return F.try_parse_json(as_column(properties))


def is_json_object(text: Column | str) -> Column:
    """True when the text parses as JSON and is an object (valid JSON that opens with a brace
    is an object; checking the first character avoids deriving the schema of large documents)."""
    t = as_column(text)
    return F.try_parse_json(t).isNotNull() & t.rlike(r"^\s*\{")
