"""The text of JSON numbers as it was sent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"


def number_as_sent(document: Column, field: str, value: Column, place: Column | None = None) -> Column:
    """How the document writes the number that its field ``field`` holds: ``50.0`` or ``1e3``, not ``50`` or ``1000.0``.

    A parsed document keeps a number's value but not its text, so the text is looked up: among the
    numbers written after the field's name it is the one with that ``value``. Where several fields of that
    name hold it, the one at ``place`` (from 0) counts, else the last. The result is null when none does, as
    for a name written with escapes.
    """
    written = F.regexp_extract_all(document, F.lit(rf'"{field}"\s*:\s*({_NUMBER}|")'), F.lit(1))

    def same(text: Column) -> Column:
        return F.coalesce(text.try_cast("double") == value, F.lit(False))

    last = F.try_element_at(F.filter(written, same), F.lit(-1))
    if place is None:
        return last
    own = F.get(written, place)
    return F.when(same(own), own).otherwise(last)
