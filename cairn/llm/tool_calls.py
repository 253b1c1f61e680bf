"""Link tool calls of chats with their results and write them as training records.

Calls and results meet in a join on conversation and identifier. A call whose arguments refer to
another call's result comes after it: calls are ordered in layers, each of which needs only
results of earlier layers. Arguments are checked against the tool's schema, and each linked pair
is written as canonical JSON: sorted keys, no white space, UTF-8.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.storage import stored
from cairn.llm.words import annotate

REFERENCE = "$result"
"""The key of an argument object that stands for another call's result: ``{"$result": "<call id>"}``."""

_KEY = ["conversation", "call_id", "use"]

_TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "integer": int, "number": (int, float),
}


def canonical_json(value: Any) -> str:
    """Sorted keys and no white space. Values that UTF-8 text can't hold are a ``ValueError``."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    text.encode()
    return text


def _references(value: Any) -> Iterator[str]:
    if isinstance(value, dict):
        if isinstance(value.get(REFERENCE), str):
            yield value[REFERENCE]
        value = list(value.values())
    if isinstance(value, list):
        for item in value:
            yield from _references(item)


def schema_errors(value: Any, schema: Mapping[str, Any], path: str = "$") -> Iterator[str]:
    """Where a value departs from a JSON schema's type, enum, required, properties,
    additionalProperties and items. A reference to another result fits everywhere."""
    if isinstance(value, dict) and REFERENCE in value:
        return
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, _TYPES[k]) and not (isinstance(value, bool) and k in ("integer", "number")) for k in kinds):
        yield f"{path}: not {' or '.join(kinds)}"
        return
    if "enum" in schema and value not in schema["enum"]:
        yield f"{path}: not allowed"
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        yield from (f"{path}.{name}: missing" for name in schema.get("required", ()) if name not in value)
        for name, item in value.items():
            if name in properties:
                yield from schema_errors(item, properties[name], f"{path}.{name}")
            elif schema.get("additionalProperties") is False:
                yield f"{path}.{name}: unknown"
    if isinstance(value, list) and "items" in schema:
        for k, item in enumerate(value):
            yield from schema_errors(item, schema["items"], f"{path}[{k}]")


def _check(part: pa.RecordBatch, schemas: Mapping[str, Mapping[str, Any]]) -> list[pa.Array]:
    checked = []
    for name, text in zip(part.column("name").to_pylist(), part.column("arguments").to_pylist(), strict=True):
        try:
            value = json.loads(text or "")
            problem = "unknown tool" if name not in schemas else next(schema_errors(value, schemas[name]), None)
            checked.append((canonical_json(value), sorted(set(_references(value))), problem))
        except RecursionError:
            checked.append((None, [], "arguments are nested too deeply"))
        except ValueError:
            checked.append((None, [], "arguments are not JSON"))
    plain, needs, problems = zip(*checked, strict=True) if checked else ((), (), ())
    return [pa.array(plain, pa.string()), pa.array(needs, pa.list_(pa.string())), pa.array(problems, pa.string())]


def _records(part: pa.RecordBatch) -> list[pa.Array]:
    """The fields are in the order of their names, as canonical JSON wants them."""
    rows = zip(*(part.column(c).to_pylist() for c in ("canonical", "call_id", "name", "result")), strict=True)
    return [pa.array([None if arguments is None else
                      f'{{"arguments":{arguments},"id":{canonical_json(call)},"name":{canonical_json(name)},"result":{canonical_json(result)}}}'
                      for arguments, call, name, result in rows], pa.string())]


def _meant(rows: DataFrame, calls: DataFrame, call_id: str) -> DataFrame:
    """Add ``use``: which call of that identifier a row means. It is the last one up to the row's turn,
    or the first one if all come later."""
    order = Window.partitionBy("conversation", call_id).orderBy("turn", F.desc("made")).rowsBetween(Window.unboundedPreceding, 0)
    both = rows.withColumn("made", F.lit(0)).unionByName(
        calls.select("conversation", F.col("call_id").alias(call_id), "turn", F.lit(1).alias("made")), allowMissingColumns=True)
    return both.withColumn("use", F.greatest(F.lit(1), F.sum("made").over(order)).cast("int")).where("made = 0").drop("made")


def _layers(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """The layer of each call: 0 without references, else one more than the last call it refers to.

    Each round settles the calls whose references are all settled. What remains when a round
    settles nothing refers to itself in a circle and gets no layer.
    """
    waiting = needs
    settled = [stored(calls.select(*_KEY).join(waiting, _KEY, "left_anti").withColumn("layer", F.lit(0)), "layer0")]
    while not waiting.isEmpty():
        done = settled[-1].select("conversation", F.col("call_id").alias("need"), F.col("use").alias("need_use"))
        rest = stored(waiting.join(done, ["conversation", "need", "need_use"], "left_anti"), "needs")
        fresh = stored(waiting.select(*_KEY).distinct().join(rest, _KEY, "left_anti").withColumn("layer", F.lit(len(settled))), "layer")
        if fresh.isEmpty():
            break
        settled.append(fresh)
        waiting = rest
    return reduce(DataFrame.unionByName, settled)


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping[str, Any]]) -> DataFrame:
    """One row for each call, and one for each result that answers none.

    ``calls`` holds ``conversation``, ``turn``, ``call_id``, ``name`` and ``arguments`` (JSON text);
    ``results`` holds ``conversation``, ``turn``, ``call_id`` and ``result``; other columns are
    ignored. ``schemas`` maps tool names to the schemas of their arguments.

    Returns ``conversation``, ``call_id``, ``use``, ``layer``, ``turn`` (of the call; ordering by layer
    and turn puts every call after those it needs), ``status``, ``problem`` and ``record``. The status
    is ``linked``, ``invalid`` (arguments, with the first problem; a reference to a call that the
    conversation lacks is one), ``circular``, ``unanswered`` or
    ``orphan`` (a result without a call). ``record`` is null unless there is a call with JSON arguments.

    A conversation may use an identifier again: ``use`` numbers its calls by turn, and results and
    references belong to the last call before them. The first result of a call counts, further ones
    are orphans. Rows that are equal in all columns count once. Rows without a conversation or
    identifier can't be linked and are left out.
    """
    named = F.col("conversation").isNotNull() & F.col("call_id").isNotNull()
    ids = Window.partitionBy("conversation", "call_id")
    calls = calls.where(named).select("conversation", "turn", "call_id", "name", "arguments").distinct().withColumn(
        "use", F.row_number().over(ids.orderBy("turn", "name", "arguments")))
    checked = stored(annotate(calls, "canonical string, needs array<string>, problem string",
                              lambda: lambda part: _check(part, schemas), "arguments").drop("arguments"), "calls")

    answers = _meant(results.where(named).select("conversation", "turn", "call_id", "result").distinct(), checked, "call_id")
    answers = answers.withColumn("answer", F.row_number().over(Window.partitionBy(*_KEY).orderBy("turn", "result"))).drop("turn")

    needs = checked.select(*_KEY, "turn", F.explode("needs").alias("need"))
    needs = _meant(needs.withColumnRenamed("use", "own"), checked, "need").select(
        "conversation", "call_id", F.col("own").alias("use"), "need", F.col("use").alias("need_use"))
    made = checked.select("conversation", F.col("call_id").alias("need"), F.col("use").alias("need_use"), F.lit(True).alias("made"))
    needs = stored(needs.join(made, ["conversation", "need", "need_use"], "left"), "needs")
    missing = needs.where("made is null").groupBy(*_KEY).agg(F.concat(F.lit("refers to no call: "), F.min("need")).alias("missing"))
    layers = _layers(checked, needs.where("made").drop("made"))

    checked = checked.join(missing, _KEY, "left").withColumn("problem", F.coalesce("problem", "missing"))
    linked = checked.join(layers, _KEY, "left").withColumn("answer", F.lit(1)).withColumn("call", F.lit(True)).join(
        answers.withColumn("answered", F.lit(True)), [*_KEY, "answer"], "full")
    status = (F.when(F.col("call").isNull(), "orphan").when(F.col("problem").isNotNull(), "invalid")
              .when(F.col("layer").isNull(), "circular").when(F.col("answered").isNull(), "unanswered").otherwise("linked"))
    return annotate(linked.withColumn("status", status), "record string", lambda: _records, "canonical").select(
        *_KEY, "layer", "turn", "status", "problem", "record")
