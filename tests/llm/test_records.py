"""Web archives and tool-call records."""

import datetime as dt
import json

from cairn.llm.tool_calls import link_tool_calls
from cairn.llm.warc import archive_pages, page_key


def test_archive_round_trip(spark, scratch):
    pages = [(1, "http://a/\n", "same é"), (2, None, "same é"), (3, "http://b", None), (4, "http://c", "x\r\n\r\ny" * 9000), (None, "http://d", "same é")]
    archive_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string"), scratch, dt.datetime(2024, 1, 2))
    records = spark.read.format("warc").load(scratch).select("*", page_key("record_id").alias("page"), page_key("refers_to").alias("of"))
    found = {r["page"]: r for r in records.collect()}
    assert {k: (r["record_type"], r["of"], r["payload_bytes"]) for k, r in found.items()} == {
        1: ("revisit", 2, 7), 2: ("response", None, 7), 3: ("response", None, 0), 4: ("response", None, 54000), None: ("revisit", 2, 7)}
    assert bytes(found[2]["payload"]).decode() == "same é" and bytes(found[4]["payload"]).decode() == pages[3][2] and found[1]["payload"] is None
    assert found[1]["target_uri"] == "http://a/%0A" and found[2]["target_uri"] is None
    narrow = spark.read.format("warc").schema("record_id string, record_type string").load(scratch).where("record_type = 'revisit'")
    assert narrow.count() == 2


def test_archive_of_nothing(spark, scratch):
    archive_pages(spark.createDataFrame([], "page_id bigint, url string, html string"), scratch, dt.datetime(2024, 1, 2))
    assert spark.read.format("warc").load(scratch).count() == 0


def test_tool_calls(spark):
    # chat turns made up for the test
    need = lambda c: json.dumps({"q": {"$result": c}})
    calls = [(1, 1, "a", "f", '{"q": "é", "b": 1}'), (1, 3, "b", "f", need("a")), (1, 2, "c", "f", need("b")), (1, 5, "d", "f", need("e")), (1, 6, "e", "f", need("d")),
             (1, 7, "g", "f", "{"), (1, 8, "h", "none", "{}"), (1, 9, "i", "f", '{"q": 1}'), (2, 1, "a", "f", '{"q": "z"}'), (1, 9, "a", "f", "{}"), (None, 1, "a", "f", "{}"), (1, 1, None, "f", "{}")]
    results = [(1, 2, "a", "R"), (1, 4, "b", "S"), (1, 4, "c", None), (1, 9, "z", "lost"), (1, 8, "d", ""), (1, 8, "e", ""), (1, 2, "a", "R")]
    schemas = {"f": {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}}}}
    found = {(r["conversation"], r["call_id"], *([r["use"]] if r["use"] > 1 else [])): r for r in link_tool_calls(
        spark.createDataFrame(calls, "conversation int, turn int, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conversation int, turn int, call_id string, result string"), schemas).collect()}
    assert {k: (r["layer"], r["status"]) for k, r in found.items()} == {
        (1, "a"): (0, "linked"), (1, "b"): (1, "linked"), (1, "c"): (2, "linked"), (1, "d"): (None, "circular"), (1, "e"): (None, "circular"),
        (1, "g"): (0, "invalid"), (1, "h"): (0, "invalid"), (1, "i"): (0, "invalid"), (2, "a"): (0, "unanswered"), (1, "z"): (None, "orphan"), (1, "a", 2): (0, "invalid")}
    assert found[1, "a"]["record"] == '{"arguments":{"b":1,"q":"é"},"id":"a","name":"f","result":"R"}'


def test_reference_to_a_missing_call(spark):
    # chat turns made up for the test
    calls = [(1, 1, "a", "f", '{"q": {"$result": "gone"}}'), (1, 3, "b", "f", '{"q": {"$result": "a"}}')]
    found = link_tool_calls(
        spark.createDataFrame(calls, "conversation int, turn int, call_id string, name string, arguments string"),
        spark.createDataFrame([(1, 2, "a", "R"), (1, 4, "b", "S")], "conversation int, turn int, call_id string, result string"), {"f": {}})
    assert {r["call_id"]: (r["status"], r["problem"]) for r in found.collect()} == {
        "a": ("invalid", "refers to no call: gone"), "b": ("linked", None)}


CALLS = "conversation int, turn int, call_id string, name string, arguments string"
RESULTS = "conversation int, turn int, call_id string, result string"


def test_identifiers_used_again(spark):
    # chat turns made up for the test: numbering starts afresh in each turn
    call = lambda turn, text: (1, turn, "1", "f", json.dumps({"q": text}))
    calls = [call(1, "x"), call(3, "y"), call(5, "z"), (1, 6, "2", "f", json.dumps({"q": {"$result": "1"}}))]
    results = [(1, 2, "1", "X"), (1, 6, "1", "Z"), (1, 7, "1", "more"), (1, 7, "2", "W")]
    found = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), {"f": {}}).collect()
    rows = sorted((r["call_id"], r["use"], r["turn"] or 0, r["status"], json.loads(r["record"])["result"] if r["record"] else None) for r in found)
    assert rows == [("1", 1, 1, "linked", "X"), ("1", 2, 3, "unanswered", None), ("1", 3, 0, "orphan", None), ("1", 3, 5, "linked", "Z"), ("2", 1, 6, "linked", "W")]


def test_odd_arguments_are_reported(spark):
    # arguments made up for the test
    odd = {"surrogate": '{"q": "\\ud800"}', "deep": '{"q": ' + "[" * 3000 + "]" * 3000 + "}", "nan": '{"q": NaN}', "none": None, "null": '{"q": null}', "number": '{"q": 1}'}
    calls = [(1, k, name, "f", text) for k, (name, text) in enumerate(odd.items())]
    schemas = {"f": {"properties": {"q": {"type": ["string", "null"]}}}}
    found = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame([], RESULTS), schemas).collect()
    problems = {r["call_id"]: r["problem"] for r in found}
    assert problems.pop("null") is None and problems.pop("number") == "$.q: not string or null"
    assert problems.pop("deep") in ("arguments are nested too deeply", "$.q: not string or null")
    assert set(problems.values()) <= {"arguments are not JSON", "$.q: not string or null"} and len(problems) == 3


def test_no_calls(spark):
    assert link_tool_calls(spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS), {}).collect() == []
