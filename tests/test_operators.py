"""Operators against brute-force versions on small rows built here, odd rows included."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.bands import performance_category, risk_signal, sentiment_zone
from cairn.functions.events import clean_event_name, numeric_property, parsed_properties, text_property
from cairn.functions.money import convert_currency, safe_percentage
from cairn.functions.time import months_between_starts
from cairn.operators.context import attach_context
from cairn.operators.graph import connected_components
from cairn.operators.quality import ACCEPTED_VALUES, NOT_NULL, UNIQUE, Rule, check_report
from cairn.operators.running import running_totals
from cairn.operators.topk import top_k_per_group
from cairn.session import configure


def test_bands_first_match_null_and_nan(spark):
    rows = [(10.0,), (9.999,), (2.0,), (-2.0,), (-2.0001,), (-10.0,), (-10.5,), (None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "p double")
    got = [r[0] for r in df.select(performance_category("p")).collect()]
    assert got == ["Strong Gainer", "Gainer", "Gainer", "Stable", "Loser", "Loser", "Strong Loser",
                   "Strong Loser", "Strong Loser"]
    zones = spark.createDataFrame([(75,), (74,), (55,), (45,), (25,), (24,), (None,)], "v bigint")
    assert [r[0] for r in zones.select(sentiment_zone("v")).collect()] == [
        "Extreme Greed", "Greed", "Greed", "Neutral", "Fear", "Extreme Fear", "Extreme Fear"]


def test_risk_signal_edges(spark):
    rows = [(24, -0.1), (24, 0.0), (75, 5.0), (76, 0.01), (76, None), (None, -3.0)]
    df = spark.createDataFrame(rows, "v bigint, c double")
    assert [r[0] for r in df.select(risk_signal("v", "c")).collect()] == [
        "High Capitulation Risk", "Normal Conditions", "Normal Conditions", "Overheating Market",
        "Normal Conditions", "Normal Conditions"]


def test_convert_currency_rounds_half_away_from_zero(spark):
    rows = [(0.125, 1.0), (-0.125, 1.0), (1e-6, 18.41), (None, 18.0), (2.0, None),
            (0.10951070417474201, 18.491343),  # exact product 2.0249999931: just below a half cent
            (1767908067119.0, 18.411321)]
    df = spark.createDataFrame(rows, "a double, r double")
    got = [r[0] for r in df.select(convert_currency("a", "r")).collect()]
    assert got[:6] == [0.13, -0.13, 0.0, None, None, 2.02]
    exact = (Decimal("1767908067119") * Decimal("18.411321")).quantize(Decimal("0.01"))
    assert got[6] == pytest.approx(float(exact), rel=1e-15)


def test_safe_percentage_zero_and_null(spark):
    df = spark.createDataFrame([(1, 8), (1, 0), (None, 3), (1, 32)], "p bigint, w bigint")
    assert [r[0] for r in df.select(safe_percentage("p", "w")).collect()] == [12.5, None, None, 3.13]


def test_month_offset_counts_calendar_months(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 23), dt.datetime(2024, 2, 1, 0)),
                                (dt.datetime(2023, 12, 1), dt.datetime(2024, 3, 31))], "a timestamp, b timestamp")
    assert [r[0] for r in df.select(months_between_starts("b", "a")).collect()] == [1, 3]


def test_event_taxonomy_is_exact_after_lowercasing(spark):
    names = ["Page Viewed", "Page Viewed ", "SIGN_UP", "Signed Up", "user_signed_up", "Card Tap", "card_tap",
             "Order_Completed", "Profile Viewed", None, "Ünicöde Evént"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(clean_event_name("n")).collect()] == [
        "page_viewed", "unknown_event", "user_signed_up", "unknown_event", "unknown_event", "unknown_event",
        "nfc_tap", "purchase", "profile_view", "unknown_event", "unknown_event"]


def test_json_properties_type_guards(spark):
    # Made-up property documents covering every JSON type a field can hold.
    docs = ['{"page": "/a", "product_id": 123, "revenue": "12.50"}',
            '{"page": {"path": "/b"}, "product_id": [1], "revenue": 7}',
            '{"page": null, "revenue": true}',
            '{"page": 1.5}',
            '{truncated',
            None,
            '[1, 2]']
    df = spark.createDataFrame([(d,) for d in docs], "p string").select(parsed_properties("p").alias("v"))
    got = df.select(text_property(F.col("v"), "page"), text_property(F.col("v"), "product_id"),
                    numeric_property(F.col("v"), "revenue")).collect()
    assert [tuple(r) for r in got] == [("/a", "123", 12.5), (None, None, 7.0), (None, None, None),
                                       ("1.5", None, None), (None, None, None), (None, None, None),
                                       (None, None, None)]


def _brute_running(rows):
    order = sorted(range(len(rows)), key=lambda i: (rows[i][1] is not None, rows[i][1] or 0, rows[i][0]))
    by_line, total, out = {}, None, {}
    for i in order:
        tid, t, line, v = rows[i]
        if v is not None:
            by_line[line] = (by_line.get(line) or Decimal(0)) + Decimal(str(v))
            total = (total or Decimal(0)) + Decimal(str(v))
        out[tid] = (float(by_line[line]) if by_line.get(line) is not None else None,
                    float(total) if total is not None else None)
    return out


@pytest.mark.parametrize("slices", [1, 3, 8])
def test_running_totals_match_brute_force(spark, slices):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        t = None if i % 57 == 0 else base + dt.timedelta(hours=rnd.randint(0, 48))  # many ties
        v = None if i % 13 == 0 else round(rnd.uniform(-50, 300), 2)
        rows.append((f"t{i:04d}", t, rnd.choice(["ecommerce", "saas", "digital"]), v))
    df = spark.createDataFrame(rows, "tid string, t timestamp, line string, v double")
    got = running_totals(df, "v", ["t", "tid"], {"by_line": ["line"], "total": []}, slices=slices)
    want = _brute_running(rows)
    for r in got.collect():
        assert (r["by_line"], r["total"]) == want[r["tid"]]


def test_running_totals_null_until_first_value(spark):
    rows = [("a", dt.datetime(2024, 1, 1), "x", None), ("b", dt.datetime(2024, 1, 2), "x", 5.0),
            ("c", dt.datetime(2024, 1, 3), "x", None)]
    df = spark.createDataFrame(rows, "tid string, t timestamp, line string, v double")
    got = {r["tid"]: r["total"] for r in running_totals(df, "v", ["t", "tid"], {"total": []}, slices=2).collect()}
    assert got == {"a": None, "b": 5.0, "c": 5.0}


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for x in list(parent):
        comp.setdefault(find(x), []).append(x)
    return {x: min(members) for members in comp.values() for x in members}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"n{rnd.randint(0, 300):03d}", f"n{rnd.randint(0, 300):03d}") for _ in range(260)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]  # a long chain
    got = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    want = {k: v for k, v in _union_find([e for e in edges if e[0] != e[1]]).items()}
    assert got == want


def test_top_k_per_group_ties_by_id(spark):
    rows = [("r1", "b", 5.0), ("r1", "a", 5.0), ("r1", "c", 9.0), ("r2", "z", 1.0)]
    df = spark.createDataFrame(rows, "g string, id string, v double")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 2)
    assert sorted((r.g, r.position, r.id) for r in got.collect()) == [("r1", 1, "c"), ("r1", 2, "a"), ("r2", 1, "z")]


def test_attach_context_pairs_any_number_of_copies(spark):
    base = spark.createDataFrame([(1,), (2,)], "x int")
    two = spark.createDataFrame([(10,), (20,)], "y int")
    none = spark.createDataFrame([], "y int")
    assert attach_context(base, two).count() == 4
    assert attach_context(base, none).count() == 0
    assert attach_context(base, spark.range(20_000).selectExpr("7 AS y", "CAST(NULL AS int) AS z")).count() == 40_000


def test_connected_components_of_a_shuffled_chain(spark):
    nodes = list(range(400))
    random.Random(3).shuffle(nodes)
    found = connected_components(spark.createDataFrame(list(zip(nodes, nodes[1:])), "src int, dst int")).collect()
    assert len(found) == 400 and {r["component"] for r in found} == {0}


def test_check_report_on_dirty_rows(spark):
    rows = [("a", "Gainer"), ("a", "Bogus"), (None, None), ("b", "Stable"), ("c", "Bogus")]
    df = spark.createDataFrame(rows, "k string, cat string")
    rules = [Rule("k", NOT_NULL), Rule("k", UNIQUE), Rule("cat", ACCEPTED_VALUES, ("Gainer", "Stable"))]
    got = {(r.column_name, r.check): (r.failures, r.passed) for r in check_report("m", df, rules).collect()}
    assert got == {("k", "not_null"): (1, False), ("k", "unique"): (1, False), ("cat", "accepted_values"): (2, False)}
    clean = spark.createDataFrame([("a", "Gainer")], "k string, cat string")
    assert all(r.passed for r in check_report("m", clean, rules).collect())


def test_check_report_empty_model_passes(spark):
    df = spark.createDataFrame([], T.StructType([T.StructField("k", T.StringType())]))
    assert [r.failures for r in check_report("m", df, [Rule("k", NOT_NULL), Rule("k", UNIQUE)]).collect()] == [0, 0]


def test_properties_with_repeated_keys_and_type_suffixes(spark):
    configure(spark)
    rows = [('{"page":"/a","x":1,"x":2}',), ('{"revenue":"12.5d"}',), ('{"revenue":" 12.5 "}',), ('{"revenue":3}',)]
    parsed = spark.createDataFrame(rows, "p string").select(parsed_properties("p").alias("v"))
    found = parsed.select(text_property(F.col("v"), "page"), numeric_property(F.col("v"), "revenue")).collect()
    assert [tuple(r) for r in found] == [("/a", None), (None, None), (None, 12.5), (None, 3.0)]


def test_numbers_keep_the_text_they_were_sent_with(spark):
    configure(spark)
    # made-up documents; in the third the same name holds another number further down
    rows = ['{"page": 50.0}', '{"page":1e3}', '{"page" : -7.10E-2, "context": {"page": 5}}', '{"page": "1e3"}', '{"page": 12}', '{"p\\u0061ge": 2.50}']
    docs = spark.createDataFrame([(r,) for r in rows], "p string").select("p", parsed_properties("p").alias("v"))
    found = [r[0] for r in docs.select(text_property(F.col("v"), "page", "p")).collect()]
    assert found[:5] == ["50.0", "1e3", "-7.10E-2", "1e3", "12"] and float(found[5]) == 2.5
