"""Property tests on generated rows (nulls, ties and repeats included) against brute force."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cairn.operators.dedup import top_row_per_key
from cairn.operators.topk import top_k_per_group

keys = st.sampled_from(["u1", "u2", "u3", None])
names = st.sampled_from(["a", "b", None])
instants = st.one_of(st.none(), st.integers(0, 5).map(lambda h: dt.datetime(2024, 1, 1, h)))
ids = st.text(alphabet="e129", min_size=1, max_size=3)
rows = st.lists(st.tuples(keys, names, instants, ids), min_size=0, max_size=40)

def _k(row):
    return tuple((v is None, v) if v is not None else (True, 0) for v in row)


SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(rows)
def test_dedup_keeps_the_smallest_id_per_key(spark, data):
    df = spark.createDataFrame(data, "u string, n string, t timestamp, id string")
    got = sorted((tuple(r) for r in top_row_per_key(df, ["u", "n", "t"], [F.col("id").asc()]).collect()), key=_k)
    best = {}
    for u, n, t, i in data:
        key = (u, n, t)
        if key not in best or i.encode() < best[key].encode():
            best[key] = i
    want = sorted(((u, n, t, i) for (u, n, t), i in best.items()), key=_k)
    assert got == want


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["r1", "r2"]), ids, st.one_of(st.none(), st.integers(-3, 3))),
                max_size=40), st.integers(1, 4))
def test_top_k_matches_sorting(spark, data, k):
    df = spark.createDataFrame(data, "g string, id string, v int").where(F.col("v").isNotNull())
    got = sorted((r.g, r.position, r.id, r.v) for r in
                 top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], k).collect())
    want = []
    for g in {g for g, _, v in data if v is not None}:
        ordered = sorted(((i, v) for gg, i, v in data if gg == g and v is not None),
                         key=lambda x: (-x[1], x[0].encode()))
        want += [(g, p + 1, i, v) for p, (i, v) in enumerate(ordered[:k])]
    assert got == sorted(want)
