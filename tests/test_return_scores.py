"""Scores of returning users: outcomes against the profiles and events, quality on users not learnt from."""

import datetime as dt

import pytest
from pyspark.ml import PipelineModel

from cairn.plans import jobs, product, return_scores
from cairn.sources.tables import raw_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores(spark, data_root, scratch, folder):
    data_dir = f"{data_root}/{folder}"
    scores = {r["unified_user_id"]: r for r in jobs.user_return_scores(spark, data_dir, scratch).collect()}
    staged = product.stg_events(raw_table(spark, data_dir, "track_events")).where("timestamp is not null").select("unified_user_id", "timestamp").collect()
    newest = max(r["timestamp"] for r in staged)
    times = {}
    for r in staged:
        times.setdefault(r["unified_user_id"], []).append(r["timestamp"])
    times.pop(None, None)
    assert scores.keys() == times.keys()
    days = lambda n: dt.timedelta(days=n)
    for user, own in times.items():
        first, row = min(own), scores[user]
        split = "new" if first > newest - days(56) else "test" if first > newest - days(236) else "train"
        returned = None if split == "new" else any(first + days(28) <= t < first + days(56) for t in own)
        assert (row["first_seen_at"], row["split"], row["returned"]) == (first, split, returned)
        assert 0 <= row["return_probability"] <= 1

    test = [r for r in scores.values() if r["split"] == "test"]
    back, gone = ([r["return_probability"] for r in test if r["returned"] is outcome] for outcome in (True, False))
    in_order = sum((a > b) + (a == b) / 2 for a in back for b in gone) / (len(back) * len(gone))
    assert in_order >= 0.7
    quality = return_scores.model_quality(spark, scratch).first()
    assert quality["test_users"] == len(test) and quality["pairs_in_order"] == pytest.approx(in_order, abs=0.01)
    # the saved model scores as the job did
    users = return_scores.first_weeks(raw_table(spark, data_dir, "track_events"))
    again = return_scores.score_users(users, PipelineModel.load(f"{scratch}/model")).limit(20).collect()
    assert all(r["return_probability"] == pytest.approx(scores[r["unified_user_id"]]["return_probability"]) for r in again)


def test_without_outcomes_all_score_the_same(spark, scratch):
    # made up for the test: one user, seen once
    events = spark.createDataFrame([("e1", "u1", None, "login", dt.datetime(2024, 1, 1), None, dt.datetime(2024, 1, 1))],
                                   "event_id string, user_id string, anonymous_id string, event_name string, timestamp timestamp, properties string, _ingested_at timestamp")
    assert [r["return_probability"] for r in return_scores.user_return_scores(spark, events, scratch).collect()] == [0.5]
    assert return_scores.user_return_scores(spark, events.limit(0), f"{scratch}/empty").collect() == []
