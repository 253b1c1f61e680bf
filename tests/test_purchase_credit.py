"""Credit for purchases and the state of facts at an instant, on rows made up for the tests."""

import datetime as dt
import random

from cairn.operators.slices import tallies_at
from cairn.plans.dollar_revenue import rates_by_day
from cairn.plans.purchase_credit import purchase_attribution_monthly

T0 = dt.datetime(2024, 3, 10, 12)


def _staged(spark, rows):
    return spark.createDataFrame(rows, "unified_user_id string, timestamp timestamp, event_id string, event_name_clean string, revenue double")


def test_touches_at_the_edges_of_the_window(spark):
    hours = dt.timedelta(hours=1)
    rows = [
        ("a", T0, "p", "purchase", 30.0),
        ("a", T0 - 720 * hours, "1", "nfc_tap", None),  # just inside
        ("a", T0 - 721 * hours, "2", "profile_view", None),  # too early
        ("a", T0 - hours, "3", "page_viewed", None),
        ("a", T0 - hours, "4", "nfc_tap", None),  # same instant, later id
        ("a", T0, "5", "profile_view", None),  # not before the purchase
        ("b", T0, "q", "purchase", 7.0),
        ("b", T0, "r", "login", None),
        ("c", T0, "s", "purchase", None), (None, T0, "t", "purchase", 5.0), ("d", None, "u", "purchase", 5.0),
    ]
    got = {r["touch"]: tuple(r)[2:] for r in purchase_attribution_monthly(_staged(spark, rows)).collect()}
    assert got == {"nfc_tap": (1, 30.0, 30.0, 20.0), "page_viewed": (1, 0.0, 0.0, 10.0), "none": (1, 7.0, 7.0, 7.0)}


def test_tallies_agree_with_a_plain_loop(spark):
    rng = random.Random(4)
    facts = [(rng.choice("ab"), T0 + dt.timedelta(minutes=20 * rng.randrange(40)), f"{i:03}", rng.choice("xy")) for i in range(60)]
    probes = [(u, T0 + dt.timedelta(minutes=20 * m)) for u in "abc" for m in range(-2, 43)]
    got = tallies_at(spark.createDataFrame(probes, "u string, at timestamp"), spark.createDataFrame(facts, "u string, at timestamp, id string, kind string"),
                     "u", "at", "id", "kind", ["x", "y"]).collect()
    assert len(got) == len(probes)
    for row in got:
        own = sorted(f[1:] for f in facts if f[0] == row["u"])
        before, after = [f for f in own if f[0] < row["at"]], [f for f in own if f[0] >= row["at"]]
        assert tuple(row["before"]) == tuple(sum(f[2] == k for f in before) for k in "xy")
        assert (row["last"] and tuple(row["last"])) == (before[-1] if before else None)
        assert (row["next"] and tuple(row["next"])) == (after[0] if after else None)


def test_a_day_takes_the_latest_usable_rate_or_the_first_one_after(spark):
    day = [dt.date(2024, 1, d) for d in range(1, 8)]
    rates = spark.createDataFrame([("ZAR", day[2], 18.0), ("ZAR", day[4], float("nan")), ("ZAR", day[5], 20.0), ("GBP", day[3], 0.0)],
                                  "target_currency string, rate_date date, exchange_rate double")
    wanted = spark.createDataFrame([("ZAR", d) for d in (day[0], day[2], day[4], day[5], day[6])] + [("GBP", day[3])], "currency string, day date")
    got = {(r["currency"], r["day"]): r["rate"] for r in rates_by_day(wanted, rates).collect()}
    assert got == {("ZAR", day[0]): 18.0, ("ZAR", day[2]): 18.0, ("ZAR", day[4]): 18.0, ("ZAR", day[5]): 20.0, ("ZAR", day[6]): 20.0}
