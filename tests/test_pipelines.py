"""Sinks, payload ingestion, restarts, streams, stitching, approximations and properties."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cairn.plans import commerce, identity, ingestion, jobs, product
from cairn.sources import payloads
from cairn.sources.schemas import FEED_PAYLOADS, SHOP_ORDERS, TRACK_EVENTS
from cairn.sources.tables import raw_table
from cairn.streaming import events as event_streams
from cairn.streaming import orders as order_streams


# ---- sinks -----------------------------------------------------------------------------------


# ---- landed payloads -------------------------------------------------------------------------

def _payload_rows():
    # Made-up landed responses: good, duplicated, throttled, truncated and incomplete bodies.
    asset = {"id": "coin-a", "symbol": "CA", "name": "  Coin A ", "current_price": 1.5, "market_cap": 100,
             "market_cap_rank": 1, "high_24h": "2.0", "image": "x", "roi": None}
    fx = {"base": "EUR", "date": "2024-01-02", "rates": {"ZAR": 18.5, "GBP": None, "EUR": 0.9, "zar": 1.0}}
    glob = {"data": {"active_cryptocurrencies": 10, "total_market_cap": {"usd": 5.0}, "total_volume": {"usd": 1.0},
                     "market_cap_percentage": {"btc": 50.0, "eth": 20.0},
                     "market_cap_change_percentage_24h_usd": -1.0}}
    glob_no_eth = json.loads(json.dumps(glob))
    glob_no_eth["data"]["market_cap_percentage"].pop("eth")
    sent = {"name": "x", "data": [{"value": "07", "value_classification": "Fear", "timestamp": 1700000000},
                                  {"value": 50, "value_classification": "Neutral", "timestamp": "1699913600",
                                   "time_until_update": "100"}]}
    at = dt.datetime(2024, 1, 2, 6)
    return [
        (1, "markets", "r1", at, 200, json.dumps([asset, asset])),
        (2, "markets", "r1", at, 200, json.dumps([asset])),          # same run landed again
        (3, "markets", "r2", at, 429, '{"status": {"error_code": 429}}'),
        (4, "markets", "r3", at, 200, '[{"id": "coin-b", "sym'),    # truncated
        (5, "fx", "r1", at, 200, json.dumps(fx)),
        (6, "global", "r1", at, 200, json.dumps(glob)),
        (7, "global", "r2", at, 200, json.dumps(glob_no_eth)),
        (8, "sentiment", "r1", at, 200, json.dumps(sent)),
        (9, "sentiment", "r2", at, 200, json.dumps({"data": []})),
        (10, "fx", "r2", at, 200, json.dumps({"date": "2024-01-02"})),  # no rates object
    ]


@pytest.fixture()
def landed(spark):
    return spark.createDataFrame(_payload_rows(), FEED_PAYLOADS)


def test_market_payloads(landed):
    rows = payloads.ingest_market_payloads(landed).collect()
    assert len(rows) == 2 and {r.ingested_at for r in rows} == {"r1"}
    r = rows[0]
    assert (r.id, r.symbol, r.name, r.market_cap, r.market_cap_rank, r.high_24h) == ("coin-a", "CA", "  Coin A ", 100.0, 1, None)
    reasons = {r.payload_id: r.reason for r in payloads.quarantine(payloads.classify_market_payloads(landed)).collect()}
    assert reasons == {3: "status_429", 4: "unparsable_json"}


def test_fx_payloads_keep_requested_codes_only(landed):
    got = {r.target_currency: (r.base_currency, r.rate, r.date) for r in payloads.ingest_fx_payloads(landed).collect()}
    assert got == {"ZAR": ("USD", 18.5, "2024-01-02"), "GBP": ("USD", None, "2024-01-02"),
                   "EUR": ("USD", 0.9, "2024-01-02"), "AUD": ("USD", None, "2024-01-02")}


def test_global_payload_missing_field_is_rejected_with_its_name(landed):
    rows = payloads.ingest_global_payloads(landed).collect()
    assert [(r.ingested_at, r.active_cryptocurrencies, r.market_cap_percentage_eth) for r in rows] == [("r1", 10, 20.0)]
    reasons = [r.reason for r in payloads.quarantine(payloads.classify_global_payloads(landed)).collect()]
    assert reasons == ["missing data.market_cap_percentage.eth"]


def test_sentiment_payload_scalars_as_text(landed):
    rows = sorted(payloads.ingest_sentiment_payloads(landed).collect(), key=lambda r: r.timestamp)
    assert [(r.value, r.timestamp, r.time_until_update) for r in rows] == [("50", "1699913600", "100"),
                                                                          ("07", "1700000000", None)]


def test_payloads_with_other_elements_than_objects_hide_no_good_response(spark):
    # made-up responses: the first of each run holds numbers where objects belong
    at = dt.datetime(2024, 1, 2, 6)
    rows = [(1, "markets", "r1", at, 200, "[1, 2]"), (2, "markets", "r1", at, 200, '[{"id": "coin-a"}]'),
            (3, "markets", "r2", at, 200, "[null]"), (4, "markets", "r3", at, 200, "[]"), (5, "markets", "r4", at, 200, '{"a": 1}'),
            (6, "sentiment", "r1", at, 200, '{"data": [7]}'), (7, "sentiment", "r1", at, 200, '{"data": [{"value": "7"}]}')]
    landed = spark.createDataFrame(rows, FEED_PAYLOADS)
    assert [r.id for r in payloads.ingest_market_payloads(landed).collect()] == ["coin-a"]
    assert [r.value for r in payloads.ingest_sentiment_payloads(landed).collect()] == ["7"]
    reasons = {r.payload_id: r.reason for r in payloads.quarantine(payloads.classify_market_payloads(landed)).collect()}
    assert reasons == {1: "element_not_an_object", 3: "element_not_an_object", 5: "not_an_array"}


def test_sentiment_numbers_keep_their_text(spark):
    # a made-up response
    body = '{"data": [{"value": 50.0, "timestamp": 1700000000, "time_until_update": true}, {"value": -7, "timestamp": "\\u0041 1.0"}, {"value": 1e3}, {"value": 1000}]}'
    landed = spark.createDataFrame([(1, "sentiment", "r1", dt.datetime(2024, 1, 2, 6), 200, body)], FEED_PAYLOADS)
    rows = {(r.value, r.timestamp, r.time_until_update) for r in payloads.ingest_sentiment_payloads(landed).collect()}
    assert rows == {("50.0", "1700000000", None), ("-7", "A 1.0", None), ("1e3", None, None), ("1000", None, None)}


def test_ingestion_plan_stops_at_first_missing_feed_and_restarts_cleanly(spark, landed, scratch):
    plan = {(r.run_at, r.feed): (r.loaded, r.rows_loaded) for r in ingestion.ingestion_plan(landed).collect()}
    assert plan[("r1", "markets")] == (True, 2) and plan[("r1", "global")] == (True, 1)
    # r2: markets throttled, so nothing of r2 loads even though its sentiment was accepted
    assert plan[("r2", "markets")] == (False, 0) and plan[("r2", "sentiment")] == (False, 0)
    assert plan[("r3", "markets")] == (False, 0)
    first = sorted(map(tuple, ingestion.load_market_runs(spark, landed, scratch).collect()))
    again = sorted(map(tuple, ingestion.load_market_runs(spark, landed, scratch).collect()))
    assert first == again
    assert ingestion.read_raw(spark, scratch, "asset_quotes").count() == 2
    assert ingestion.read_raw(spark, scratch, "fx_quotes").count() == 4


# ---- streams and restarts --------------------------------------------------------------------

def _land(spark, df, folder):
    # one landed file per load month
    (df.withColumn("load_date", F.trunc(F.to_date("_ingested_at"), "month")).repartition("load_date")
     .write.partitionBy("load_date").parquet(folder))


def _stream(spark, folder, schema, files):
    from pyspark.sql import types as T

    streamed = T.StructType(schema.fields + [T.StructField("load_date", T.DateType())])
    return spark.readStream.schema(streamed).option("maxFilesPerTrigger", files).parquet(folder).drop("load_date")


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_incremental_staging_survives_a_stop_and_equals_batch_staging(spark, data_root, scratch):
    raw = raw_table(spark, f"{data_root}/sf0.001", "track_events")
    early = raw.where(F.col("_ingested_at") < F.lit("2024-01-01").cast("timestamp"))
    late = raw.where(F.col("_ingested_at") >= F.lit("2024-01-01").cast("timestamp"))
    _land(spark, early, f"{scratch}/landing/part=1")
    q = event_streams.stage_events_stream(spark, _stream(spark, f"{scratch}/landing", TRACK_EVENTS, 4),
                                          f"{scratch}/staged", f"{scratch}/state")
    q.awaitTermination()
    # the job stops here; more loads land, and a new run resumes from the checkpoint
    _land(spark, late, f"{scratch}/landing/part=2")
    q = event_streams.stage_events_stream(spark, _stream(spark, f"{scratch}/landing", TRACK_EVENTS, 4),
                                          f"{scratch}/staged", f"{scratch}/state")
    q.awaitTermination()
    assert _rows(event_streams.read_staged_events(spark, f"{scratch}/staged")) == _rows(product.stg_events(raw))


def test_replayed_batch_does_not_merge_with_a_half_replaced_table(spark, scratch):
    # two made-up events of one user and day, staged one after the other
    at = dt.datetime(2024, 1, 2, 6)
    rows = [{"event_id": e, "user_id": "u1", "event_name": "page_viewed", "timestamp": at + dt.timedelta(minutes=k),
             "_ingested_at": at} for k, e in enumerate("ab")]
    batches = [spark.createDataFrame([tuple(r.get(f) for f in TRACK_EVENTS.fieldNames())], TRACK_EVENTS) for r in rows]
    for k, batch in enumerate(batches):
        event_streams.merge_staged_batch(spark, batch, f"{scratch}/staged", f"{scratch}/state", k, buckets=1)
    # the second batch runs again on a table that has lost what it held
    event_streams.merge_staged_batch(spark, batches[1], f"{scratch}/emptied", f"{scratch}/state", 1, buckets=1)
    assert [r.event_id for r in event_streams.read_staged_events(spark, f"{scratch}/emptied").orderBy("event_id").collect()] == ["a", "b"]


def test_batch_copies_only_the_stored_rows_that_it_replaces(spark, scratch):
    # made-up events: one is stored, then a batch brings one for the same day and fifty for later days
    at = dt.datetime(2024, 1, 2, 6)
    event = lambda k, days: ({"event_id": f"e{k:02}", "user_id": "u1", "event_name": "page_viewed",
                              "timestamp": at + dt.timedelta(days=days, minutes=k), "_ingested_at": at})
    for batch, events in enumerate([[event(0, 0)], [event(1, 0), *(event(k, k) for k in range(2, 52))]]):
        rows = [tuple(e.get(f) for f in TRACK_EVENTS.fieldNames()) for e in events]
        event_streams.merge_staged_batch(spark, spark.createDataFrame(rows, TRACK_EVENTS), f"{scratch}/staged", f"{scratch}/state", batch, buckets=1)
    assert [r.event_id for r in spark.read.parquet(f"{scratch}/state/staging/batch=1/rows").collect()] == ["e00"]
    assert event_streams.read_staged_events(spark, f"{scratch}/staged").count() == 52


def test_event_in_two_landed_files_counts_once(spark, data_root, scratch):
    raw = raw_table(spark, f"{data_root}/odd", "track_events").where(F.col("event_id").isNotNull()).limit(50)
    results = []
    for copies in (1, 2):
        for part in range(copies):
            raw.coalesce(1).write.parquet(f"{scratch}/landing{copies}/load_date=2024-01-0{part + 1}")
        event_streams.hourly_counts_stream(spark, _stream(spark, f"{scratch}/landing{copies}", TRACK_EVENTS, 1),
                                           f"{scratch}/state{copies}").awaitTermination()
        results.append(_rows(event_streams.finalize_hourly_counts(spark, f"{scratch}/state{copies}")))
    assert results[0] and results[0] == results[1]


def test_order_merge_equals_current_state_whatever_the_batches(spark, data_root, scratch):
    raw = raw_table(spark, f"{data_root}/odd", "shop_orders")
    _land(spark, raw, f"{scratch}/landing")
    for files in (5, 1000):
        q = order_streams.merge_order_stream(spark, _stream(spark, f"{scratch}/landing", SHOP_ORDERS, files),
                                             f"{scratch}/orders_{files}", f"{scratch}/state_{files}")
        q.awaitTermination()
        assert _rows(order_streams.read_current_orders(spark, f"{scratch}/orders_{files}")) == _rows(
            commerce.orders_current(raw))


# ---- stitching, approximations and properties ------------------------------------------------

def test_identity_stitching_matches_union_find(spark, data_root):
    raw = raw_table(spark, f"{data_root}/sf0.01", "track_events")
    pairs = raw.select("user_id", "anonymous_id").distinct().collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p in pairs:
        nodes = [n for n in (("0", p.user_id), ("1", p.anonymous_id)) if n[1] is not None]
        for n in nodes:
            find(n)
        if len(nodes) == 2:
            a, b = find(nodes[0]), find(nodes[1])
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for n in list(parent):
        members.setdefault(find(n), []).append(n)
    want = {}
    for group in members.values():
        person = min(group)
        for kind, ident in group:
            want[(ident, "user" if kind == "0" else "anonymous")] = (person[1], len(group))
    got = {(r.id, r.id_kind): (r.person_id, r.component_size) for r in identity.identity_stitching(raw).collect()}
    assert got == want


def test_approximate_daily_users_within_bounds(spark, data_root):
    data = f"{data_root}/sf0.01"
    exact = {r.day: r.active_users for r in jobs.daily_active_users(spark, data).collect()}
    approx = {r.day: r.approx_active_users for r in jobs.approx_daily_active_users(spark, data).collect()}
    assert exact.keys() == approx.keys()
    errors = [abs(approx[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approximate_retention_within_bounds(spark, data_root):
    data = f"{data_root}/sf0.01"
    key = ("cohort_month", "acquisition_event", "acquired_via_nfc", "months_since_acquisition")
    exact = {tuple(r[k] for k in key): r for r in jobs.fct_user_retention(spark, data).collect()}
    approx = {tuple(r[k] for k in key): r for r in jobs.approx_retention_counts(spark, data).collect()}
    assert exact.keys() == approx.keys()
    for col in ("cohort_users", "retained_users"):
        errors = [abs(approx[k][col] - exact[k][col]) / exact[k][col] for k in exact]
        assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_order_value_percentiles_within_rank_band(spark, data_root):
    data = f"{data_root}/sf0.01"
    ledger = jobs._ledger(spark, data).where((F.col("business_line") == "ecommerce") & F.col("gross_revenue").isNotNull())
    values = {}
    for r in ledger.select("revenue_month", "gross_revenue").collect():
        values.setdefault(r.revenue_month, []).append(r.gross_revenue)
    for r in jobs.order_value_percentiles(spark, data).collect():
        vals = sorted(values[r.revenue_month])
        n = len(vals)
        assert r.orders == n
        for q, got in ((0.5, r.median_gross), (0.9, r.p90_gross)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_retention_properties(spark, data_root):
    rows = jobs.fct_user_retention(spark, f"{data_root}/odd").collect()
    assert rows and all(r.retained_users <= r.cohort_users for r in rows)
    assert all(r.retention_rate_pct == 100.0 for r in rows if r.months_since_acquisition == 0)
    keys = [(r.cohort_month, r.acquisition_event, r.months_since_acquisition) for r in rows]
    assert keys == sorted(keys)


def test_ledger_properties(spark, data_root):
    data = f"{data_root}/odd"
    ledger = jobs.fct_revenue_by_channel(spark, data)
    rows = ledger.collect()
    times = [r.transaction_at for r in rows if r.transaction_at is not None]
    assert times == sorted(times, reverse=True)
    newest = max(rows, key=lambda r: (r.transaction_at, r.transaction_id))
    total = ledger.agg(F.sum(F.col("net_revenue").cast("decimal(18,2)"))).collect()[0][0]
    assert newest.cumulative_total_revenue == float(total)


def test_dedup_is_idempotent(spark, data_root):
    raw = raw_table(spark, f"{data_root}/odd", "track_events")
    once = product.dedup_events(product.resolve_events(raw))
    assert _rows(product.dedup_events(once)) == _rows(once)


def test_single_pass_retention_equals_stepwise_joins(spark, data_root):
    raw = raw_table(spark, f"{data_root}/odd", "track_events")
    staged = product.stg_events(raw)
    assert _rows(product.fct_user_retention(staged)) == _rows(product.retention_by_steps(staged))


def test_hourly_counts_do_not_depend_on_load_order(spark, data_root, scratch):
    raw = raw_table(spark, f"{data_root}/odd", "track_events")
    cut = F.lit("2024-01-01").cast("timestamp")
    # later loads land and are counted first; earlier loads arrive afterwards
    _land(spark, raw.where(F.col("_ingested_at") >= cut), f"{scratch}/landing/part=1")
    event_streams.hourly_counts_stream(spark, _stream(spark, f"{scratch}/landing", TRACK_EVENTS, 6),
                                       f"{scratch}/state").awaitTermination()
    _land(spark, raw.where(F.col("_ingested_at") < cut), f"{scratch}/landing/part=2")
    event_streams.hourly_counts_stream(spark, _stream(spark, f"{scratch}/landing", TRACK_EVENTS, 6),
                                       f"{scratch}/state").awaitTermination()
    got = event_streams.finalize_hourly_counts(spark, f"{scratch}/state")
    hour = F.date_trunc("hour", "timestamp")
    want = (raw.dropDuplicates(["event_id"]).where(F.col("timestamp").isNotNull())
            .where(F.col("_ingested_at") <= hour + F.expr("INTERVAL 25 HOURS"))
            .groupBy(hour.alias("window_start"), product.clean_event_name("event_name").alias("event_name_clean"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct(F.coalesce("user_id", "anonymous_id")).alias("users")))
    assert _rows(got) == _rows(want)


def test_final_hourly_counts_read_again_only_months_that_changed_after_they_closed(spark, scratch, monkeypatch):
    # made-up events, one for each month; a load of January comes last, with a copy and an event without a user
    def batch(number, *events):
        rows = [tuple({"event_id": e, "user_id": user, "event_name": "login", "timestamp": dt.datetime(2024, month, 10, 6, 5),
                       "_ingested_at": dt.datetime(2024, month, 10, 7)}.get(f) for f in TRACK_EVENTS.fieldNames()) for e, month, user in events]
        event_streams.count_hourly_batch(spark, event_streams.hourly_counting_input(spark.createDataFrame(rows, TRACK_EVENTS)), scratch, number)

    def final():
        counted = []
        with monkeypatch.context() as patch:
            count = event_streams._window_counts
            patch.setattr(event_streams, "_window_counts", lambda events: counted.append(events) or count(events))
            rows = event_streams.finalize_hourly_counts(spark, scratch).collect()
        return {r.window_start.month for r in counted[0].collect()}, {r.window_start.month: (r.events, r.users) for r in rows}

    for month in (1, 2, 3):
        batch(month, (f"e{month}", month, "u1"))
    assert final() == ({3}, {1: (1, 1), 2: (1, 1), 3: (1, 1)})
    batch(4, ("e1", 1, "u1"), ("e4", 1, None), ("e4", 1, None))
    batch(5)
    assert final() == ({1, 3}, {1: (2, 1), 2: (1, 1), 3: (1, 1)})


@pytest.mark.parametrize("name", ["fct_user_retention", "fct_revenue_by_channel", "stg_events", "event_funnel_monthly"])
def test_results_do_not_depend_on_partitioning(spark, data_root, name):
    data = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _rows(getattr(jobs, name)(spark, data))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(getattr(jobs, name)(spark, data))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
