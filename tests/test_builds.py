"""Builds and jobs without reference SQL, checked against brute-force versions."""

import pandas as pd

from cairn.operators.dedup import latest_load
from cairn.plans import commerce, identity, jobs, market, product
from cairn.plans.checks import MODEL_RULES
from cairn.sources.tables import raw_table


def _multiset(df):
    return sorted(tuple("NaN" if isinstance(v, float) and v != v else str(v) for v in r) for r in df.collect())


def _brute_failures(pdf: pd.DataFrame, rule) -> int:
    col = pdf[rule.column]
    if rule.check == "not_null":
        return int(col.isna().sum())
    if rule.check == "unique":
        counts = col.dropna().value_counts()
        return int((counts > 1).sum())
    allowed = set(rule.values)
    return int(sum(1 for v in col.dropna() if v not in allowed))


def test_quality_gate_matches_brute_force(spark, data_root, scratch):
    data = f"{data_root}/odd"
    raw = {n: raw_table(spark, data, n) for n in jobs.MARKET_TABLES + jobs.COMMERCE_TABLES}
    rates = market.stg_fx_rates(latest_load(raw["fx_quotes"]))
    glob = market.stg_global_market(latest_load(raw["global_snapshots"]))
    perf = market.mart_asset_performance(market.stg_markets(latest_load(raw["asset_quotes"])), rates)
    staged = product.stg_events(raw["track_events"])
    models = {
        "stg_markets": market.stg_markets(latest_load(raw["asset_quotes"])),
        "stg_sentiment": market.stg_sentiment(latest_load(raw["sentiment_readings"])),
        "stg_fx_rates": rates,
        "stg_global_market": glob,
        "mart_asset_performance": perf,
        "mart_market_sentiment": market.mart_market_sentiment(
            market.stg_sentiment(latest_load(raw["sentiment_readings"])), glob),
        "mart_multi_currency_prices": market.mart_multi_currency_prices(perf, rates, glob),
        "stg_events": staged,
        "fct_revenue_by_channel": commerce.fct_revenue_by_channel(
            commerce.stg_orders(commerce.orders_current(raw["shop_orders"])),
            commerce.stg_charges(commerce.charges_current(raw["card_charges"]))),
        "fct_user_retention": product.fct_user_retention(staged),
    }
    report = {(r.model, r.column_name, r.check): (r.failures, r.passed)
              for r in jobs.quality_gate(spark, data, root=scratch).collect()}
    assert len(report) == 47
    for name, df in models.items():
        pdf = df.toPandas()
        for rule in MODEL_RULES[name]:
            want = _brute_failures(pdf, rule)
            assert report[(name, rule.column, rule.check)] == (want, want == 0), (name, rule)


def test_retention_stitched_matches_brute_force(spark, data_root):
    raw = raw_table(spark, f"{data_root}/odd", "track_events")
    staged = product.stg_events(raw).toPandas()
    people = {(r.id, r.id_kind): r.person_id for r in identity.identity_stitching(raw).collect()}
    staged = staged[staged.user_id.notna() | staged.anonymous_id.notna()].copy()
    staged["person"] = [people[(u, "user")] if isinstance(u, str) else people[(a, "anonymous")]
                        for u, a in zip(staged.user_id, staged.anonymous_id)]
    rows = []
    for person, g in staged.groupby("person"):
        timed = g[g.timestamp.notna()]
        if timed.empty:
            continue
        first = timed.timestamp.min()
        ordered = g.assign(has=g.timestamp.notna()).sort_values(["has", "timestamp", "event_id"], na_position="first")
        event = ordered.event_name_clean.iloc[0]
        nfc = int((g.event_name_clean == "nfc_tap").any())
        cohort = first.year * 12 + first.month
        for m in {t.year * 12 + t.month for t in timed.timestamp}:
            rows.append((first.replace(day=1, hour=0, minute=0, second=0, microsecond=0), event, nfc, m - cohort, person))
    df = pd.DataFrame(rows, columns=["cohort_month", "acquisition_event", "acquired_via_nfc", "offset", "person"])
    retained = df.groupby(["cohort_month", "acquisition_event", "acquired_via_nfc", "offset"]).person.nunique()
    sizes = df[df.offset == 0].groupby(["cohort_month", "acquisition_event", "acquired_via_nfc"]).person.nunique()
    want = {(pd.Timestamp(k[0]).tz_localize(None), k[1], k[2], k[3]): (sizes[k[:3]], v) for k, v in retained.items()}
    got = {(pd.Timestamp(r.cohort_month), r.acquisition_event, r.acquired_via_nfc, r.months_since_acquisition):
           (r.cohort_users, r.retained_users)
           for r in identity.retention_stitched(product.stg_events(raw), raw).collect()}
    assert got == want
