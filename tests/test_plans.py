"""Physical plans: no Python UDFs or Cartesian products, no single-task windows over fact
rows, and filters and column pruning that reach the Parquet scan."""

import contextlib
import io

import pytest

from cairn.plans import jobs

# Jobs that only plan (no writes happen when they are called).
PLANNED = [
    "stg_events", "stg_orders", "stg_charges", "mart_asset_performance", "mart_market_sentiment",
    "mart_multi_currency_prices", "asset_performance_by_run", "multi_currency_prices_by_run",
    "top_assets_by_market_cap", "top_movers_by_run", "asset_rank_changes", "asset_daily_volatility",
    "fx_market_cap_correlation", "market_sentiment_by_day", "run_completeness_report",
    "user_acquisition_profile", "fct_user_retention", "nfc_vs_signup_retention", "monthly_active_users",
    "event_funnel_monthly", "top_pages_monthly", "late_event_report", "revenue_monthly_by_line",
    "subscription_mrr_monthly", "order_status_transitions", "ingest_market_payloads", "ingest_fx_payloads",
    "market_concentration_by_run", "revenue_daily_by_line",
]


def plan_of(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udf_or_cartesian_product(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert banned not in plan, f"{name} plans {banned}"


def test_running_totals_never_gather_ledger_rows_in_one_task(spark, data_root):
    lines = plan_of(jobs._ledger(spark, f"{data_root}/sf0.001")).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            assert "HashAggregate" in child, "single-partition exchange over rows that are not aggregated"
    assert "hashpartitioning(__slice" in "\n".join(lines)


def test_pruning_and_pushdown_reach_the_scan(spark, data_root):
    retention = plan_of(jobs.fct_user_retention(spark, f"{data_root}/sf0.001"))
    scans = [line for line in retention.splitlines() if "FileScan parquet" in line]
    assert scans and all("properties" not in s.split("ReadSchema")[1] for s in scans)
    mart = plan_of(jobs.mart_asset_performance(spark, f"{data_root}/sf0.001"), "formatted")
    assert "EqualTo(target_currency,ZAR)" in mart
    top = plan_of(jobs.top_assets_by_market_cap(spark, f"{data_root}/sf0.001"), "formatted")
    assert "IsNotNull(market_cap)" in top
