"""Product family: staged events, user profiles, activity, retention, funnel and engagement.

Tracked events are the largest input and one demo account holds a large share of them, so
per-user work is written as aggregations (partial aggregation collapses a hot user map-side)
and joins on (user, month) keys, never as windows that would gather a hot user in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.events import (
    CLEAN_EVENT_NAMES, NUMERIC_PROPERTIES, TEXT_PROPERTIES, clean_event_name, is_json_object, numeric_property,
    parsed_properties, text_property, unified_user_id,
)
from cairn.functions.money import safe_percentage
from cairn.functions.time import month_index, month_start, months_between_starts, utc_date
from cairn.operators.cleaning import milestone_flags
from cairn.operators.dedup import top_row_per_key
from cairn.operators.quality import check_accepted_values, check_not_null
from cairn.operators.slices import seconds_between, sessions
from cairn.operators.topk import top_k_per_group

STG_EVENTS_COLUMNS = [
    "event_id", "user_id", "anonymous_id", "unified_user_id", "event_name_clean", "timestamp",
    "page", "signup_method", "product_id", "order_id", "card_id", "profile_id", "revenue",
    "properties", "_ingested_at",
]
EVENT_KEY = ["unified_user_id", "event_name_clean", "timestamp"]
RETENTION_MILESTONES = (1, 3, 6)


# ---- staging ---------------------------------------------------------------------------------

def resolve_events(raw: DataFrame) -> DataFrame:
    """Row-level identity and clean event name, before deduplication."""
    return raw.select(
        "event_id", "user_id", "anonymous_id", unified_user_id().alias("unified_user_id"),
        clean_event_name("event_name").alias("event_name_clean"), "timestamp", "properties",
        "_ingested_at",
    )


def extract_properties(df: DataFrame) -> DataFrame:
    """Typed fields of the JSON properties; the document is parsed once per row."""
    v = F.col("__props")
    parsed = df.withColumn("__props", parsed_properties("properties"))
    fields: list[Column] = [text_property(v, f, "properties").alias(name) for name, f in TEXT_PROPERTIES.items()]
    fields += [numeric_property(v, f).alias(name) for name, f in NUMERIC_PROPERTIES.items()]
    return parsed.select("*", *fields).drop("__props")


def dedup_events(resolved: DataFrame) -> DataFrame:
    """One row per (user, clean name, instant), NULL equal to NULL: the smallest event_id."""
    return top_row_per_key(resolved, EVENT_KEY, [F.col("event_id").asc()])


def stg_events(raw: DataFrame) -> DataFrame:
    """Staged events: identity, clean names, deduplicated deliveries, typed properties.
    Properties are parsed after deduplication, so repeats are never parsed."""
    return extract_properties(dedup_events(resolve_events(raw))).select(*STG_EVENTS_COLUMNS)


def staged_user_events(staged: DataFrame) -> DataFrame:
    """Staged events that carry a user identity."""
    return staged.where(F.col("unified_user_id").isNotNull())


# ---- per-user profile (one aggregation, one shuffle on the user) ------------------------------

def _first_event_order() -> Column:
    # Timestamp with NULL first, then event_id (binary order).
    return F.struct(F.col("timestamp").isNotNull(), F.col("timestamp"), F.col("event_id"))


def user_profiles(staged: DataFrame, user: str = "unified_user_id", with_months: bool = False) -> DataFrame:
    """Per user: first seen time, cohort month, first event, ever-tapped flag, and optionally
    the set of active calendar months (bounded by the calendar, never by the event count)."""
    aggs = [
        F.min("timestamp").alias("first_seen_at"),
        F.min_by("event_name_clean", _first_event_order()).alias("acquisition_event"),
        F.max(F.when(F.col("event_name_clean") == "nfc_tap", 1).otherwise(0)).cast("long").alias("acquired_via_nfc"),
    ]
    if with_months:
        aggs.append(F.collect_set(month_index("timestamp")).alias("active_months"))
    prof = staged.where(F.col(user).isNotNull()).groupBy(user).agg(*aggs)
    return prof.withColumn("cohort_month", month_start("first_seen_at"))


def user_acquisition_profile(staged: DataFrame) -> DataFrame:
    return user_profiles(staged).select(
        "unified_user_id", "first_seen_at", "cohort_month", "acquisition_event", "acquired_via_nfc")


def _user_month_rows(profiles: DataFrame, user: str) -> DataFrame:
    """One row per user and active month with its offset from the cohort month."""
    return profiles.where(F.col("cohort_month").isNotNull()).select(
        user, "cohort_month", "acquisition_event", "acquired_via_nfc",
        F.explode("active_months").alias("__m"), month_index("first_seen_at").alias("__c"),
    ).withColumn("months_since_acquisition", F.col("__m") - F.col("__c")).where(
        F.col("months_since_acquisition") >= 0)


def _retention_table(counts: DataFrame) -> DataFrame:
    flags = milestone_flags("months_since_acquisition", RETENTION_MILESTONES)
    return counts.select(
        "cohort_month", "acquisition_event", "acquired_via_nfc",
        F.col("months_since_acquisition").cast("long").alias("months_since_acquisition"),
        F.col("cohort_users").cast("long"), F.col("retained_users").cast("long"),
        safe_percentage("retained_users", "cohort_users").alias("retention_rate_pct"),
        *flags,
    )


SEGMENT = ["cohort_month", "acquisition_event", "acquired_via_nfc"]


def _with_cohort_size(counts: DataFrame) -> DataFrame:
    """Cohort size = users at offset 0: every user is active in its own cohort month, so the
    segment size is read off the (small) counted table instead of a second pass over events."""
    size = F.max(F.when(F.col("months_since_acquisition") == 0, F.col("retained_users"))).over(
        Window.partitionBy(*SEGMENT))
    return counts.withColumn("cohort_users", size)


def retention_from_profiles(profiles: DataFrame, user: str) -> DataFrame:
    """Cohort retention from per-user profiles carrying their active months. Each exploded
    row is unique per (user, month), so counting rows counts distinct users."""
    rows = _user_month_rows(profiles, user)
    retained = rows.groupBy(*SEGMENT, "months_since_acquisition").agg(F.count(F.lit(1)).alias("retained_users"))
    return _retention_table(_with_cohort_size(retained))


# ---- the same retention as separate steps joined together ------------------------------------
# These are the model's steps one by one (first touch, tap flag, monthly activity, the cohort
# join and the size join). ``fct_user_retention`` fuses them into one aggregation per user;
# the step-wise form is kept as a readable statement of the model and as a cross-check.

def first_seen(events: DataFrame, user: str = "unified_user_id", time: str = "timestamp") -> DataFrame:
    return events.groupBy(user).agg(F.min(time).alias("first_seen_at")).withColumn(
        "cohort_month", month_start("first_seen_at"))


def first_touch_event(events: DataFrame, user: str = "unified_user_id", value: str = "event_name_clean") -> DataFrame:
    return events.groupBy(user).agg(F.min_by(value, _first_event_order()).alias("acquisition_event"))


def ever_flag(events: DataFrame, predicate: Column, user: str = "unified_user_id",
              name: str = "acquired_via_nfc") -> DataFrame:
    return events.groupBy(user).agg(F.max(F.when(predicate, 1).otherwise(0)).cast("long").alias(name))


def monthly_activity(events: DataFrame, user: str = "unified_user_id", time: str = "timestamp") -> DataFrame:
    return events.where(F.col(time).isNotNull()).groupBy(user, month_start(time).alias("activity_month")).agg(
        F.count(F.lit(1)).alias("event_count"))


def join_cohort_activity(first_touch: DataFrame, activity: DataFrame, user: str = "unified_user_id") -> DataFrame:
    """Users with their active months on or after the cohort month, and the month offset."""
    joined = first_touch.join(activity, user).where(F.col("activity_month") >= F.col("cohort_month"))
    return joined.withColumn("months_since_acquisition", months_between_starts("activity_month", "cohort_month"))


def cohort_size(first_touch: DataFrame, user: str = "unified_user_id") -> DataFrame:
    return first_touch.groupBy(*SEGMENT).agg(F.count_distinct(user).alias("cohort_users"))


def retained_users(cohort_activity: DataFrame, user: str = "unified_user_id") -> DataFrame:
    return cohort_activity.groupBy(*SEGMENT, "months_since_acquisition").agg(
        F.count_distinct(user).alias("retained_users"))


def join_cohort_size(retained: DataFrame, sizes: DataFrame) -> DataFrame:
    """Segments are bounded by months x event names x 2, so both sides are small."""
    return retained.join(sizes, SEGMENT)


def retention_by_steps(staged: DataFrame) -> DataFrame:
    users = staged_user_events(staged)
    touch = (first_seen(users).join(first_touch_event(users), "unified_user_id")
             .join(ever_flag(users, F.col("event_name_clean") == "nfc_tap"), "unified_user_id")
             .where(F.col("cohort_month").isNotNull()))
    activity = join_cohort_activity(touch, monthly_activity(users))
    return _retention_table(join_cohort_size(retained_users(activity), cohort_size(touch)))


def fct_user_retention(staged: DataFrame) -> DataFrame:
    """Monthly cohort retention by acquisition month, first event and card-tap flag."""
    return retention_from_profiles(user_profiles(staged, with_months=True), "unified_user_id")


def sort_retention(df: DataFrame) -> DataFrame:
    return df.orderBy("cohort_month", "acquisition_event", "months_since_acquisition", "acquired_via_nfc")


def approx_retention_counts(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Retention with HyperLogLog++ distinct counts (relative standard deviation ``rsd``)."""
    profiles = user_profiles(staged, with_months=True)
    rows = _user_month_rows(profiles, "unified_user_id")
    retained = rows.groupBy(*SEGMENT, "months_since_acquisition").agg(
        F.approx_count_distinct("unified_user_id", rsd).alias("retained_users"))
    return _retention_table(_with_cohort_size(retained))


def nfc_vs_signup_retention(staged: DataFrame) -> DataFrame:
    """Pooled month 1, 3 and 6 retention of tapping and non-tapping users; users count as
    eligible only when the data reaches that many months past their cohort month.

    One pass over events: per-user profiles are folded into a small table keyed by (flag,
    milestone, cohort month); the last activity month and the eligibility test are applied
    to that table."""
    profiles = user_profiles(staged, with_months=True).where(F.col("cohort_month").isNotNull())
    milestones = F.array(*[F.lit(m).cast("long") for m in RETENTION_MILESTONES])
    per = profiles.select(
        "acquired_via_nfc", "active_months", month_index("first_seen_at").alias("__c"),
        F.explode(milestones).alias("months_since_acquisition"),
    )
    folded = per.groupBy("acquired_via_nfc", "months_since_acquisition", "__c").agg(
        F.count(F.lit(1)).alias("__users"),
        F.count_if(F.array_contains("active_months", F.col("__c") + F.col("months_since_acquisition"))).alias("__kept"),
        F.max(F.array_max("active_months")).alias("__last"),
    )
    # (2 flags x 3 milestones x cohort months) rows: one partition is enough for this window.
    last_month = F.max("__last").over(Window.partitionBy())
    eligible = F.col("__c") + F.col("months_since_acquisition") <= last_month
    counts = folded.select("acquired_via_nfc", "months_since_acquisition",
                           F.when(eligible, F.col("__users")).alias("__e"),
                           F.when(eligible, F.col("__kept")).alias("__r")).groupBy(
        "acquired_via_nfc", "months_since_acquisition").agg(
        F.sum("__e").alias("eligible_users"), F.sum("__r").alias("retained_users"))
    grid = staged.sparkSession.range(1).select(
        F.explode(F.array(F.lit(0).cast("long"), F.lit(1).cast("long"))).alias("acquired_via_nfc"),
    ).select("acquired_via_nfc", F.explode(milestones).alias("months_since_acquisition"))
    out = grid.join(counts, ["acquired_via_nfc", "months_since_acquisition"], "left")
    elig = F.coalesce("eligible_users", F.lit(0)).cast("long")
    ret = F.coalesce("retained_users", F.lit(0)).cast("long")
    return out.select(
        "acquired_via_nfc", "months_since_acquisition", elig.alias("eligible_users"),
        ret.alias("retained_users"), safe_percentage(ret, elig).alias("retention_pct"),
    )


# ---- activity --------------------------------------------------------------------------------

def _timed_user_events(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("unified_user_id").isNotNull() & F.col("timestamp").isNotNull())


def user_monthly_activity(staged: DataFrame) -> DataFrame:
    return _timed_user_events(staged).groupBy(
        "unified_user_id", month_start("timestamp").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("event_count"))


def daily_active_users(staged: DataFrame) -> DataFrame:
    return _timed_user_events(staged).groupBy(utc_date("timestamp").alias("day")).agg(
        F.count_distinct("unified_user_id").alias("active_users"), F.count(F.lit(1)).alias("events"))


def approx_daily_active_users(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    return _timed_user_events(staged).groupBy(utc_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("unified_user_id", rsd).alias("approx_active_users"),
        F.count(F.lit(1)).alias("events"))


def monthly_active_users(staged: DataFrame) -> DataFrame:
    """Monthly active users split into new (cohort month) and returning."""
    profiles = user_profiles(staged, with_months=True).where(F.col("cohort_month").isNotNull())
    rows = profiles.select(F.explode("active_months").alias("__m"), month_index("first_seen_at").alias("__c"))
    counts = rows.groupBy("__m").agg(
        F.count(F.lit(1)).alias("active_users"), F.count_if(F.col("__m") == F.col("__c")).alias("new_users"))
    month = F.make_timestamp(
        F.floor((F.col("__m") - 1) / 12).cast("int"), (F.pmod(F.col("__m") - 1, F.lit(12)) + 1).cast("int"),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return counts.select(
        month.alias("month"), F.col("active_users").cast("long"), F.col("new_users").cast("long"),
        (F.col("active_users") - F.col("new_users")).cast("long").alias("returning_users"),
    )


def event_funnel_monthly(staged: DataFrame) -> DataFrame:
    """Ordered monthly funnel in users: a page view, then an add-to-cart at or after it, then a
    purchase at or after that. Each step is an aggregation joined on (user, month), so the
    joins reuse one hash partitioning and a hot user is split by adaptive skew handling."""
    timed = _timed_user_events(staged).select(
        "unified_user_id", month_start("timestamp").alias("month"), "timestamp", "event_name_clean")
    key = ["unified_user_id", "month"]

    def step(name: str) -> DataFrame:
        return timed.where(F.col("event_name_clean") == name).select(*key, "timestamp")

    views = step("page_viewed").groupBy(*key).agg(F.min("timestamp").alias("v"))
    carts = step("add_to_cart").join(views, key).where(F.col("timestamp") >= F.col("v")).groupBy(*key).agg(
        F.min("timestamp").alias("c"))
    buys = step("purchase").join(carts, key).where(F.col("timestamp") >= F.col("c")).groupBy(*key).agg(
        F.min("timestamp").alias("p"))
    funnel = views.join(carts, key, "left").join(buys, key, "left")
    counts = funnel.groupBy("month").agg(
        F.count(F.lit(1)).alias("viewers"), F.count("c").alias("carted"), F.count("p").alias("purchasers"))
    return counts.select("month", "viewers", "carted", "purchasers",
                         safe_percentage("purchasers", "viewers").alias("conversion_pct"))


def event_taxonomy_audit(raw: DataFrame) -> DataFrame:
    """Every raw spelling with its clean name, row count and distinct actors."""
    return raw.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct(unified_user_id()).alias("users"),
    ).select("event_name", clean_event_name("event_name").alias("event_name_clean"), "raw_rows", "users")


def event_property_drift(raw: DataFrame) -> DataFrame:
    """The properties that each event carries, with their JSON types and when they were loaded.

    Only top-level fields count. The documents are reduced to names and types before repeated
    deliveries are dropped, so their text isn't shuffled.
    """
    fields = F.map_entries(F.try_variant_get(parsed_properties(), "$", "map<string, variant>"))
    named = F.transform(fields, lambda f: F.struct(
        f["key"].alias("property"), F.regexp_extract(F.schema_of_variant(f["value"]), "^[A-Z]+", 0).alias("__kind")))
    events = raw.select("event_id", clean_event_name("event_name").alias("event_name_clean"), "_ingested_at", named.alias("__fields"))
    json_type = (F.when(F.col("__kind").isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower("__kind"))
                 .when(F.col("__kind") == "VOID", "null").otherwise("number"))
    return (
        events.dropDuplicates(["event_id"]).select("event_name_clean", "_ingested_at", F.inline("__fields"))
        .groupBy("event_name_clean", "property", json_type.alias("json_type"))
        .agg(F.count(F.lit(1)).alias("events"), F.min("_ingested_at").alias("first_loaded_at"), F.max("_ingested_at").alias("last_loaded_at")))


def card_tap_daily(staged: DataFrame) -> DataFrame:
    taps = staged.where((F.col("event_name_clean") == "nfc_tap") & F.col("timestamp").isNotNull())
    return taps.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("taps"),
        F.count_distinct("card_id").alias("cards"),
        F.count_distinct("unified_user_id").alias("users"),
    )


def top_pages_monthly(staged: DataFrame, k: int = 10) -> DataFrame:
    views = staged.where((F.col("event_name_clean") == "page_viewed") & F.col("page").isNotNull()
                         & F.col("timestamp").isNotNull())
    per_page = views.groupBy(month_start("timestamp").alias("month"), "page").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("unified_user_id").alias("viewers"))
    top = top_k_per_group(per_page, ["month"], [F.col("views").desc(), F.col("page").asc()], k)
    return top.select("month", "position", "page", "views", "viewers")


def late_event_report(raw: DataFrame) -> DataFrame:
    """Per event day: events, late arrivals (over a day), clock-skewed rows and worst lag."""
    rows = raw.where(F.col("timestamp").isNotNull()).select(
        "event_id", "timestamp", "_ingested_at").dropDuplicates(["event_id"])
    lag_us = F.unix_micros("_ingested_at") - F.unix_micros("timestamp")
    return rows.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag_us > 24 * 3600 * 1_000_000).alias("late_events"),
        F.count_if(lag_us < 0).alias("skewed_events"),
        (F.max(lag_us) / F.lit(3600.0 * 1_000_000)).alias("max_lag_hours"),
    ).select("day", "events", F.col("late_events").cast("long"), F.col("skewed_events").cast("long"),
             "max_lag_hours")


# ---- validation ------------------------------------------------------------------------------

QUARANTINE_RULES = ["no_identity", "no_timestamp", "no_name", "bad_properties"]


def invalid_event_reason(raw_cols=None) -> Column:
    """The first validation rule a raw event fails, else NULL."""
    props = F.col("properties")
    return (
        F.when(F.col("user_id").isNull() & F.col("anonymous_id").isNull(), F.lit("no_identity"))
        .when(F.col("timestamp").isNull(), F.lit("no_timestamp"))
        .when(F.col("event_name").isNull(), F.lit("no_name"))
        .when(props.isNotNull() & ~is_json_object(props), F.lit("bad_properties"))
    )


def quarantine_events(raw: DataFrame) -> DataFrame:
    """Raw events that fail validation, all columns plus the reason."""
    return raw.withColumn("reason", invalid_event_reason()).where(F.col("reason").isNotNull())


def check_not_null_unified_user(staged: DataFrame) -> DataFrame:
    """Staged events without any identity (the declared not-null check's violations)."""
    return check_not_null(staged, "unified_user_id").select("event_id", "event_name_clean", "timestamp")


def check_accepted_event_names(staged: DataFrame) -> DataFrame:
    """Clean names outside the taxonomy, with counts (the accepted-values check's violations)."""
    return check_accepted_values(staged, "event_name_clean", CLEAN_EVENT_NAMES)


# ---- sessions --------------------------------------------------------------------------------

SESSION_GAP_SECONDS = 30 * 60


def user_sessions(raw: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each user's events in sessions that end when more than ``gap_seconds`` pass without one.

    Deliveries that repeat an event differ only in columns that aren't read here, so dropping equal
    rows leaves each event once, as in the staged events."""
    events = resolve_events(raw).select(*EVENT_KEY)
    named = {"page_views": "page_viewed", "card_taps": "nfc_tap", "purchases": "purchase"}
    counts = {"events": F.lit(True), **{column: F.col("event_name_clean") == name for column, name in named.items()}}
    return sessions(events, "unified_user_id", "timestamp", gap_seconds, counts).select(
        "unified_user_id", "session_start", "session_end",
        seconds_between("session_start", "session_end").alias("duration_seconds"), *counts)
