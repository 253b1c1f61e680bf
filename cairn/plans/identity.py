"""Identity stitching: link devices and logged-in users into persons.

Nodes are user ids and device ids (kept apart by kind); a row carrying both adds an edge.
Components come from ``cairn.operators.graph.connected_components``. Node keys carry a kind
prefix that sorts users before devices, so the smallest key of a component is its smallest
user id when it has one, else its smallest device id: that key is the person id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.graph import connected_components
from cairn.operators.slices import attach_latest
from cairn.plans.product import retention_from_profiles, user_profiles

USER_PREFIX, DEVICE_PREFIX = "0", "1"


def user_node(c: str = "user_id") -> Column:
    return F.concat(F.lit(USER_PREFIX), F.col(c))


def device_node(c: str = "anonymous_id") -> Column:
    return F.concat(F.lit(DEVICE_PREFIX), F.col(c))


def row_node() -> Column:
    """The node a row's identity resolves to: its user when logged in, else its device."""
    return F.when(F.col("user_id").isNotNull(), user_node()).otherwise(device_node())


def person_map(track_events: DataFrame) -> DataFrame:
    """``(node, person_node, component_size)`` for every node of the identity graph."""
    ids = track_events.select("user_id", "anonymous_id")
    nodes = (
        ids.where(F.col("user_id").isNotNull()).select(user_node().alias("node"))
        .unionByName(ids.where(F.col("anonymous_id").isNotNull()).select(device_node().alias("node")))
        .distinct()
    )
    edges = ids.where(F.col("user_id").isNotNull() & F.col("anonymous_id").isNotNull()).select(
        user_node().alias("src"), device_node().alias("dst")).distinct()
    components = connected_components(edges)
    labeled = nodes.join(components, "node", "left").select(
        "node", F.coalesce("component", "node").alias("person_node"))
    sizes = labeled.groupBy("person_node").agg(F.count(F.lit(1)).alias("component_size"))
    return labeled.join(sizes, "person_node")


def identity_stitching(track_events: DataFrame) -> DataFrame:
    mapping = person_map(track_events)
    return mapping.select(
        F.substring("node", 2, 1 << 30).alias("id"),
        F.when(F.col("node").startswith(USER_PREFIX), F.lit("user")).otherwise(F.lit("anonymous")).alias("id_kind"),
        F.substring("person_node", 2, 1 << 30).alias("person_id"),
        F.col("component_size").cast("long"),
    )


def retention_stitched(staged: DataFrame, track_events: DataFrame) -> DataFrame:
    """Cohort retention counted per stitched person instead of the row-level identity."""
    mapping = person_map(track_events).select("node", F.substring("person_node", 2, 1 << 30).alias("person"))
    rows = staged.where(F.col("user_id").isNotNull() | F.col("anonymous_id").isNotNull()).withColumn(
        "node", row_node())
    with_person = rows.join(mapping, "node")
    return retention_from_profiles(user_profiles(with_person, user="person", with_months=True), "person")


def anonymous_event_attribution(track_events: DataFrame, identify_calls: DataFrame) -> DataFrame:
    """Give each anonymous event to the user who was logged in on its device at the time.

    That is the user of the device's latest login up to the event. Events before a device's first
    login go to the user who then logs in. People who share a device stay apart, which
    ``identity_stitching`` doesn't attempt.
    """
    events = track_events.where(F.col("user_id").isNull() & F.col("anonymous_id").isNotNull()).select("event_id", "anonymous_id", "timestamp")
    logins = identify_calls.groupBy("anonymous_id", F.col("identified_at").alias("timestamp")).agg(F.min_by("user_id", "call_id").alias("login"))
    found = attach_latest(events, logins, "anonymous_id", "timestamp", "login")
    login = F.coalesce("latest", F.when(F.col("timestamp").isNotNull(), F.col("first")))
    return found.select(
        "event_id", "anonymous_id", "timestamp",
        F.when(F.col("latest").isNotNull(), "logged_in").when(login.isNotNull(), "before_login").otherwise("unknown").alias("attribution"),
        login["login"].alias("attributed_user_id"), login["timestamp"].alias("identified_at"))
