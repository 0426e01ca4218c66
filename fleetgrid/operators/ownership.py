"""Current and point-in-time device ownership, and friendships between users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    unix_micros,
)

from fleetgrid.functions.positions import is_valid_device_code
from fleetgrid.operators.sequences import Sequences, last_non_null, preceding_sum
from fleetgrid.operators.skew import find_hot_devices, lookup_join
from fleetgrid.sources.scratch import stage

_LINK_STATE_ACCEPTED = 1
_MAX_TIMESTAMP = 2**63 - 1
_MAX_DIRECT_JOIN_BINDINGS = 16


def get_current_bindings(owners: DataFrame) -> DataFrame:
    """Return the distinct ``user_id``, ``device`` pairs with an active binding."""
    active = owners.filter(
        isnull("unbound_at") & isnotnull("user_id") & is_valid_device_code("devicecode")
    )
    return active.select("user_id", col("devicecode").alias("device")).distinct()


def get_friendships(links: DataFrame) -> DataFrame:
    """Return the distinct user pairs ``a < b`` with an accepted link in either direction."""
    accepted = links.filter(
        (col("link_state") == _LINK_STATE_ACCEPTED)
        & (col("user_id") != col("friend_id"))
    )
    return accepted.selectExpr(
        "least(user_id, friend_id) AS a", "greatest(user_id, friend_id) AS b"
    ).distinct()


def with_owner(points: DataFrame, owners: DataFrame) -> DataFrame:
    """Add the ``user_id`` that owned the device at each point's ``gps_time``, dropping points without an owner.

    Overlapping bindings are resolved by latest start, then greatest ``binding_id``. Most devices have few
    bindings and use a range join. Devices with many use a sort-based as-of join against their ownership
    changes instead.
    """
    bindings = owners.selectExpr(
        "devicecode AS device",
        "struct(unix_micros(bound_at) AS since, binding_id, user_id) AS claim",
        f"coalesce(unix_micros(unbound_at), {_MAX_TIMESTAMP}) AS until",
    ).filter(
        is_valid_device_code()
        & expr("claim.user_id IS NOT NULL AND claim.since < until")
    )
    timed_points = points.withColumn("micros", unix_micros("gps_time"))
    hot_devices = find_hot_devices(bindings, _MAX_DIRECT_JOIN_BINDINGS)
    if hot_devices.rows:
        hot_inputs = [
            lookup_join(df, hot_devices, ["device"], "semi")
            for df in (timed_points, bindings)
        ]
        range_joined = _assign_owners_by_range_join(
            timed_points, lookup_join(bindings, hot_devices, ["device"], "anti")
        )
        attributed = range_joined.unionByName(_assign_owners_by_sort(*hot_inputs))
    else:
        attributed = _assign_owners_by_range_join(timed_points, bindings)
    return attributed.filter("user_id IS NOT NULL").drop("micros")


def _assign_owners_by_range_join(points: DataFrame, bindings: DataFrame) -> DataFrame:
    """Split each device's timeline into disjoint intervals at its binding boundaries and range-join points to them."""
    intervals = (
        bindings.groupBy("device")
        .agg(expr("collect_list(struct(claim, until)) AS bindings"))
        .selectExpr("*", "array_union(bindings.claim.since, bindings.until) AS ends")
        .selectExpr("*", "explode(ends) AS start")
        .selectExpr(
            "device",
            "start",
            "array_min(filter(ends, instant -> instant > start)) AS stop",
            "array_max(filter(bindings, b -> b.claim.since <= start AND start < b.until)).claim.user_id AS user_id",
        )
    )
    attributed = lookup_join(points, stage(intervals.dropna()), ["device"]).filter(
        "start <= micros AND micros < stop"
    )
    return attributed.select(*points.columns, "user_id")


def _assign_owners_by_sort(points: DataFrame, bindings: DataFrame) -> DataFrame:
    owner_changes = _build_owner_timeline(bindings).selectExpr(
        "device",
        "micros",
        "false AS is_point",
        "slot AS serial",
        "struct(user_id) AS owner",
    )
    events = points.selectExpr("*", "true AS is_point", "doc_id AS serial")
    events = events.unionByName(owner_changes, allowMissingColumns=True)
    ordered = Sequences.of(events, ["device"], ["micros", "is_point", "serial"])
    forward_filled = ordered.annotate(owner=last_non_null(col("owner"))).rows
    return forward_filled.filter("is_point").select(*points.columns, "owner.user_id")


def _build_owner_timeline(bindings: DataFrame) -> DataFrame:
    """Return the effective owner, or null, as of each binding start and end event.

    These events split a device's timeline into slots, numbered from 1. As in a segment tree, each binding's
    slot range is decomposed into aligned spans of 1, 2, 4, ... slots, and each slot is joined to the spans
    that contain it. This takes ``O(n log n)`` even if all of a device's ``n`` bindings overlap.
    """
    events = bindings.select(
        "device", "claim", explode(array("claim.since", "until")).alias("micros")
    )
    numbered = Sequences.of(events, ["device"], ["micros", "claim"]).annotate(
        slot=preceding_sum(lit(1))
    )
    slots = stage(numbered.rows.withColumn("slot", col("slot") + 1)).frame

    # Each level only needs the first and last span within the range; the rest are covered by their parents.
    spans = (
        slots.groupBy("device", "claim")
        .agg(F.min("slot").alias("start"), F.max("slot").alias("stop"))
        .selectExpr("*", "explode(sequence(0, length(bin(stop - start)) - 1)) AS level")
        .selectExpr(
            "*",
            "shiftright(start - 1, level) + 1 AS lowest",
            "shiftright(stop, level) - 1 AS highest",
        )
        .filter("lowest <= highest")
        .selectExpr("*", "explode(array(lowest, highest)) AS span")
        .groupBy("device", "level", "span")
        .agg(F.max("claim").alias("claim"))
    )
    slot_levels = slots.selectExpr(
        "device",
        "micros",
        "slot",
        "explode(sequence(0, length(bin(slot)) - 1)) AS level",
    )
    slot_bindings = lookup_join(
        slot_levels.selectExpr("*", "shiftright(slot, level) AS span"),
        stage(spans),
        ["device", "level", "span"],
        "left",
    )
    return stage(
        slot_bindings.groupBy("device", "micros", "slot").agg(
            F.max("claim")["user_id"].alias("user_id")
        )
    ).frame
