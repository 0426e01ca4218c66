"""Match trips with similar origins, destinations and start times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    cos,
    count,
    explode,
    expr,
    floor,
    radians,
    sequence,
    sin,
    unix_micros,
)

from fleetgrid.functions.clock import MICROS_PER_SECOND, micros_between
from fleetgrid.functions.geo import EARTH_RADIUS_KM, great_circle_km
from fleetgrid.operators.skew import blocked_join, lookup_join
from fleetgrid.sources.scratch import stage

# Bin width as a multiple of the match radius. Wider bins replicate trips less but yield more non-matching candidates.
_BIN_WIDTH_FACTOR = 4
_ROUNDING_MARGIN = 1.001


def find_matching_trips(
    trips: DataFrame, reach_km: float, reach_seconds: int
) -> DataFrame:
    """Return one row per trip and matching trip of a ``partner`` device, with ``partner_doc_id`` and ``micros_apart``.

    Trips are joined on bins of their start time and of the 3D Cartesian coordinates of both endpoints, so the poles
    and the antimeridian need no special handling. Skewed bins are spread across tasks.
    """
    axes = [
        (axis, reach_km)
        for endpoint in ("origin", "destination")
        for axis in _to_cartesian(endpoint)
    ]
    axes.append((unix_micros("started_at"), reach_seconds * MICROS_PER_SECOND))
    trips = stage(
        trips.select("first_doc_id", "device", "started_at", "origin", "destination")
    ).frame
    binned = trips.withColumn(
        "bin",
        array(*[floor(axis / (radius * _BIN_WIDTH_FACTOR)) for axis, radius in axes]),
    )
    probes = trips.withColumn("bin", array().cast("array<bigint>"))
    for axis, radius in axes:
        bin_range = [
            floor(
                (axis + sign * radius * _ROUNDING_MARGIN) / (radius * _BIN_WIDTH_FACTOR)
            )
            for sign in (-1, 1)
        ]
        probes = probes.withColumn("index", explode(sequence(*bin_range)))
        probes = probes.withColumn("bin", array_append("bin", col("index"))).drop(
            "index"
        )

    bin_counts = stage(binned.groupBy("bin").agg(count("*").alias("crowd")))
    join_sides = [
        lookup_join(side, bin_counts, ["bin"], key_size="crowd")
        for side in (binned, probes)
    ]
    micros_apart = F.abs(micros_between("a.started_at", "b.started_at"))
    is_match = (
        expr("a.device != b.device")
        & (micros_apart <= reach_seconds * MICROS_PER_SECOND)
        & (great_circle_km("a.origin", "b.origin") <= reach_km)
        & (great_circle_km("a.destination", "b.destination") <= reach_km)
    )
    partner_cols = col("b.device").alias("partner"), col("b.first_doc_id").alias(
        "partner_doc_id"
    )
    pairs = blocked_join(*join_sides, ["bin"], "crowd", is_match)
    return pairs.select(
        "a.first_doc_id", "a.device", *partner_cols, micros_apart.alias("micros_apart")
    )


def _to_cartesian(position_col: str) -> list[Column]:
    """Return Earth-centred coordinates in km; no per-axis difference exceeds the great-circle distance."""
    lon = radians(f"{position_col}.lon")
    lat = radians(f"{position_col}.lat")
    return [
        EARTH_RADIUS_KM * component
        for component in (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    ]
