"""Validation predicates and rejection reasons for GPS fixes.

The predicates read the columns ``device``, ``lon`` and ``lat``. Spark orders NaN above every
number, so an upper bound on the absolute value excludes NaN as well as the infinities.
"""

import sys
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from fleetgrid.functions.columns import double

# Sentinel device code that legacy exports write in place of an invalid row.
PLACEHOLDER_DEVICE = "0000"

_ENTRY_POSITION_SQL = "entry -> struct(get(entry.gps.coordinates, 0) AS lon, get(entry.gps.coordinates, 1) AS lat)"


class ZeroRule(StrEnum):
    """Policy for zero coordinates, which trackers send while they have no satellite fix.

    ``AXIS`` drops a fix if the integer part of either coordinate is zero. This also drops real
    positions within one degree of the equator or the prime meridian; fleets that operate there
    should use ``EXACT``, which drops only the pair (0, 0).
    """

    KEEP = "keep"
    EXACT = "exact"
    AXIS = "axis"

    def keeps(self) -> Column:
        """Return true if the row's position, assumed finite, passes this rule."""
        return expr(_zero_rule_sql(self, "lon", "lat"))


def all_finite(*columns: str) -> Column:
    """Return true if none of the values is null, NaN or infinite. The result is never null."""
    return expr(_all_finite_sql(*columns))


def is_valid_device_code(code_col: str = "device") -> Column:
    """Return true if the code is neither null nor the placeholder. Codes are never trimmed or case-folded."""
    return expr(f"{code_col} IS NOT NULL AND {code_col} != '{PLACEHOLDER_DEVICE}'")


def has_position(rule: ZeroRule = ZeroRule.AXIS) -> Column:
    """Return true if the row's position is finite and passes the zero rule."""
    return all_finite("lon", "lat") & rule.keeps()


def is_point(rule: ZeroRule = ZeroRule.AXIS) -> Column:
    """Return true if the fix has a valid device code and a valid position."""
    return is_valid_device_code() & has_position(rule)


def is_valid_map_point() -> Column:
    """Return true for a valid point whose longitude and latitude are also within range."""
    return is_point() & expr("abs(lon) <= 180 AND abs(lat) <= 90")


def rejection_reason(rule: ZeroRule = ZeroRule.AXIS) -> Column:
    """Return the reason code of the first check that the fix fails, or null if it is a valid point."""
    position_reason_sql = f"""
        CASE WHEN NOT has_data THEN 'no_data'
             WHEN {_all_finite_sql("lon", "lat")} AND {_zero_rule_sql(rule, "lon", "lat")} THEN NULL
             WHEN coordinates IS NULL THEN 'no_gps'
             WHEN size(coordinates) < 2 THEN 'short'
             WHEN NOT ({_all_finite_sql("lon", "lat")}) THEN 'not_finite'
             WHEN lon = 0 AND lat = 0 THEN 'zero_pair'
             ELSE 'zero_axis'
        END"""
    return when(is_valid_device_code(), expr(position_reason_sql)).otherwise(
        "no_device"
    )


def entry_positions(entries: str) -> Column:
    """Extract ``lon`` and ``lat`` from each entry of a nested document, ignoring any extra coordinates."""
    return expr(f"transform({entries}, {_ENTRY_POSITION_SQL})")


def valid_entry_points(entries: str, rule: ZeroRule = ZeroRule.AXIS) -> Column:
    """Return the :func:`entry_positions` that are finite and pass the zero rule."""
    is_valid_sql = f"{_all_finite_sql('p.lon', 'p.lat')} AND {_zero_rule_sql(rule, 'p.lon', 'p.lat')}"
    return expr(
        f"filter(transform({entries}, {_ENTRY_POSITION_SQL}), p -> {is_valid_sql})"
    )


def is_moving() -> Column:
    """Return true for a plausible driving speed; trackers send -1 or 999.9 when the speed is unknown."""
    return expr("speed_kmh >= 5 AND speed_kmh <= 300")


def is_stationary() -> Column:
    """Return true if the reported speed is zero."""
    return expr("speed_kmh = 0")


def _all_finite_sql(*values: str) -> str:
    return " AND ".join(
        f"{value} IS NOT NULL AND abs({value}) <= {double(sys.float_info.max)}"
        for value in values
    )


def _zero_rule_sql(rule: ZeroRule, lon: str, lat: str) -> str:
    return {
        ZeroRule.KEEP: "true",
        ZeroRule.EXACT: f"({lon} != 0 OR {lat} != 0)",
        ZeroRule.AXIS: f"(abs({lon}) >= 1 AND abs({lat}) >= 1)",
    }[rule]
