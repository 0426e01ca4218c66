"""Reference SQL for the queries in :mod:`fleetgrid.plans.quality`."""

from fleetgrid.plans.common_sql import (
    ALL_POINTS,
    BOX,
    REJECT_REASON,
    FIXES,
    FLAT_POINTS,
)

QUARANTINE_BAD_FIXES = f"""
WITH {FIXES} SELECT source, doc_id, pos, device, {REJECT_REASON} AS reason FROM fixes WHERE reason IS NOT NULL
"""

ZERO_RULE_COMPARISON = f"""
WITH {FLAT_POINTS},
judged AS (
    SELECT device, lon, lat, unnest(['keep', 'exact', 'axis']) AS zero_rule,
           unnest([true, lon <> 0 OR lat <> 0, abs(lon) >= 1 AND abs(lat) >= 1]) AS is_kept
    FROM finite
)
SELECT device, zero_rule, count(lon) AS kept, count(*) - count(lon) AS dropped, {BOX}
FROM (SELECT device, zero_rule, if(is_kept, lon, NULL) AS lon, if(is_kept, lat, NULL) AS lat FROM judged)
GROUP BY device, zero_rule
"""

RECONCILE_COLLECTIONS = f"""
WITH {ALL_POINTS},
presence AS (
    SELECT device, string_agg(DISTINCT source, '+' ORDER BY source) AS sources
    FROM points WHERE gps_time IS NOT NULL
    GROUP BY device, gps_time, lon, lat
)
SELECT device, count(*) FILTER (sources = 'flat') AS only_flat, count(*) FILTER (sources = 'nested') AS only_nested,
       count(*) FILTER (sources = 'flat+nested') AS in_both
FROM presence
GROUP BY device
"""

DAILY_FEED_QUALITY = f"""
WITH {FIXES},
judged AS (
    SELECT *, coalesce(device <> '0000', false) AS has_device,
           coalesce(isfinite(lon) AND isfinite(lat) AND abs(lon) >= 1 AND abs(lat) >= 1, false) AS has_position,
           doc_id > min(doc_id) OVER (PARTITION BY device, gps_time, lon, lat) AS is_copy
    FROM fixes WHERE source = 'flat'
)
SELECT coalesce(CAST(CAST(received_at AS DATE) AS VARCHAR), 'unknown') AS received_day,
       count(*) AS docs,
       count(DISTINCT device) FILTER (has_device) AS devices,
       count(*) FILTER (NOT has_device) AS no_device,
       count(*) FILTER (NOT has_position) AS bad_position,
       count(*) FILTER (gps_time IS NULL) AS no_clock,
       count(*) FILTER (received_at > gps_time + INTERVAL 1 HOUR) AS late,
       count(*) FILTER (gps_time > received_at) AS ahead,
       count(*) FILTER (has_device AND has_position AND gps_time IS NOT NULL AND is_copy) AS resent
FROM judged
GROUP BY received_day
"""
