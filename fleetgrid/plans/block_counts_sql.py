"""Reference SQL queries for :mod:`fleetgrid.plans.block_counts`."""

from fleetgrid.functions.grid import Steps
from fleetgrid.plans.common_sql import (
    ALL_POINTS,
    BOXES,
    FLAT_POINTS,
    NESTED_POINTS,
    blocks,
)

BLOCK_COUNT_NESTED = (
    f"WITH {NESTED_POINTS}, {BOXES}, {blocks(Steps(0.02, 0.01))} SELECT * FROM blocks"
)

BLOCK_COUNT_FLAT = f"""
WITH {FLAT_POINTS}, {BOXES}, {blocks(Steps(0.02, 0.01))}
SELECT device,
       concat('[', string_agg('[[' || b_lon || ', ' || b_lat || '], ' || ct || ']', ', ' ORDER BY i, j), ']') AS blocks,
       count(ct) AS n_blocks,
       CAST(coalesce(sum(ct), 0) AS BIGINT) AS counted
FROM boxes LEFT JOIN blocks USING (device)
GROUP BY device
"""

BLOCK_COUNT_SPARSE = f"WITH {FLAT_POINTS}, {BOXES}, {blocks(Steps(0.0002, 0.0001))} SELECT * FROM occupied"

BLOCK_COUNT_ALL_SOURCES = f"""
WITH {ALL_POINTS}, {BOXES},
once AS (
    (SELECT DISTINCT device, gps_time, lon, lat FROM points WHERE gps_time IS NOT NULL)
    UNION ALL
    (SELECT device, gps_time, lon, lat FROM points WHERE gps_time IS NULL)
),
{blocks(Steps(0.02, 0.01), counted="once")}
SELECT * FROM occupied
"""

BLOCK_COUNT_TRIMMED = f"""
WITH {FLAT_POINTS},
boxes AS (
    SELECT device, lons[r] AS lo_lon, lats[r] AS lo_lat, lons[-r] AS hi_lon, lats[-r] AS hi_lat
    FROM (
        SELECT device, list(lon ORDER BY lon) AS lons, list(lat ORDER BY lat) AS lats, count(*) // 100 + 1 AS r
        FROM points GROUP BY device
    )
),
{blocks(Steps(0.02, 0.01))}
SELECT * FROM blocks
"""
