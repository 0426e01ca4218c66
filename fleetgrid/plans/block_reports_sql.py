"""Reference SQL queries for :mod:`fleetgrid.plans.block_reports`."""

from fleetgrid.functions.grid import Steps
from fleetgrid.plans.common_sql import BOX, BOXES, FLAT_POINTS, NESTED_POINTS, blocks

_BLOCKS = f"{BOXES}, {blocks(Steps(0.02, 0.01))}"

UPLOAD_DEVICE_BOXES = f"WITH {NESTED_POINTS} SELECT device, {BOX}, count(*) AS points FROM points GROUP BY device"

DEVICE_GRID_BLOCKS = (
    f"WITH {FLAT_POINTS}, {_BLOCKS} SELECT device, i, j, b_lon, b_lat FROM blocks"
)

ASSIGN_POINTS_TO_BLOCKS = f"""
WITH {FLAT_POINTS}, {_BLOCKS}
SELECT doc_id, device, coalesce(i, -1) AS i, coalesce(j, -1) AS j,
       CASE WHEN hits.i IS NOT NULL THEN 'counted'
            WHEN device IN (SELECT device FROM blocks) THEN 'missed'
            ELSE 'no_grid' END AS outcome
FROM points LEFT JOIN hits USING (doc_id, device)
"""

COUNT_REQUESTED_BLOCKS = f"""
WITH {FLAT_POINTS},
requests AS (
    SELECT *, coalesce(isfinite(b_lon) AND isfinite(b_lat) AND isfinite(lon_step) AND isfinite(lat_step)
                       AND lon_step > 0 AND lat_step > 0, false) AS is_valid
    FROM block_requests
)
SELECT request_id, is_valid, CASE WHEN is_valid THEN count(device) END AS ct
FROM requests LEFT JOIN points
    ON device = devicecode AND b_lon <= lon AND lon < b_lon + lon_step AND b_lat <= lat AND lat < b_lat + lat_step
GROUP BY request_id, is_valid
"""

GRID_SIZE_PLAN = f"""
WITH {NESTED_POINTS}, {BOXES},
plans AS (
    SELECT plan_no, CAST(a AS DOUBLE) AS lon_step, CAST(b AS DOUBLE) AS lat_step, a > 0 AND b > 0 AS is_valid
    FROM (VALUES (1, 1, 1), (2, 0.5, 0.25), (3, 0.02, 0.01), (4, 0.0002, 0.0001), (5, 0, 0.01), (6, 0.02, -1))
        AS listed(plan_no, a, b)
),
sizes AS (
    SELECT plans.*,
           CAST(ceil((hi_lon - lo_lon) / lon_step) AS HUGEINT)
           * CAST(ceil((hi_lat - lo_lat) / lat_step) AS HUGEINT) AS size
    FROM plans LEFT JOIN boxes ON is_valid
)
SELECT plan_no, lon_step, lat_step, is_valid,
       CASE WHEN is_valid THEN TRY_CAST(coalesce(sum(size), 0) AS BIGINT) END AS total_blocks,
       CASE WHEN is_valid THEN TRY_CAST(coalesce(max(size), 0) AS BIGINT) END AS max_blocks,
       CASE WHEN is_valid THEN count(*) FILTER (size = 0) END AS empty_grids
FROM sizes
GROUP BY plan_no, lon_step, lat_step, is_valid
"""

TOP_BLOCKS_PER_DEVICE = f"""
WITH {NESTED_POINTS}, {_BLOCKS}
SELECT device, CAST(row_number() OVER (PARTITION BY device ORDER BY ct DESC, i, j) AS INTEGER) AS place,
       i, j, b_lon, b_lat, ct, ct / sum(ct) OVER (PARTITION BY device) AS share
FROM occupied
QUALIFY place <= 3
"""

DEVICE_BLOCK_PROFILE = f"""
WITH {FLAT_POINTS}, {_BLOCKS},
shares AS (SELECT device, ct, nullif(ct, 0) / sum(ct) OVER (PARTITION BY device) AS share FROM blocks)
SELECT device, points, count(ct) AS n_blocks, count(share) AS occupied, CAST(coalesce(sum(ct), 0) AS BIGINT) AS counted,
       max(share) AS top_share, sum(-share * log2(share)) AS entropy_bits
FROM (SELECT device, count(*) AS points FROM points GROUP BY device) LEFT JOIN shares USING (device)
GROUP BY device, points
"""

OVERLAPPING_DEVICE_BOXES = f"""
WITH {FLAT_POINTS}, {BOXES}
SELECT own.device, count(*) - 1 AS overlapping,
       count(*) FILTER (other.lo_lon >= own.lo_lon AND other.hi_lon <= own.hi_lon
                        AND other.lo_lat >= own.lo_lat AND other.hi_lat <= own.hi_lat) - 1 AS contained
FROM boxes own JOIN boxes other
    ON other.lo_lon <= own.hi_lon AND other.hi_lon >= own.lo_lon
    AND other.lo_lat <= own.hi_lat AND other.hi_lat >= own.lo_lat
GROUP BY own.device
"""

ADAPTIVE_BLOCKS = f"""
WITH RECURSIVE {FLAT_POINTS}, {BOXES},
descent AS (
    SELECT device, lon, lat, 'r' AS block_path, lo_lon, lo_lat, hi_lon, hi_lat FROM points JOIN boxes USING (device)
    UNION ALL
    SELECT device, lon, lat, block_path || (if(lon >= mid_lon, 2, 0) + if(lat >= mid_lat, 1, 0)),
           if(lon >= mid_lon, mid_lon, lo_lon), if(lat >= mid_lat, mid_lat, lo_lat),
           if(lon >= mid_lon, hi_lon, mid_lon), if(lat >= mid_lat, hi_lat, mid_lat)
    FROM (
        SELECT *, (lo_lon + hi_lon) / 2 AS mid_lon, (lo_lat + hi_lat) / 2 AS mid_lat,
               count(*) OVER (PARTITION BY device, block_path) AS ct
        FROM descent
    )
    WHERE ct > 50 AND length(block_path) <= 12
)
SELECT device, block_path, lo_lon, lo_lat, hi_lon, hi_lat, count(*) AS ct
FROM descent
GROUP BY ALL
HAVING count(*) <= 50 OR length(block_path) = 13
"""
