"""Plain SQL equivalents of the plans in :mod:`fleetgrid.plans.incremental`, each a full recompute over all loads."""

from fleetgrid.functions.grid import Steps
from fleetgrid.plans.common_sql import BOX, BOXES, FLAT_POINTS, NESTED_POINTS, blocks

_LOAD = """CASE WHEN received_at < TIMESTAMPTZ '2025-03-10 00:00:00+00' THEN 1
                WHEN received_at < TIMESTAMPTZ '2025-03-16 00:00:00+00' THEN 2 ELSE 3 END"""

MERGE_DEVICE_BOXES = f"""
WITH {FLAT_POINTS} SELECT device, {BOX}, count(*) AS points, max({_LOAD}) AS last_load FROM points GROUP BY device
"""

REFRESH_BLOCK_COUNTS = f"""
WITH {NESTED_POINTS}, {BOXES}, {blocks(Steps(0.02, 0.01))},
earlier_boxes AS (SELECT device, {BOX} FROM points WHERE {_LOAD} < 3 GROUP BY device)
SELECT *, CASE WHEN device NOT IN (SELECT device FROM points WHERE {_LOAD} = 3) THEN 'kept'
               WHEN device NOT IN (SELECT device FROM earlier_boxes) THEN 'added'
               WHEN device IN (SELECT device FROM (FROM boxes EXCEPT FROM earlier_boxes)) THEN 'regridded'
               ELSE 'updated' END AS change_kind
FROM occupied
"""

BACKFILL_DAILY_COUNTS = f"""
WITH {FLAT_POINTS}
SELECT CAST(gps_time AS DATE) AS fix_date, device, x, y, count(*) AS ct,
       count(*) FILTER (CAST(received_at AS DATE) > CAST(gps_time AS DATE)) AS late_ct
FROM track_points
GROUP BY ALL
"""
