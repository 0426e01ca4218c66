"""Reference SQL for the queries in :mod:`fleetgrid.plans.storage`."""

from fleetgrid.plans.common_sql import ALL_POINTS, FLAT_POINTS, NESTED_POINTS

DEVICE_LOOKUP = f"""
WITH {ALL_POINTS} SELECT source, doc_id, pos, lon, lat, gps_time FROM finite WHERE device = '990100004102563'
"""

_PAGES = """
SELECT device, page_no, CAST(count(*) AS INTEGER) AS n_points,
       list(struct_pack(lon, lat) ORDER BY doc_id, pos) AS points
FROM (SELECT *, (row_number() OVER (PARTITION BY device ORDER BY doc_id, pos) - 1) // 1000 AS page_no FROM points)
GROUP BY device, page_no
"""

DEVICE_POINT_LISTS = f"WITH {NESTED_POINTS} {_PAGES}"

FLAT_POINT_LISTS = f"WITH {FLAT_POINTS} {_PAGES}"

PACK_NESTED_DOCUMENTS = f"""
WITH {FLAT_POINTS}
SELECT device, date_trunc('hour', gps_time) AS hour_start, count(*) AS n_points,
       list(struct_pack(lon, lat) ORDER BY gps_time, doc_id) AS points
FROM points WHERE gps_time IS NOT NULL
GROUP BY device, hour_start
"""

TILED_POINT_STORE = f"""
WITH {FLAT_POINTS}
SELECT doc_id, device, lon, lat, gps_time FROM map_points
WHERE 12.38 <= lon AND lon < 12.46 AND 18.24 <= lat AND lat < 18.31
"""

PURGE_RETIRED_DEVICES = """
WITH documents AS (
    SELECT 'flat' AS source, devicecode FROM device_data UNION ALL SELECT 'nested', devicecode FROM location_data
),
bindings AS (
    SELECT devicecode, count(*) = count(*) FILTER (unbound_at < TIMESTAMPTZ '2025-03-17 00:00:00+00') AS all_ended
    FROM device_owners GROUP BY devicecode
)
SELECT source, devicecode AS device, coalesce(all_ended, false) AS retired, count(*) AS docs_before,
       if(all_ended, 0, count(*)) AS docs_after
FROM documents LEFT JOIN bindings USING (devicecode)
WHERE devicecode IS NOT NULL
GROUP BY source, devicecode, all_ended
"""
