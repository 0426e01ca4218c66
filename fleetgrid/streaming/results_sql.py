"""Reference SQL for the expected output of each streaming job once its feeds have ended."""

from fleetgrid.functions.grid import Steps
from fleetgrid.plans.common_sql import (
    ALL_POINTS,
    BOX,
    FLAT_POINTS,
    NESTED_POINTS,
    TRACK,
    blocks,
)

_IS_ON_TIME = "epoch_us(received_at) - epoch_us(gps_time) BETWEEN 0 AND 3600e6"

STREAM_POINT_INGEST = (
    f"WITH {NESTED_POINTS} SELECT doc_id, pos, device, lon, lat, gps_time FROM points"
)

STREAM_BLOCK_COUNTS = f"""
WITH {ALL_POINTS},
boxes AS (SELECT device, {BOX} FROM points WHERE source = 'flat' GROUP BY device),
uploaded AS (SELECT * FROM points WHERE source = 'nested'),
{blocks(Steps(0.02, 0.01), counted="uploaded")}
SELECT * FROM occupied
"""

STREAM_BOX_GROWTH = f"""
WITH {FLAT_POINTS},
running AS (
    SELECT doc_id, device, min(lon) OVER arrived AS lo_lon, min(lat) OVER arrived AS lo_lat,
           max(lon) OVER arrived AS hi_lon, max(lat) OVER arrived AS hi_lat
    FROM points WINDOW arrived AS (PARTITION BY device ORDER BY doc_id)
)
SELECT min(doc_id) AS doc_id, device, lo_lon, lo_lat, hi_lon, hi_lat FROM running GROUP BY ALL
"""

# All on-time fixes, including duplicates. Deduplication keeps an arbitrary row from each set of duplicates.
ON_TIME_COPIES = f"WITH {FLAT_POINTS} SELECT device, gps_time, lon, lat, doc_id FROM points WHERE {_IS_ON_TIME}"

STREAM_WINDOW_HEATMAP = f"""
WITH {FLAT_POINTS}
SELECT to_timestamp((floor(micros / 900e6) - quarters_back) * 900) AS window_start,
       CAST(floor(lon * 10) AS BIGINT) AS x, CAST(floor(lat * 10) AS BIGINT) AS y,
       count(*) AS ct, count(DISTINCT device) AS devices
FROM (SELECT *, unnest(range(4)) AS quarters_back FROM track_points WHERE {_IS_ON_TIME})
GROUP BY ALL
"""

STREAM_LATEST_POSITION = f"""
WITH {FLAT_POINTS}
SELECT device, doc_id, gps_time, lon, lat FROM track_points WHERE received_at >= gps_time
QUALIFY row_number() OVER (PARTITION BY device ORDER BY gps_time DESC, doc_id DESC) = 1
"""

STREAM_REPORTING_SESSIONS = f"""
WITH {FLAT_POINTS},
marked AS (
    SELECT *, epoch_us(gps_time) - lag(epoch_us(gps_time)) OVER track > 900e6 AS starts
    FROM points WHERE {_IS_ON_TIME} {TRACK}
)
SELECT device, min(gps_time) AS started_at, max(gps_time) AS ended_at, count(*) AS points, {BOX}
FROM (SELECT *, count(*) FILTER (starts) OVER track AS burst FROM marked {TRACK})
GROUP BY device, burst
"""

STREAM_ZONE_CROSSINGS = f"""
WITH {FLAT_POINTS},
numbered AS MATERIALIZED (SELECT *, row_number() OVER track AS serial FROM track_points WHERE {_IS_ON_TIME} {TRACK}),
inside AS (
    SELECT device, serial, zone_id
    FROM numbered JOIN map_zones ON lo_lon <= lon AND lon < hi_lon AND lo_lat <= lat AND lat < hi_lat
    WHERE zone_kind = 'site' AND isfinite(lo_lon) AND isfinite(lo_lat) AND isfinite(hi_lon) AND isfinite(hi_lat)
),
was_inside AS (SELECT device, serial + 1 AS serial, zone_id FROM inside),
changes AS (
    SELECT *, 'enter' AS crossing FROM (FROM inside EXCEPT FROM was_inside)
    UNION ALL
    SELECT *, 'leave' FROM (FROM was_inside EXCEPT FROM inside)
)
SELECT doc_id, zone_id, device, gps_time, crossing FROM changes JOIN numbered USING (device, serial)
"""

STREAM_MATCH_COLLECTIONS = f"""
WITH {ALL_POINTS},
arrived AS (SELECT * FROM points WHERE gps_time IS NOT NULL AND received_at IS NOT NULL)
SELECT a.doc_id AS flat_doc_id, a.device, b.doc_id AS nested_doc_id, b.pos
FROM (FROM arrived WHERE source = 'flat') a LEFT JOIN (FROM arrived WHERE source = 'nested') b
    ON a.device = b.device AND a.gps_time = b.gps_time AND a.lon = b.lon AND a.lat = b.lat
    AND abs(epoch_us(a.received_at) - epoch_us(b.received_at)) <= 24 * 3600e6
"""
