"""Plain SQL equivalents of the plans in :mod:`fleetgrid.plans.maps`."""

from fleetgrid.plans.common_sql import ALL_POINTS, FLAT_POINTS, km

_CELLS = "cells AS (SELECT x, y, count(*) AS ct, count(DISTINCT device) AS devices FROM map_points GROUP BY x, y)"

FLEET_HEATMAP_PYRAMID = f"""
WITH {ALL_POINTS}
SELECT CAST(zoom AS INTEGER) AS zoom,
       CAST(floor(x / 2 ** zoom) AS BIGINT) AS x, CAST(floor(y / 2 ** zoom) AS BIGINT) AS y,
       count(*) AS ct, count(DISTINCT device) AS devices
FROM (SELECT *, unnest(range(7)) AS zoom FROM map_points)
GROUP BY ALL
"""

TRAFFIC_BY_WEEK_HOUR = f"""
WITH {FLAT_POINTS}
SELECT CAST(floor(lon * 10) AS BIGINT) AS x, CAST(floor(lat * 10) AS BIGINT) AS y,
       CAST(isodow(gps_time) AS INTEGER) AS week_day, CAST(hour(gps_time) AS INTEGER) AS day_hour,
       count(*) AS ct, count(DISTINCT device) AS devices, count(*) FILTER (speed_kmh BETWEEN 5 AND 300) AS moving,
       median(speed_kmh) FILTER (speed_kmh BETWEEN 5 AND 300) AS median_kmh
FROM track_points
GROUP BY ALL
"""

HOTSPOT_SCORES = f"""
WITH {FLAT_POINTS}, {_CELLS},
near AS (
    SELECT own.x, own.y, own.devices, count(*) AS near_cells, CAST(sum(other.devices) AS BIGINT) AS near_sum
    FROM cells own JOIN cells other
        ON other.x BETWEEN own.x - 1 AND own.x + 1 AND other.y BETWEEN own.y - 1 AND own.y + 1
    GROUP BY ALL
)
SELECT x, y, devices, near_cells, near_sum,
       CASE WHEN s > 0 AND near_cells < n
            THEN (near_sum - m * near_cells) / (s * sqrt((n * near_cells - near_cells * near_cells) / (n - 1)))
       END AS z_score
FROM (SELECT *, count(*) OVER () AS n, avg(devices) OVER () AS m, stddev_pop(devices) OVER () AS s FROM near)
"""

ZONE_POINT_COUNTS = f"""
WITH {FLAT_POINTS},
held AS (
    SELECT zone_id, device FROM map_zones JOIN map_points
        ON lo_lon <= lon AND lon < hi_lon AND lo_lat <= lat AND lat < hi_lat
    WHERE NOT isnan(hi_lon) AND NOT isnan(hi_lat)
)
SELECT zone_id, count(device) AS ct, count(DISTINCT device) AS devices
FROM map_zones LEFT JOIN held USING (zone_id)
GROUP BY zone_id
"""

BUSY_REGIONS = f"""
WITH RECURSIVE {FLAT_POINTS}, {_CELLS},
busy AS (SELECT * FROM cells WHERE devices >= 3),
touching AS MATERIALIZED (
    SELECT a.x AS from_x, a.y AS from_y, b.x AS next_x, b.y AS next_y, b.ct AS next_ct
    FROM busy a JOIN busy b ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1
),
reach AS (
    SELECT x, y, x AS to_x, y AS to_y, ct FROM busy
    UNION
    SELECT x, y, next_x, next_y, next_ct FROM reach JOIN touching ON to_x = from_x AND to_y = from_y
)
SELECT x, y, min(to_x) AS region_x, first(to_y ORDER BY to_x, to_y) AS region_y,
       count(*) AS region_cells, CAST(sum(ct) AS BIGINT) AS region_points
FROM reach
GROUP BY x, y
"""

NEAREST_DEVICES = f"""
WITH {FLAT_POINTS},
positions AS (
    SELECT * FROM track_points QUALIFY row_number() OVER (PARTITION BY device ORDER BY gps_time DESC, doc_id DESC) = 1
),
sites AS (
    SELECT zone_id, (lo_lon + hi_lon) / 2 AS site_lon, (lo_lat + hi_lat) / 2 AS site_lat FROM map_zones
    WHERE zone_kind = 'site' AND -180 <= lo_lon AND lo_lon < hi_lon AND hi_lon <= 180
                             AND -90 <= lo_lat AND lo_lat < hi_lat AND hi_lat <= 90
),
distances AS (
    SELECT zone_id, device, CAST(floor({km("site_lon", "site_lat", "lon", "lat")} * 1000 + 0.5) AS BIGINT) AS metres
    FROM sites JOIN positions ON lat BETWEEN site_lat - 1 AND site_lat + 1
)
SELECT zone_id, CAST(row_number() OVER (PARTITION BY zone_id ORDER BY metres, device) AS INTEGER) AS place,
       device, metres
FROM distances
WHERE metres <= 50000
QUALIFY place <= 3
"""
