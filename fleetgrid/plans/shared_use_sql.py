"""Reference SQL for the queries in :mod:`fleetgrid.plans.shared_use`."""

from fleetgrid.plans.common_sql import ALL_POINTS, FLAT_POINTS, TRACK, km

_ZOOMS = range(11)

_RELEASE_STEPS = ",".join(
    f"""
at_zoom{zoom} AS MATERIALIZED (
    SELECT *, {zoom} AS zoom, count(DISTINCT device) OVER (PARTITION BY u >> {zoom}, v >> {zoom}) AS devices
    FROM held{zoom}
),
held{zoom + 1} AS (SELECT device, u, v FROM at_zoom{zoom} WHERE devices < 5)"""
    for zoom in _ZOOMS
)

PUBLISH_ANONYMOUS_COUNTS = f"""
WITH {ALL_POINTS},
held0 AS (
    SELECT device, CAST(floor(lon * 1000) AS BIGINT) AS u, CAST(floor(lat * 1000) AS BIGINT) AS v
    FROM (SELECT DISTINCT device, gps_time, lon, lat FROM map_points)
),{_RELEASE_STEPS}
SELECT zoom, u >> zoom AS x, v >> zoom AS y, count(*) AS ct, devices
FROM ({" UNION ALL ".join(f"FROM at_zoom{zoom}" for zoom in _ZOOMS)})
WHERE devices >= 5 GROUP BY ALL
"""

SITE_OCCUPANCY = f"""
WITH {FLAT_POINTS},
stays AS (SELECT *, lead(gps_time) OVER track AS left_at FROM track_points {TRACK}),
presence AS MATERIALIZED (
    SELECT zone_id, device, site_date, greatest(gps_time, site_date::TIMESTAMPTZ) AS since,
           least(left_at, (site_date + 1)::TIMESTAMPTZ) AS until
    FROM (SELECT *, unnest([gps_time::DATE, gps_time::DATE + 1]) AS site_date FROM stays)
    JOIN map_zones ON lo_lon <= lon AND lon < hi_lon AND lo_lat <= lat AND lat < hi_lat
    WHERE zone_kind = 'site' AND isfinite(lo_lon) AND isfinite(lo_lat) AND isfinite(hi_lon) AND isfinite(hi_lat)
      AND epoch_us(left_at) - micros <= 43200e6 AND since < until
),
levels AS (
    SELECT zone_id, site_date, instant, count(*) AS present
    FROM (SELECT DISTINCT zone_id, site_date, since AS instant FROM presence) JOIN presence USING (zone_id, site_date)
    WHERE since <= instant AND instant < until GROUP BY ALL
)
FROM (
    SELECT zone_id, site_date, count(DISTINCT device) AS devices,
           sum(epoch_us(until) - epoch_us(since)) / 1e6 AS vehicle_seconds
    FROM presence GROUP BY ALL
) JOIN (
    SELECT zone_id, site_date, max(present) AS peak, first(instant ORDER BY present DESC, instant) AS peak_at
    FROM levels GROUP BY ALL
) USING (zone_id, site_date)
"""

_TRIP_POINTS = f"""{FLAT_POINTS},
moving AS (
    SELECT *, coalesce(micros - lag(micros) OVER track > 600e6, true) AS starts,
           (x, y) <> lag((x, y)) OVER track AS moved
    FROM track_points WHERE speed_kmh BETWEEN 5 AND 300 {TRACK}
),
trip_points AS (SELECT *, sum(starts::INT) OVER track AS trip FROM moving {TRACK})"""

FREQUENT_ROUTES = f"""
WITH RECURSIVE {_TRIP_POINTS},
paths AS MATERIALIZED (
    SELECT device, trip, row_number() OVER track AS place, x || ',' || y AS cell
    FROM trip_points WHERE starts OR moved {TRACK}
),
pieces AS (
    SELECT device, trip, place, cell AS route, 1::BIGINT AS cells FROM paths
    UNION ALL
    SELECT p.device, p.trip, paths.place, route || ';' || cell AS longer, cells + 1
    FROM pieces p JOIN paths ON p.device = paths.device AND p.trip = paths.trip AND p.place + 1 = paths.place
    QUALIFY count(DISTINCT p.device) OVER (PARTITION BY longer) >= 5
),
routes AS MATERIALIZED (
    SELECT route, cells, count(DISTINCT device) AS devices, count(DISTINCT (device, trip)) AS trips
    FROM pieces WHERE cells >= 3 GROUP BY ALL
)
FROM routes a WHERE NOT EXISTS (
    FROM routes b
    WHERE b.devices = a.devices AND b.cells > a.cells AND contains(';' || b.route || ';', ';' || a.route || ';')
)
"""

SHAREABLE_TRIPS = f"""
WITH {_TRIP_POINTS},
trips AS MATERIALIZED (
    SELECT device, min(micros) AS micros, arg_min(doc_id, (micros, doc_id)) AS first_doc_id,
           arg_min(lon, (micros, doc_id)) AS from_lon, arg_min(lat, (micros, doc_id)) AS from_lat,
           arg_max(lon, (micros, doc_id)) AS to_lon, arg_max(lat, (micros, doc_id)) AS to_lat
    FROM trip_points GROUP BY device, trip HAVING {km("from_lon", "from_lat", "to_lon", "to_lat")} >= 2
)
SELECT a.first_doc_id, a.device, count(DISTINCT b.device) AS partners,
       arg_min(b.first_doc_id, (abs(a.micros - b.micros), b.first_doc_id)) AS best_doc_id
FROM trips a JOIN trips b ON b.micros BETWEEN a.micros - 1800000000 AND a.micros + 1800000000 AND a.device <> b.device
WHERE {km("a.from_lon", "a.from_lat", "b.from_lon", "b.from_lat")} <= 1
  AND {km("a.to_lon", "a.to_lat", "b.to_lon", "b.to_lat")} <= 1
  AND NOT EXISTS (
      FROM device_owners p JOIN device_owners q USING (user_id)
      WHERE p.devicecode = a.device AND q.devicecode = b.device
  )
GROUP BY ALL
"""
