"""Reference SQL for the queries in :mod:`fleetgrid.plans.movement`."""

from fleetgrid.plans.common_sql import FLAT_POINTS, NESTED_POINTS, TRACK, km

_LEG_KM = km("lag(lon) OVER track", "lag(lat) OVER track", "lon", "lat")

_TRIPS = f"""{FLAT_POINTS},
moving AS (
    SELECT *, coalesce(micros - lag(micros) OVER track > 600e6, true) AS starts, {_LEG_KM} AS leg_km
    FROM track_points WHERE speed_kmh BETWEEN 5 AND 300 {TRACK}
),
trips AS (
    SELECT first(doc_id ORDER BY micros, doc_id) AS first_doc_id, device,
           min(gps_time) AS started_at, max(gps_time) AS ended_at, count(*) AS points,
           sum(leg_km) FILTER (NOT starts) AS km, max(speed_kmh) AS top_kmh,
           first(x ORDER BY micros, doc_id) AS from_x, first(y ORDER BY micros, doc_id) AS from_y,
           last(x ORDER BY micros, doc_id) AS to_x, last(y ORDER BY micros, doc_id) AS to_y
    FROM (SELECT *, count(*) FILTER (starts) OVER track AS trip FROM moving {TRACK})
    GROUP BY device, trip
    HAVING count(*) >= 2
)"""

CELL_DWELL_TIMES = f"""
WITH {FLAT_POINTS},
linked AS (
    SELECT *, lead(micros) OVER track - micros AS gap, lag([x, y]) OVER track IS DISTINCT FROM [x, y] AS arrives
    FROM track_points {TRACK}
)
SELECT device, x, y, count(*) AS ct, sum(if(gap <= 12 * 3600e6, gap, 0)) / 1e6 AS dwell_seconds,
       count(*) FILTER (arrives) AS visits
FROM linked
GROUP BY device, x, y
"""

CELL_STAYS = f"""
WITH {NESTED_POINTS},
marked AS (
    SELECT *, lag([x, y]) OVER track IS DISTINCT FROM [x, y] OR micros - lag(micros) OVER track > 12 * 3600e6 AS starts
    FROM track_points {TRACK}
)
SELECT device, min(gps_time) AS started_at, max(gps_time) AS ended_at, x, y, count(*) AS points
FROM (SELECT *, count(*) FILTER (starts) OVER track AS run FROM marked {TRACK})
GROUP BY device, run, x, y
HAVING max(micros) - min(micros) >= 1800e6
"""

DEVICE_TRIPS = f"WITH {_TRIPS} SELECT first_doc_id, device, started_at, ended_at, points, km, top_kmh FROM trips"

ORIGIN_DESTINATION_FLOWS = f"""
WITH {_TRIPS}
SELECT from_x, from_y, to_x, to_y, count(*) AS trips, count(DISTINCT device) AS devices,
       avg(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS mean_seconds
FROM trips
GROUP BY ALL
"""

DAILY_DISTANCE = f"""
WITH {FLAT_POINTS},
legs AS (
    SELECT *, {_LEG_KM} AS leg_km, 1 + 250 * (micros - lag(micros) OVER track) / 3600e6 AS limit_km
    FROM track_points {TRACK}
)
SELECT device, CAST(gps_time AS DATE) AS fix_date, count(*) AS points, count(*) FILTER (leg_km > limit_km) AS jumps,
       coalesce(sum(leg_km) FILTER (leg_km <= limit_km), 0) AS km
FROM legs
GROUP BY ALL
"""

REPORTING_GAPS = f"""
WITH {FLAT_POINTS}
SELECT device, lag(gps_time) OVER track AS silent_from, gps_time AS silent_until, {_LEG_KM} AS km
FROM track_points {TRACK}
QUALIFY silent_until > silent_from + INTERVAL 12 HOURS
"""

POSITION_SPIKES = f"""
WITH {FLAT_POINTS},
once AS (SELECT * FROM track_points QUALIFY doc_id = min(doc_id) OVER (PARTITION BY device, gps_time, lon, lat))
SELECT doc_id, device, {_LEG_KM} AS km_before,
       {km("lon", "lat", "lead(lon) OVER track", "lead(lat) OVER track")} AS km_after
FROM once {TRACK}
QUALIFY km_before > 10 AND km_after > 10
    AND {km("lag(lon) OVER track", "lag(lat) OVER track", "lead(lon) OVER track", "lead(lat) OVER track")} < 5
"""

REPAIR_LOST_POSITIONS = f"""
WITH {FLAT_POINTS},
timed AS (
    SELECT *, epoch_us(gps_time) AS micros,
           if(doc_id IN (SELECT doc_id FROM track_points),
              struct_pack(micros := epoch_us(gps_time), lon, lat), NULL) AS good
    FROM fixes WHERE source = 'flat' AND device <> '0000' AND gps_time IS NOT NULL
),
framed AS (
    SELECT *, lag(good IGNORE NULLS) OVER track AS a, lead(good IGNORE NULLS) OVER track AS b FROM timed {TRACK}
),
lost AS (
    SELECT *, coalesce(b.micros - a.micros <= 1800e6, false) AS repaired,
           if(a.micros = b.micros, 0, (micros - a.micros) / (b.micros - a.micros)) AS progress
    FROM framed WHERE good IS NULL
)
SELECT doc_id, device, repaired,
       if(repaired, a.lon + (b.lon - a.lon) * progress, NULL) AS lon,
       if(repaired, a.lat + (b.lat - a.lat) * progress, NULL) AS lat
FROM lost
"""
