"""Reference SQL for the queries in :mod:`fleetgrid.plans.relations`."""

from fleetgrid.plans.common_sql import FLAT_POINTS

_FRIENDS = """friends AS (
    SELECT DISTINCT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b
    FROM friend_links WHERE link_state = 1 AND user_id <> friend_id
)"""

USER_LOCATION_COUNTS = f"""
WITH {FLAT_POINTS},
owned AS (
    SELECT * FROM track_points JOIN device_owners ON devicecode = device
    WHERE user_id IS NOT NULL AND bound_at <= gps_time AND (unbound_at IS NULL OR unbound_at > gps_time)
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY bound_at DESC, binding_id DESC) = 1
)
SELECT user_id, x, y, count(*) AS ct, count(DISTINCT device) AS devices, max(gps_time) AS last_seen
FROM owned
GROUP BY ALL
"""

SIMILAR_DEVICES = f"""
WITH {FLAT_POINTS},
footprints AS (
    SELECT *, count(*) OVER (PARTITION BY device) AS size FROM (SELECT DISTINCT device, x, y FROM map_points)
    QUALIFY size >= 5
),
pairs AS (
    SELECT a.device AS device_a, b.device AS device_b, count(*) AS shared, a.size + b.size - count(*) AS combined
    FROM footprints a JOIN footprints b ON a.x = b.x AND a.y = b.y AND a.device < b.device
    GROUP BY a.device, b.device, a.size, b.size
)
SELECT *, shared / combined AS similarity FROM pairs WHERE 5 * shared >= 3 * combined
"""

COLOCATED_DEVICES = f"""
WITH {FLAT_POINTS},
sightings AS (
    SELECT DISTINCT device, floor(lon * 1000) AS x, floor(lat * 1000) AS y,
           to_timestamp(floor(micros / 600e6) * 600) AS slot
    FROM track_points
)
SELECT a.device AS device_a, b.device AS device_b, count(DISTINCT slot) AS slots,
       min(slot) AS first_slot, max(slot) AS last_slot
FROM sightings a JOIN sightings b USING (x, y, slot)
WHERE a.device < b.device
GROUP BY ALL
HAVING slots >= 5
"""

FRIENDS_SHARED_CELLS = f"""
WITH {FLAT_POINTS}, {_FRIENDS},
users AS (
    SELECT user_id, list(DISTINCT x || ',' || y) AS cells
    FROM map_points JOIN device_owners ON devicecode = device WHERE unbound_at IS NULL
    GROUP BY user_id
)
SELECT user_a, user_b, len(a.cells) AS cells_a, len(b.cells) AS cells_b, len(list_intersect(a.cells, b.cells)) AS shared
FROM friends JOIN users a ON a.user_id = user_a JOIN users b ON b.user_id = user_b
"""

FRIEND_CIRCLES = f"""
WITH RECURSIVE {_FRIENDS},
links AS MATERIALIZED (SELECT user_a AS a, user_b AS b FROM friends UNION ALL SELECT user_b, user_a FROM friends),
reach AS (
    SELECT a AS origin, a AS user_id FROM links
    UNION
    SELECT origin, b FROM reach JOIN links ON a = user_id WHERE origin < b
),
circles AS (SELECT user_id, min(origin) AS circle_id FROM reach GROUP BY user_id),
totals AS (
    SELECT circle_id, count(DISTINCT user_id) AS members,
           count(DISTINCT devicecode) FILTER (unbound_at IS NULL AND devicecode <> '0000') AS devices
    FROM circles LEFT JOIN device_owners USING (user_id)
    GROUP BY circle_id
)
SELECT user_id, circle_id, members, devices FROM circles JOIN totals USING (circle_id)
"""
