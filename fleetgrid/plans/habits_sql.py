"""Plain SQL equivalents of the plans in :mod:`fleetgrid.plans.habits`."""

from fleetgrid.plans.common_sql import FLAT_POINTS

NIGHT_AND_DAY_CELLS = f"""
WITH {FLAT_POINTS},
standing AS (
    SELECT device,
           CASE WHEN hour(gps_time) <= 4 THEN 'night'
                WHEN hour(gps_time) BETWEEN 9 AND 16 AND isodow(gps_time) <= 5 THEN 'work' END AS period,
           x, y, count(DISTINCT CAST(gps_time AS DATE)) AS n_days, count(*) AS ct
    FROM track_points WHERE speed_kmh = 0
    GROUP BY ALL
)
SELECT * FROM standing WHERE period IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device, period ORDER BY n_days DESC, ct DESC, x, y) = 1
"""

FOOTPRINT_CHANGE = f"""
WITH {FLAT_POINTS},
cells AS (
    SELECT device, count(*) FILTER (gps_time < TIMESTAMPTZ '2025-03-10 00:00:00+00') AS earlier,
           count(*) - earlier AS later
    FROM track_points GROUP BY device, x, y
),
shares AS (
    SELECT *, earlier / nullif(sum(earlier) OVER own, 0) - later / nullif(sum(later) OVER own, 0) AS difference
    FROM cells WINDOW own AS (PARTITION BY device)
)
SELECT device, count(*) FILTER (earlier > 0) AS cells_before, count(*) FILTER (later > 0) AS cells_after,
       count(*) FILTER (earlier > 0 AND later > 0) AS cells_both, sum(abs(difference)) / 2 AS shift
FROM shares
GROUP BY device
"""
