"""Plain SQL equivalents of the queries in :mod:`fleetgrid.plans.text_counts`."""

from fleetgrid.functions.grid import Steps
from fleetgrid.plans.common_sql import (
    BOX,
    FLAT_POINTS,
    IS_WRITABLE,
    TEXT_POINTS_AND_BOXES,
    blocks,
)

BLOCK_COUNT_TEXT = (
    f"WITH {TEXT_POINTS_AND_BOXES}, {blocks(Steps(0.05, 0.025))} SELECT * FROM blocks"
)

BLOCK_COUNT_STAGED = f"""
WITH {FLAT_POINTS},
boxes AS (SELECT device, {BOX} FROM finite WHERE {IS_WRITABLE} GROUP BY device),
exported AS (SELECT * FROM finite WHERE lon <> 0 OR lat <> 0),
{blocks(Steps(0.5, 0.25), counted="exported")}
SELECT * FROM blocks
"""

BOX_COVERAGE_AUDIT = f"""
WITH {TEXT_POINTS_AND_BOXES}
SELECT *, inside < points AS stale
FROM (
    SELECT *,
           (SELECT count(*) FROM points WHERE device = boxes.device) AS points,
           (SELECT count(*) FROM points WHERE device = boxes.device
                AND lon BETWEEN lo_lon AND hi_lon AND lat BETWEEN lo_lat AND hi_lat) AS inside
    FROM boxes
)
"""
