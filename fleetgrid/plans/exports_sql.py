"""Plain SQL equivalents of the plans in :mod:`fleetgrid.plans.exports`."""

from fleetgrid.plans.common_sql import BOX, BOX_LINES, FLAT_POINTS, IS_WRITABLE

EXPORT_POINTS_TEXT = f"""
WITH {FLAT_POINTS} SELECT device, lon, lat FROM finite WHERE (lon <> 0 OR lat <> 0) AND {IS_WRITABLE}
"""

EXPORT_DEVICE_BOXES = (
    f"WITH {FLAT_POINTS} SELECT device, {BOX} FROM finite GROUP BY device"
)

_LONS, _LATS = (
    f"[lo_{axis} + k * ((lo_{axis} + 1) - lo_{axis}) FOR k IN range(CAST(ceil(hi_{axis} - lo_{axis}) AS BIGINT))]"
    for axis in ("lon", "lat")
)

EXPORT_DEVICE_AXES = (
    f"SELECT device, {_LONS} AS lons, {_LATS} AS lats FROM ({EXPORT_DEVICE_BOXES})"
)

EXPORT_AXIS_LINES = f"""
WITH {BOX_LINES}
SELECT file_path, line_no, device, concat('(''', device, ''', (', {_LONS}::TEXT, ', ', {_LATS}::TEXT, '))') AS axis_line
FROM box_lines WHERE is_well_formed AND device <> '0000'
"""
