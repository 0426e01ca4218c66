"""Plain SQL equivalents of the plans in :mod:`fleetgrid.plans.ingest`."""

from fleetgrid.plans.common_sql import ALL_POINTS, BOX_LINES, POINT_LINES


def _line_report_sql(lines_table: str, *numeric_columns: str) -> str:
    value_exprs = ", ".join(
        f"if(status = 'ok', {name}, NULL) AS {name}"
        for name in ("device", *numeric_columns)
    )
    return rf"""
SELECT file_path, line_no, status, {value_exprs}
FROM (
    SELECT *, CASE WHEN regexp_full_match(line, '[ \t\r]*') THEN 'blank'
                   WHEN NOT is_well_formed THEN 'broken'
                   WHEN device = '0000' THEN 'placeholder'
                   ELSE 'ok' END AS status
    FROM {lines_table}
)
"""


IMPORT_POINT_FILES = (
    f"WITH {POINT_LINES} {_line_report_sql('point_lines', 'lon', 'lat')}"
)

IMPORT_BOX_FILES = f"WITH {BOX_LINES} {_line_report_sql('box_lines', 'lo_lon', 'lo_lat', 'hi_lon', 'hi_lat')}"

FLATTEN_POINTS = f"WITH {ALL_POINTS} SELECT source, doc_id, pos, device, lon, lat, gps_time FROM points"
