"""Common table expressions (CTEs) shared by the ``*_sql`` modules.

The queries use the DuckDB dialect and run in UTC against views named after the tables. They define each
job's expected output as simply as possible, ignoring scalability, and the tests compare the jobs against them.
"""

from fleetgrid.functions.grid import Steps

FIXES = """
fixes AS (
    SELECT *, coordinates[1] AS lon, coordinates[2] AS lat
    FROM (
        SELECT 'flat' AS source, doc_id, 0 AS pos, devicecode AS device, true AS has_data,
               gps.coordinates AS coordinates, gps_time, speed_kmh, received_at
        FROM device_data
        UNION ALL
        SELECT 'nested', doc_id, CAST(place - 1 AS INTEGER), devicecode, true,
               entry.gps.coordinates, entry.gps_time, entry.speed_kmh, received_at
        FROM (SELECT *, unnest(data) AS entry, generate_subscripts(data, 1) AS place FROM location_data)
        UNION ALL
        SELECT 'nested', doc_id, 0, devicecode, false, NULL, NULL, NULL, received_at
        FROM location_data WHERE coalesce(len(data), 0) = 0
    )
)"""


def _points(condition: str) -> str:
    return f"""{FIXES},
finite AS (SELECT * FROM fixes WHERE {condition} AND device <> '0000' AND isfinite(lon) AND isfinite(lat)),
points AS (SELECT * FROM finite WHERE abs(lon) >= 1 AND abs(lat) >= 1),
map_points AS (
    SELECT *, CAST(floor(lon * 100) AS BIGINT) AS x, CAST(floor(lat * 100) AS BIGINT) AS y
    FROM points WHERE abs(lon) <= 180 AND abs(lat) <= 90
),
track_points AS (SELECT *, epoch_us(gps_time) AS micros FROM map_points WHERE gps_time IS NOT NULL)"""


FLAT_POINTS = _points("source = 'flat'")
NESTED_POINTS = _points("source = 'nested'")
ALL_POINTS = _points("true")

BOX = "min(lon) AS lo_lon, min(lat) AS lo_lat, max(lon) AS hi_lon, max(lat) AS hi_lat"
BOXES = f"boxes AS (SELECT device, {BOX} FROM points GROUP BY device)"
TRACK = "WINDOW track AS (PARTITION BY device ORDER BY gps_time, doc_id, pos)"


def blocks(steps: Steps, counted: str = "points") -> str:
    """Build the edge, ``hits``, ``occupied`` and ``blocks`` CTEs from ``boxes`` and the points table ``counted``."""
    lon_step = f"CAST({steps.lon} AS DOUBLE)"
    lat_step = f"CAST({steps.lat} AS DOUBLE)"
    return f"""
numbered_boxes AS MATERIALIZED (SELECT *, row_number() OVER () AS box_no FROM boxes),
lon_edges AS (
    SELECT box_no, device, i, lo_lon + i * ((lo_lon + {lon_step}) - lo_lon) AS b_lon
    FROM (SELECT *, unnest(range(CAST(ceil((hi_lon - lo_lon) / {lon_step}) AS BIGINT))) AS i FROM numbered_boxes)
),
lat_edges AS (
    SELECT box_no, j, lo_lat + j * ((lo_lat + {lat_step}) - lo_lat) AS b_lat
    FROM (SELECT *, unnest(range(CAST(ceil((hi_lat - lo_lat) / {lat_step}) AS BIGINT))) AS j FROM numbered_boxes)
),
in_columns AS MATERIALIZED (
    SELECT * FROM {counted} JOIN lon_edges USING (device) WHERE b_lon <= lon AND lon < b_lon + {lon_step}
),
hits AS (SELECT * FROM in_columns JOIN lat_edges USING (box_no) WHERE b_lat <= lat AND lat < b_lat + {lat_step}),
occupied AS (SELECT device, i, j, b_lon, b_lat, count(*) AS ct FROM hits GROUP BY ALL),
blocks AS (
    SELECT device, i, j, b_lon, b_lat, coalesce(ct, 0) AS ct
    FROM lon_edges JOIN lat_edges USING (box_no)
    LEFT JOIN (SELECT box_no, i, j, count(*) AS ct FROM hits GROUP BY ALL) USING (box_no, i, j)
)"""


def km(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    """Return a SQL expression for the haversine distance in km between two positions."""
    return f"""(2 * 6371 * asin(sqrt(
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)
    )))"""


def _parse_lines_sql(table: str, pattern: str, numeric_cols: list[str]) -> str:
    regex = pattern.replace(
        "#", r"([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"
    ).replace(" ", r"[ \t\r]*")
    return f"""(
    SELECT file_path, line_no, line, found.device,
           {", ".join(f"TRY_CAST(found.{name} AS DOUBLE) AS {name}" for name in numeric_cols)},
           coalesce({" AND ".join(f"isfinite({name})" for name in numeric_cols)}, false) AS is_well_formed
    FROM (
        SELECT *, regexp_extract(line, '^{regex}$', {["device", *numeric_cols]}) AS found
        FROM (
            SELECT file_path, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_no, len(pieces) AS pieces
            FROM (SELECT file_path, string_split(file_text, chr(10)) AS pieces FROM {table})
        )
        WHERE line <> '' OR line_no < pieces
    )
)"""


POINT_LINES = "point_lines AS " + _parse_lines_sql(
    "point_files", r" \( ''([^''\\]*)'' , \( # , # \) \) ", ["lon", "lat"]
)
BOX_LINES = "box_lines AS " + _parse_lines_sql(
    "box_files",
    r" \( ''([^''\\]*)'' , \( \( # , # \) , \( # , # \) \) \) ",
    ["lo_lon", "lo_lat", "hi_lon", "hi_lat"],
)
TEXT_POINTS_AND_BOXES = f"""{POINT_LINES}, {BOX_LINES},
points AS (SELECT device, lon, lat FROM point_lines WHERE is_well_formed AND device <> '0000'),
boxes AS (SELECT device, lo_lon, lo_lat, hi_lon, hi_lat FROM box_lines WHERE is_well_formed AND device <> '0000')"""

IS_WRITABLE = r"NOT regexp_matches(device, '[''\\\r\n]')"

REJECT_REASON = """CASE
    WHEN device IS NULL OR device = '0000' THEN 'no_device'
    WHEN NOT has_data THEN 'no_data'
    WHEN coordinates IS NULL THEN 'no_gps'
    WHEN len(coordinates) < 2 THEN 'short'
    WHEN NOT coalesce(isfinite(lon) AND isfinite(lat), false) THEN 'not_finite'
    WHEN lon = 0 AND lat = 0 THEN 'zero_pair'
    WHEN abs(lon) < 1 OR abs(lat) < 1 THEN 'zero_axis'
END"""
