"""Explicit schemas for the input tables. Schemas are never inferred, so empty inputs are valid."""

GPS = "struct<coordinates: array<double>>"

# One GPS fix per document. Coordinates are longitude, latitude and optional extra values; ``doc_id`` is unique and
# increases in arrival order. ``gps_time`` is the event time (tracker) and ``received_at`` the ingestion time (server).
FLAT_DOCUMENTS = (
    f"doc_id bigint, devicecode string, gps {GPS}, gps_time timestamp, speed_kmh double, "
    "status_text string, received_at timestamp"
)

# One document per upload, containing an array of fixes.
NESTED_DOCUMENTS = (
    "doc_id bigint, devicecode string, "
    f"data array<struct<gps: {GPS}, gps_time: timestamp, speed_kmh: double>>, received_at timestamp"
)

# Archived files of point or box lines, and the lines of a JSON export of both collections.
TEXT_FILES = "file_path string, file_text string"
NUMBERED_LINES = "file_path string, line_no bigint, line_text string"

# History of user-to-tracker bindings. ``unbound_at`` is exclusive, and null while the binding is active.
DEVICE_OWNERS = (
    "binding_id bigint, devicecode string, user_id bigint, bound_at timestamp, unbound_at timestamp, "
    "vehicle_use string"
)

# ``link_state`` is 0 for requested, 1 for accepted and 2 for removed.
FRIEND_LINKS = "link_id bigint, user_id bigint, friend_id bigint, link_state int, remark string, created_at timestamp"

# Single-block lookup requests. Each block is identified by its lower corner and size.
BLOCK_REQUESTS = "request_id bigint, devicecode string, b_lon double, b_lat double, lon_step double, lat_step double"

# Named rectangular zones that may nest and overlap, from country level down to ``zone_kind`` 'site'.
MAP_ZONES = "zone_id bigint, zone_name string, zone_kind string, lo_lon double, lo_lat double, hi_lon double, hi_lat double"

# Manual review verdict per monitored vehicle and day: 'normal', 'misused', 'stolen', or null while pending.
DAY_REVIEWS = "review_id bigint, devicecode string, fix_date date, verdict string"

# Mapping from lowercase column names to document store field names, and the store's native ID field.
DOCUMENT_STORE_FIELD_NAMES = {
    "devicecode": "DeviceCode",
    "gps": "Gps",
    "coordinates": "Coordinates",
    "data": "Data",
    "gps_time": "GpsTime",
    "speed_kmh": "Speed",
}
DOCUMENT_STORE_ID = "_id"
