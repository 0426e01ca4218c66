"""A small fleet dataset of edge-case rows. All device codes, names and malformed text are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from math import inf, nan

from tests.support import at

HOT_KEY_DEVICE = "flooder0"
DAY = 86_400

# Home positions near the equator, in the south-west, at the date line and at a pole. The device codes include
# special characters, and two of them sort differently in UTF-8 and UTF-16.
HOME_POSITIONS = {
    HOT_KEY_DEVICE: (12.42, 18.27),
    "990100004102563": (12.40, 18.25),
    "990100004102563 ": (12.40, 18.25),
    "": (12.44, 18.26),
    "it's": (1.01, -1.01),
    "back\\slash5": (-7.64, -23.97),
    "line\nbreak": (-7.64, -23.97),
    "date-line": (179.9999, 40.0),
    "pole": (30.0, 89.9998),
    "０twin": (12.43, 18.28),
    "0000": (12.4, 18.2),
    None: (12.4, 18.2),
}
CLONED_DEVICE = "\U0001f697twin"

# Gaps and delays, in seconds, at and around every threshold used by a job.
GAP_SECONDS = (
    0,
    0,
    0.5,
    1,
    60,
    60,
    120,
    300,
    600,
    600.000001,
    900,
    900.000001,
    1800,
    12 * 3600,
    12 * 3600 + 1,
)
DELAY_SECONDS = (
    0,
    0,
    2,
    30,
    30,
    1200,
    3599,
    3600,
    3600.000001,
    -0.000001,
    2 * DAY,
    None,
)
SPEEDS = (
    0.0,
    0.0,
    -0.0,
    0.0,
    4.9,
    5.0,
    30.0,
    42.5,
    55.0,
    80.0,
    300.0,
    999.9,
    -1.0,
    nan,
    None,
)
INVALID_GPS = (
    None,
    *[
        {"coordinates": coordinates}
        for coordinates in (
            None,
            [],
            [12.4],
            [None, 18.2],
            [12.4, nan],
            [-inf, 18.2],
            [0.0, 0.0],
            [-0.0, 0.0],
            [0.0, 18.2],
            [12.4, 0.00001],
        )
    ],
)
MALFORMED_LINES = (
    "",
    " \t\r",
    "None",
    "garbage(",
    "('0000', (0, 0))",
    "('a', (nan, 1))",
    "('a', (1e999, 1))",
    "('a', (1+1, 2))",
    "('a', (1, 2, 3))",
    "('a', (1.5d, 2))",
    "('a\\b', (1, 2))",
    "('a', (1, 2))('a', (1, 2))",
    "('a', (1, 2))\r('a', (1, 2))",
    "__import__('sys').exit(1)",
    "('a', (" + "1" * 5000,
)
EDGE_CASE_JSON = (
    "",
    " \t",
    "null",
    "[]",
    "{}",
    " {} ",
    "{} {}",
    "{},1",
    '{"DeviceCode":"a"}] trailing',
    "{'DeviceCode':'a'}",
    '{"DeviceCode":"a",}',
    '{"DeviceCode":"a","Gps":{"Coordinates":[NaN,2]}}',
    '{"DeviceCode":"a","Gps":{"Coordinates":[1e999,2]}}',
    '{"DeviceCode":"a","Gps":{"Coordinates":[1,-1,"high"]}}',
    '{"DeviceCode":"a","Gps":{"Coordinates":["1","2"]}}',
    '{"DeviceCode":"a","Gps":{"Coordinates":[true,2]}}',
    '{"DeviceCode":"a","Gps":{"Coordinates":[[1,2]]}}',
    '{"DeviceCode":"a","Gps":{"Coordinates":[0.99999999999999999999,2,null]}}',
    '{"DeviceCode":"a","Gps":"{}"}',
    '{"DeviceCode":"a","Gps":[]}',
    '{"DeviceCode":"a","Gps":"none","Gps":{"Coordinates":0,"Coordinates":[3,4]}}',
    '{"devicecode":"a","gps":"ignored","":{"a.b":[[],[{}]]}}',
    '{"DeviceCode":12,"Gps":{"Coordinates":[3,4]}}',
    '{"DeviceCode":12.0}',
    '{"DeviceCode":1e2}',
    '{"DeviceCode":true}',
    '{"DeviceCode":["a"]}',
    '{"DeviceCode":' + "7" * 50 + "}",
    '{"DeviceCode":"0000","Data":[{"Gps":{"Coordinates":[3,4]}}]}',
    '{"DeviceCode":"a","Data":[]}',
    '{"DeviceCode":"a","Data":null,"Speed":"n/a","GpsTime":[]}',
    '{"DeviceCode":"a","Data":"lost"}',
    '{"DeviceCode":"a","Data":{}}',
    '{"DeviceCode":"a","Data":[5]}',
    '{"DeviceCode":"a","Gps":7,"Data":[]}',
    '{"DeviceCode":"a","Data":[null,{},{"Gps":null},{"Gps":{"Coordinates":[3,4]}},{"Gps":{"Coordinates":[0,4]}}]}',
)


def generate_edge_case_fleet(seed: int = 1) -> dict[str, list]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    fixes = [
        fix
        for device, home in HOME_POSITIONS.items()
        for fix in _generate_track(
            rng, device, home, 600 if device == HOT_KEY_DEVICE else 110
        )
    ]
    fixes += [
        fix | {"devicecode": CLONED_DEVICE}
        for fix in fixes
        if fix["devicecode"] == "０twin" and rng.random() < 0.9
    ]
    fixes += _generate_depot_fixes(rng) + rng.sample(fixes, 60)
    rng.shuffle(fixes)
    return {
        "device_data": [
            fix | {"doc_id": 3 * index - 50} for index, fix in enumerate(fixes)
        ],
        "location_data": _generate_uploads(rng, fixes),
        "point_files": _generate_text_files(rng, _generate_point_lines(rng)),
        "box_files": _generate_text_files(rng, _generate_box_lines(rng)),
        "dump_lines": _generate_dump_lines(fixes),
        "device_owners": _generate_owners(rng),
        "friend_links": _generate_links(rng),
        "block_requests": _generate_requests(rng),
        "map_zones": _generate_zones(rng),
    }


def _add_seconds(timestamp, seconds):
    return (
        None
        if timestamp is None or seconds is None
        else timestamp + timedelta(seconds=seconds)
    )


def _random_position_near_capital(rng):
    return round(12.36 + 0.12 * rng.random(), 2), round(18.22 + 0.1 * rng.random(), 2)


def _generate_track(rng, device, home, num_fixes):
    fixes, seconds, (lon, lat) = [], 0 if device == HOT_KEY_DEVICE else 5 * DAY, home
    for _ in range(num_fixes):
        seconds += rng.choice(GAP_SECONDS)
        step_stddev = rng.choice((0, 0.0002, 0.0003, 0.0004, 0.008))
        lon, lat = (
            home
            if rng.random() < 0.05
            else (lon + rng.gauss(0, step_stddev), lat + rng.gauss(0, step_stddev))
        )
        digits = rng.choice((2, 6, 6, 6))
        outlier_offset = 0.3 if rng.random() < 0.02 else 0
        position = [
            round(lon - 360 if 180 < lon < 180.001 else lon, digits),
            round(lat + outlier_offset, digits),
            55.0,
        ]
        bad_timestamp = rng.choice(
            (
                None,
                datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
                at(seconds + 8 * 3600),
            )
        )
        fixes.append(
            {
                "devicecode": device,
                "gps": (
                    rng.choice(INVALID_GPS)
                    if rng.random() < 0.1
                    else {"coordinates": position[: rng.choice((2, 3))]}
                ),
                "gps_time": bad_timestamp if rng.random() < 0.05 else at(seconds),
                "speed_kmh": rng.choice(SPEEDS),
                "received_at": _add_seconds(at(seconds), rng.choice(DELAY_SECONDS)),
            }
        )
    if device == "date-line":
        # This device's bounding box spans the globe, so restrict it to a single row of blocks.
        for fix in fixes:
            if fix["gps"] not in INVALID_GPS:
                fix["gps"]["coordinates"][1] = round(home[1] + rng.random() * 0.0004, 6)
    return fixes


def _generate_depot_fixes(rng):
    """Generate fixes for 40 devices parked at one location, with high density in the first four of eight time slots."""
    return [
        {
            "devicecode": f"depot{index}",
            "gps": {"coordinates": [12.4005, 18.2505]},
            "gps_time": at(600 * slot),
            "speed_kmh": 0.0,
            "received_at": at(600 * slot),
        }
        for index in range(40)
        for slot in range(8)
        if rng.random() < (0.95 if slot < 4 else 0.25)
    ]


def _generate_uploads(rng, fixes):
    uploads = [
        ("no-data", None, at(0)),
        ("no-data", [], None),
        (None, [], at(0)),
        ("no-data", [None], at(0)),
    ]
    for device in HOME_POSITIONS:
        device_fixes = sorted(
            (fix for fix in fixes if fix["devicecode"] == device),
            key=lambda fix: fix["received_at"] or at(0),
        )
        for start in range(0, len(device_fixes), 9):
            data = [*device_fixes[start : start + 7], None]
            rng.shuffle(data)
            received_at = _add_seconds(
                device_fixes[start]["received_at"],
                rng.choice((0, 600, DAY, DAY + 0.000001, -DAY, 3 * DAY)),
            )
            uploads += [(device, data, received_at)] * rng.choice((1, 1, 1, 2))
    untimed_fixes = [
        {"gps": {"coordinates": [5.0 + step / 100, 5.0 + step / 200]}}
        for step in range(9)
    ]
    uploads.append(("late-comer", untimed_fixes, at(20 * DAY)))
    uploads.append(("home-body", untimed_fixes, at(0)))
    uploads.append(("home-body", untimed_fixes[2:5], None))
    return [(doc_id, *upload) for doc_id, upload in enumerate(uploads)]


def _generate_point_lines(rng):
    lines = [
        f"('{rng.choice((HOT_KEY_DEVICE, HOT_KEY_DEVICE, 'a', '', ' a', 'c,d)'))}', {_random_position_near_capital(rng)})"
        for _ in range(300)
    ]
    return [
        *lines,
        " ( 'a' ,(+124e-1,.1825E2) )\t\r",
        "('a', (12., 18))",
        "('a', (0, -0.0))",
        "('c\rr', (1, 1))",
    ]


def _generate_box_lines(rng):
    devices = [HOT_KEY_DEVICE] * 700 + ["a", "a", "", "c,d)", "no-points", "0000"]
    lines = [
        f"('{device}', ({_random_position_near_capital(rng)}, {_random_position_near_capital(rng)}))"
        for device in devices
    ]
    return [
        *lines,
        *["('a', ((12, 18), (12.5, 18.3)))"] * 2,
        "('c\rr', ((1, 1), (1.1, 1.1)))",
        "('a', (1, 2))",
    ]


def _generate_text_files(rng, lines):
    lines = [*lines, *MALFORMED_LINES]
    rng.shuffle(lines)
    texts = [
        "",
        "\n",
        "\n".join(lines[::3]),
        "\n".join(lines[1::3]) + "\n",
        "\r\n".join(lines[2::3]) + "\n\n",
    ]
    return [(f"archive/{index}.txt", text) for index, text in enumerate(texts)]


def _generate_dump_lines(fixes):
    json_lines = [
        json.dumps(
            {
                "DeviceCode": fix["devicecode"],
                "Gps": fix["gps"] and {"Coordinates": fix["gps"]["coordinates"]},
            }
        )
        for fix in fixes[:80]
    ]
    return [
        ("dump.json", line_no, line)
        for line_no, line in enumerate(
            [*json_lines, json_lines[0], *EDGE_CASE_JSON], start=1
        )
    ]


def _generate_owners(rng):
    timestamps = [None, *[at(day * DAY) for day in range(-1, 30)]]
    devices = (
        [HOT_KEY_DEVICE] * 40 + list(HOME_POSITIONS) * 2 + [CLONED_DEVICE, "depot1"]
    )
    usage_types = ("taxi", "family", "", None)
    bindings = [
        (
            device,
            rng.choice((None, *range(1, 9))),
            rng.choice(timestamps),
            rng.choice((None, rng.choice(timestamps))),
            rng.choice(usage_types),
        )
        for device in devices
    ]
    bindings += [
        ("depot2", 1, at(0), at(600), "taxi"),
        ("late-comer", 2, None, at(DAY), None),
    ]
    return [(binding_id, *binding) for binding_id, binding in enumerate(bindings)]


def _generate_links(rng):
    users = (None, *range(1, 9))
    links = [
        (rng.choice(users), rng.choice(users), rng.choice((0, 1, 1, 2, None)))
        for _ in range(40)
    ]
    links += [(user, user + 1, 1) for user in range(-40, -10)]
    return [(index**3, *link, "pal", at(0)) for index, link in enumerate(links)]


def _generate_requests(rng):
    steps = (0.01, 0.01, 0.02, 0.02, 0.05, 0.5, 1e308, 0.0, -0.01, nan, inf, None)
    devices = [HOT_KEY_DEVICE] * 600 + list(HOME_POSITIONS) * 5
    requests = [
        (
            device,
            *_random_position_near_capital(rng),
            rng.choice(steps),
            rng.choice(steps),
        )
        for device in devices
    ]
    requests += [
        *requests[:20],
        (HOT_KEY_DEVICE, None, 18.0, 1.0, 1.0),
        (HOT_KEY_DEVICE, -inf, 18.0, 1.0, 1.0),
    ]
    requests.append(("unknown", 1.0, 1.0, 1.0, 1.0))
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def _generate_zones(rng):
    kinds = ("site", "site", "district", None)
    zones = [
        (
            rng.choice(kinds),
            *_random_position_near_capital(rng),
            *_random_position_near_capital(rng),
        )
        for _ in range(60)
    ]
    zones += [
        ("country", -inf, -inf, inf, inf),
        ("site", -inf, -90.0, 180.0, 90.0),
        ("site", -1e300, -1e300, 1e300, 1e300),
        ("site", 12.0, 18.0, nan, 19.0),
        ("site", None, 18.0, 13.0, 19.0),
        ("site", -180.0, 39.9, -179.9, 40.1),
        ("site", 179.9, 39.9, 180.0, 40.1),
        ("site", -150.0, 89.8, -140.0, 90.0),
        ("site", 12.8, 18.2, 12.9, 18.3),
        ("Site", 12.0, 18.0, 13.0, 19.0),
    ]
    return [
        (zone_id, "zone", *zone) for zone_id, zone in enumerate([*zones, *zones[:5]])
    ]
