"""Test that loading and counting the JSON export matches a strict line-by-line reference parser."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from fleetgrid.functions.strict_json import load_object
from tests.support import at, frame, connect_duckdb


def read_dump_lines(data_dir):
    return (
        connect_duckdb(data_dir)
        .sql("FROM dump_lines ORDER BY file_path, line_no")
        .fetchall()
    )


def parse_strict_json_object(text):
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def matches_shape(value, schema):
    if value is None:
        return True
    if isinstance(schema, dict):
        return isinstance(value, dict) and all(
            matches_shape(value.get(name), field_schema)
            for name, field_schema in schema.items()
        )
    if isinstance(schema, list):
        return isinstance(value, list) and all(
            matches_shape(element, schema[0]) for element in value
        )
    return type(value) in schema


def reference_classify_line(text):
    if not text.strip(" \t\r\n"):
        return "blank", None, None, None
    document = parse_strict_json_object(text)
    fix_schema = {"Gps": {"Coordinates": [(int, float)]}}
    if document is None:
        return "corrupt", None, None, None
    if not matches_shape(
        document, {"DeviceCode": (str, int), "Data": [fix_schema], **fix_schema}
    ):
        return "mistyped", None, None, None
    device = None if document.get("DeviceCode") is None else str(document["DeviceCode"])
    status, fixes = (
        ("flat", [document])
        if document.get("Data") is None
        else ("nested", document["Data"])
    )
    positions = [
        (((fix or {}).get("Gps") or {}).get("Coordinates") or [])[:2] for fix in fixes
    ]
    valid_flags = [
        len(pair) == 2 and all(1 <= abs(value or 0) < math.inf for value in pair)
        for pair in positions
    ]
    return (
        status,
        device,
        len(fixes),
        0 if device in (None, "0000") else sum(valid_flags),
    )


def walk_json_values(value, path):
    if isinstance(value, dict):
        children = [
            (name if path is None else f"{path}.{name}", field_value)
            for name, field_value in value.items()
        ]
    else:
        children = (
            [(f"{path}[]", element) for element in value]
            if isinstance(value, list)
            else []
        )
    for child_path, child in children:
        first_char = json.dumps(child)[0]
        json_types = {
            "{": "object",
            "[": "array",
            '"': "string",
            "t": "boolean",
            "f": "boolean",
            "n": "null",
        }
        yield child_path, json_types.get(first_char, "number")
        yield from walk_json_values(child, child_path)


@given(
    st.lists(
        st.sampled_from(
            [
                *'{}[]:, "\\',
                '"a"',
                '"a":',
                "1",
                "01",
                "-1.5e3",
                "null",
                "NaN",
                '"\\u00e9\t"',
            ]
        )
    )
)
@settings(max_examples=2000, deadline=None)
def test_load_object_matches_strict_json_parser(tokens):
    for text in (
        "".join(tokens),
        '{"a":' + "".join(tokens) + "}",
        '{"a":[' + "".join(tokens) + "]}",
    ):
        expected = parse_strict_json_object(text) and json.loads(
            text, parse_int=str.encode, parse_float=str.encode
        )
        assert load_object(text) == expected
