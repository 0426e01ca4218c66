"""Parse JSON Lines exports of the two collections and validate them against the document schema.

Spark's JSON reader coerces between strings and numbers and ignores trailing text after a document, so it
cannot detect invalid lines. Lines are parsed as variants instead, which preserve their JSON types.
"""

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    forall,
    from_json,
    is_variant_null,
    isnotnull,
    isnull,
    schema_of_variant,
    struct,
    transform,
    try_variant_get,
    when,
)

from fleetgrid.functions.strict_json import (
    ALLOW_DUPLICATE_KEYS_CONF,
    PARSER_LIMIT,
    is_object,
    load_object,
    try_parse_json_object,
)
from fleetgrid.functions.tuple_text import is_blank
from fleetgrid.session import temporary_settings
from fleetgrid.sources.scratch import stage

_NUMERIC_ARRAY_PATTERN = r"\A(VOID|ARRAY<(VOID|BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))>)\z"

# The JSON fields to read and their nested structure; None marks a scalar.
_FIX_SHAPE = {"Gps": {"Coordinates": [None]}, "GpsTime": None, "Speed": None}
_DOCUMENT_SHAPE = {"_id": None, "DeviceCode": None, "Data": [_FIX_SHAPE], **_FIX_SHAPE}

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_dump(lines: DataFrame) -> DataFrame:
    """Parse each line and assign a ``status``: 'blank', 'corrupt', 'mistyped', 'nested' or 'flat'.

    Nested and flat lines get their document's typed fields; corrupt and mistyped lines keep
    their ``line_text``. For duplicate keys, the last value wins. Each line is parsed once, except for
    long lines rejected by the JVM parser, which are pruned to the required fields and reclassified.
    """
    with temporary_settings(
        lines.sparkSession,
        ALLOW_DUPLICATE_KEYS_CONF | {"spark.sql.session.timeZone": "UTC"},
    ):
        needs_reparse = expr(
            f"status = 'corrupt' AND zeroifnull(length(line_text)) > {PARSER_LIMIT}"
        )
        parsed = stage(
            _classify_lines(lines, col("line_text")), doubtful=count_if(needs_reparse)
        )
        if not parsed.measures["doubtful"]:
            return parsed.frame
        lines_to_reparse = parsed.frame.filter(needs_reparse).select(
            "file_path", "line_no", "line_text"
        )
        pruned_lines = lines_to_reparse.mapInArrow(
            _add_pruned_json, f"{lines_to_reparse.schema.toDDL()}, abridged string"
        )
        return parsed.frame.filter(~needs_reparse).unionByName(
            stage(_classify_lines(pruned_lines, col("abridged"))).frame
        )


def _add_pruned_json(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def prune_document(document: dict | None) -> str | None:
        if document is None:
            return None
        if (
            isinstance(code := document.get("DeviceCode"), bytes)
            and code.lstrip(b"-").isdigit()
        ):
            document["DeviceCode"] = code.decode()
        return _prune_to_json(document, _DOCUMENT_SHAPE)

    for batch in batches:
        json_strings = [
            prune_document(load_object(line.as_py())) for line in batch["line_text"]
        ]
        yield batch.append_column("abridged", pa.array(json_strings, pa.string()))


def _prune_to_json(value: object, shape: dict | list | None) -> str:
    """Serialize ``value`` pruned to ``shape``, preserving its JSON type and writing numbers as doubles."""
    if isinstance(value, dict):
        field_names = (
            [name for name in shape if name in value] if isinstance(shape, dict) else []
        )
        return (
            "{"
            + ",".join(
                f'"{name}":{_prune_to_json(value[name], shape[name])}'
                for name in field_names
            )
            + "}"
        )
    if isinstance(value, list):
        return (
            "["
            + ",".join(
                _prune_to_json(item, shape[0])
                for item in value
                if isinstance(shape, list)
            )
            + "]"
        )
    return (
        repr(float(value)).replace("inf", "1e999")
        if isinstance(value, bytes)
        else json.dumps(value)
    )


def _classify_lines(lines: DataFrame, json_text: Column) -> DataFrame:
    document = col("document")
    entries = try_variant_get(document, "$.Data", "array<variant>")
    has_valid_types = (
        (
            _is_null_or_missing(_get_variant_field(document, "DeviceCode"))
            | isnotnull("devicecode")
        )
        & _has_valid_gps(document)
        & (
            _is_null_or_missing(_get_variant_field(document, "Data"))
            | forall(entries, _has_valid_gps).eqNullSafe(True)
        )
    )
    status = (
        when(
            isnull(document), when(is_blank("line_text"), "blank").otherwise("corrupt")
        )
        .when(~has_valid_types, "mistyped")
        .when(isnotnull(entries), "nested")
        .otherwise("flat")
    )
    is_valid = col("status").isin("flat", "nested")
    fields = {
        "export_id": try_variant_get(document, "$._id", "string"),
        "devicecode": col("devicecode"),
        "fix": _parse_fix(document),
        "data": transform(
            entries, lambda entry: when(~_is_null_or_missing(entry), _parse_fix(entry))
        ),
    }
    return (
        lines.withColumn("document", try_parse_json_object(json_text))
        .withColumn("devicecode", _extract_device_code(document, json_text))
        .withColumn("status", status)
        .select(
            "file_path",
            "line_no",
            "status",
            when(col("status").isin("corrupt", "mistyped"), col("line_text")).alias(
                "line_text"
            ),
            *[when(is_valid, value).alias(name) for name, value in fields.items()],
        )
    )


def _get_variant_field(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "variant")


def _is_null_or_missing(value: Column) -> Column:
    return isnull(value) | is_variant_null(value)


def _has_valid_gps(holder: Column) -> Column:
    gps = _get_variant_field(holder, "Gps")
    coordinates = _get_variant_field(holder, "Gps.Coordinates")
    return (
        (_is_null_or_missing(holder) | is_object(holder))
        & (_is_null_or_missing(gps) | is_object(gps))
        & (
            isnull(coordinates)
            | schema_of_variant(coordinates).rlike(_NUMERIC_ARRAY_PATTERN)
        )
    )


def _extract_device_code(document: Column, json_text: Column) -> Column:
    """Return ``DeviceCode`` as a string if it is a JSON string or integer, otherwise null."""
    code = _get_variant_field(document, "DeviceCode")
    # Variants cannot distinguish integers from decimals beyond 64 bits, so fall back to the raw text.
    raw_code = from_json(json_text, "DeviceCode string")["DeviceCode"]
    return when(
        schema_of_variant(code).isin("STRING", "BIGINT", "VOID"), code.cast("string")
    ).when(raw_code.rlike(r"\A-?[0-9]+\z"), raw_code)


def _parse_fix(holder: Column) -> Column:
    coordinates = try_variant_get(holder, "$.Gps.Coordinates", "array<double>")
    return struct(
        when(
            ~_is_null_or_missing(_get_variant_field(holder, "Gps")),
            struct(coordinates.alias("coordinates")),
        ).alias("gps"),
        try_variant_get(holder, "$.GpsTime", "timestamp").alias("gps_time"),
        try_variant_get(holder, "$.Speed", "double").alias("speed_kmh"),
    )
