"""Profile the field paths and JSON types in schemaless, line-delimited JSON documents.

Each line is parsed into a variant and traversed breadth-first within its row. Only counts are shuffled, so the
shuffle size is proportional to the schema size.
"""

import sys
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, substring_index

from fleetgrid.functions.columns import evaluate_once
from fleetgrid.functions.strict_json import (
    ALLOW_DUPLICATE_KEYS_CONF,
    PARSER_LIMIT,
    load_object,
    try_parse_json_object,
)
from fleetgrid.session import temporary_settings
from fleetgrid.sources.scratch import stage

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bytes: "number",
    bool: "boolean",
    type(None): "null",
}
_FIELD_COUNT_SCHEMA = (
    "field_path string, json_type string, occurrences bigint, documents bigint"
)
_FIELD_COUNTS_PER_BATCH = 256

_NODE_SQL_TEMPLATE = """named_struct(
    'path', {path},
    'members', try_cast({value} AS map<string, variant>),
    'items', try_cast({value} AS array<variant>),
    'value', {value})"""

_CHILDREN_SQL = f"""flatten(transform(walk.level, node -> coalesce(
    transform(map_entries(node.members), m -> {_NODE_SQL_TEMPLATE.format(path="concat_ws('.', node.path, m.key)", value="m.value")}),
    transform(node.items, item -> {_NODE_SQL_TEMPLATE.format(path="concat(node.path, '[]')", value="item")}),
    array())))"""

# Encode each field as the string 'type:path', since array_distinct only runs in linear time on atomic types.
_LEVEL_FIELDS_SQL = """transform(walk.level, node -> concat(CASE
    WHEN node.members IS NOT NULL THEN 'object'
    WHEN node.items IS NOT NULL THEN 'array'
    ELSE decode(schema_of_variant(node.value), 'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', 'number')
    END, ':', node.path))"""

# The number of opening brackets bounds the nesting depth. The first field found is the root, which is dropped.
_FIELDS_SQL = f"""aggregate(
    sequence(0, least(length(line_text) - length(replace(replace(line_text, '['), '{{')), {PARSER_LIMIT})),
    named_struct(
        'level', array({_NODE_SQL_TEMPLATE.format(path="string(NULL)", value="document")}),
        'found', CAST(array() AS array<string>)),
    (walk, depth) -> if(
        size(walk.level) = 0, walk, named_struct('level', {_CHILDREN_SQL}, 'found', walk.found || {_LEVEL_FIELDS_SQL})),
    walk -> slice(walk.found, 2, size(walk.found)))"""

# Pickle this module's helpers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Count the ``occurrences`` and containing ``documents`` for each ``field_path`` and ``json_type``.

    Paths join member names with '.' and mark array elements with '[]'. Lines that are not exactly one
    strict JSON object are skipped. Only long lines that the JVM parser rejects fall back to Python.
    """
    totals = [F.sum(name).alias(name) for name in ("occurrences", "documents")]
    with temporary_settings(lines.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        return stage(
            _count_fields(lines).groupBy("field_path", "json_type").agg(*totals)
        ).frame


def _count_fields(lines: DataFrame) -> DataFrame:
    parsed = lines.select(
        "line_text",
        explode(array(try_parse_json_object(col("line_text")))).alias("document"),
    )
    field_counts = (
        parsed.filter("document IS NOT NULL")
        .select(evaluate_once(fields=_FIELDS_SQL))
        .selectExpr(
            "stack(2, fields, 1L, 0L, array_distinct(fields), 0L, 1L) AS (listed, occurrences, documents)"
        )
        .selectExpr("explode(listed) AS field", "occurrences", "documents")
        .withColumn("json_type", substring_index("field", ":", 1))
        .selectExpr(
            "substr(field, length(json_type) + 2) AS field_path",
            "json_type",
            "occurrences",
            "documents",
        )
    )
    fallback_lines = parsed.filter(
        f"length(line_text) > {PARSER_LIMIT} AND document IS NULL"
    ).select("line_text")
    return field_counts.union(
        fallback_lines.mapInArrow(_count_fields_in_batches, _FIELD_COUNT_SCHEMA)
    )


def _count_fields_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for line in (line for batch in batches for line in batch["line_text"]):
        for chunk in batched(
            Counter(_iter_field_types(load_object(line.as_py()) or {})).items(),
            _FIELD_COUNTS_PER_BATCH,
        ):
            yield pa.record_batch(
                {
                    "field_path": [
                        path.encode(errors="replace").decode() for (path, _), _ in chunk
                    ],
                    "json_type": [json_type for (_, json_type), _ in chunk],
                    "occurrences": [count for _, count in chunk],
                    "documents": [1] * len(chunk),
                }
            )


def _iter_field_types(document: dict) -> Iterator[tuple[str, str]]:
    """Yield the path and JSON type of every value below the root."""
    stack = list(document.items())
    while stack:
        path, value = stack.pop()
        yield path, _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            stack.extend((f"{path}.{name}", member) for name, member in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", element) for element in value)
