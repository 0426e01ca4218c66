"""Strict parsing of one JSON object per line, with no limit on key length, number length or nesting depth.

The JVM parser limits all three. The few long lines that it rejects fall back to
:func:`load_object`, which has no such limits.
"""

import json
import re
import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    isnotnull,
    lit,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# For duplicate keys, the last value is kept. Must be set both when the query is built and when it runs.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# The JVM parser's maximum nesting depth and digit count. Shorter lines cannot exceed either, so need no fallback.
PARSER_LIMIT = 1000

_TOKEN_PATTERN = re.compile(r"""[][{}:,]|"(?:[^"\\]++|\\.)*+"|[^][{}:, \t\r\n]++""")
_NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*+)(\.[0-9]++)?([eE][+-]?[0-9]++)?")

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def try_parse_json_object(line: Column) -> Column:
    """Parse the line into a variant with the JVM parser; return null unless it is exactly one JSON object.

    The parser ignores anything after the first value. To detect trailing content, the line is wrapped in an array
    with its own hash as a sentinel, which is the second element only if the line is exactly one value.
    """

    def unwrap(wrapped: Column) -> Column:
        value = try_variant_get(wrapped, "$[0]", "variant")
        return when(
            (try_variant_get(wrapped, "$[1]", "bigint") == xxhash64(line))
            & is_object(value),
            value,
        )

    parsed = try_parse_json(
        concat(lit("["), line, lit(","), xxhash64(line).cast("string"), lit("]"))
    )
    return transform(array(parsed), unwrap)[0]


def is_object(value: Column) -> Column:
    """Return true if the variant is an object."""
    return isnotnull(try_variant_get(value, "$", "struct<any_member: variant>"))


def load_object(line: str) -> dict | None:
    """Parse the line without recursion, keeping numbers as raw bytes; return None unless it is exactly one object."""
    tokens = (match[0] for match in _TOKEN_PATTERN.finditer(line))
    root = []
    stack = [root]
    try:
        token = next(tokens)
        while True:
            if isinstance(container := stack[-1], dict):
                if (
                    not isinstance(key := _parse_value(token), str)
                    or next(tokens) != ":"
                ):
                    return None
                container[key] = value = _parse_value(next(tokens))
            else:
                container.append(value := _parse_value(token))
            if just_opened := isinstance(value, dict | list):
                stack.append(value)
            token = next(tokens, "")
            while len(stack) > 1 and token == "]}"[isinstance(stack[-1], dict)]:
                stack.pop()
                token, just_opened = next(tokens, ""), False
            if len(stack) == 1:
                return root[0] if not token and isinstance(root[0], dict) else None
            if not just_opened:
                if token != ",":
                    return None
                token = next(tokens)
    except (ValueError, StopIteration):
        return None


def _parse_value(token: str) -> object:
    if token in ("{", "["):
        return {} if token == "{" else []
    if _NUMBER_PATTERN.fullmatch(token):
        return token.encode()
    if token.startswith('"') or token in ("true", "false", "null"):
        return json.loads(token)
    raise ValueError(f"{token!r} does not start a value")
