"""Formatting and parsing of the tuple-style lines used in text files.

========  ==========================================================
point     ``('CODE', (LON, LAT))``
box       ``('CODE', ((LO_LON, LO_LAT), (HI_LON, HI_LAT)))``
axes      ``('CODE', ([LON, ...], [LAT, ...]))``
counts    ``('CODE', [((B_LON, B_LAT), CT), ...])``
========  ==========================================================

The lines look like Python literals, but they are only matched against regular expressions, never
evaluated. Spark formats doubles so that they round-trip exactly.
"""

import operator
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    lit,
    struct,
    substring_index,
    when,
)

# Possessive quantifiers prevent backtracking, so very long malformed lines are matched in linear time.
_WHITESPACE_PATTERN = r"[ \t\r]*+"
_DEVICE_CODE_PATTERN = r"'[^'\\]*+'"
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


@dataclass(frozen=True)
class LineLayout:
    """A line format whose ``payload`` is a template of brackets, commas and numeric column names."""

    payload: str

    @property
    def numbers(self) -> list[str]:
        """The numeric column names, in the order they appear in a line."""
        return re.findall(r"\w+", self.payload)

    def line(self) -> Column:
        """Format the row's device and numeric columns as a line."""
        parts = re.split(r"(\w+)", self.payload)
        return format_device_line(
            concat(
                *[col(part) if part in self.numbers else lit(part) for part in parts]
            )
        )

    def parse(self, line_col: str) -> Column:
        """Parse ``line_col`` into a struct of ``device`` and the numeric fields; null unless it matches exactly."""
        tokens = re.findall(r"\w+|\S", self.payload)
        token_patterns = [
            _NUMBER_PATTERN if token in self.numbers else re.escape(token)
            for token in tokens
        ]
        pattern = _WHITESPACE_PATTERN.join(
            [r"\A", r"\(", _DEVICE_CODE_PATTERN, ",", *token_patterns, r"\)", r"\z"]
        )
        numeric_cols = []
        # Index fields from the end of the line, since the device code may itself contain commas.
        for index, name in enumerate(self.numbers, start=-len(self.numbers)):
            field = (
                f"substring_index(substring_index({line_col}, ',', {index}), ',', 1)"
            )
            numeric_cols.append(
                expr(
                    f"double(substring_index(substring_index({field}, '(', -1), ')', 1)) AS {name}"
                )
            )
        return when(
            col(line_col).rlike(pattern),
            struct(extract_device_code(line_col).alias("device"), *numeric_cols),
        )


POINT_LAYOUT = LineLayout("(lon, lat)")
BOX_LAYOUT = LineLayout("((lo_lon, lo_lat), (hi_lon, hi_lat))")


def is_serialisable_code(code_col: str = "device") -> Column:
    """Return true if the code can be quoted on a single line without escaping."""
    return ~reduce(
        operator.or_, [col(code_col).contains(character) for character in "'\\\r\n"]
    )


def is_blank(line_col: str) -> Column:
    """Return true if the line is empty or contains only whitespace."""
    return col(line_col).rlike(r"\A[ \t\r\n]*+\z")


def format_device_line(payload: Column) -> Column:
    """Format the line ``('CODE', payload)`` for the row's device."""
    return concat(lit("('"), "device", lit("', "), payload, lit(")"))


def axis_line() -> Column:
    """Format the row's device and its edge arrays ``lons`` and ``lats`` as a line."""
    lons, lats = (
        array_join(col(name).cast("array<string>"), ", ") for name in ("lons", "lats")
    )
    return format_device_line(concat(lit("(["), lons, lit("], ["), lats, lit("])")))


def extract_device_code(line_col: str) -> Column:
    """Extract the quoted device code from a well-formed line."""
    return substring_index(substring_index(line_col, "'", 2), "'", -1)
