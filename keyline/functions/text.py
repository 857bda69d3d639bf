"""Column functions for raw text fields.

All of them are built from Spark SQL expressions, so they run inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed base-10 integer (checked for range by a cast).
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A decimal number with optional fraction and exponent, or NaN.
DECIMAL_TEXT = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$"

WHITESPACE = " \t\n\u000b\f\r"  # characters removed around numbers (as Java's \\s)


def split_fields(text: Column, sep: str = ",") -> Column:
    """Split at every ``sep``, dropping trailing empty fields.

    Inner and leading empty fields are kept.  An empty string gives one
    empty field; a string made only of separators gives none.
    """
    quoted = re.escape(sep)
    if len(sep) == 1:
        stripped = F.rtrim(text, F.lit(sep))
    else:
        stripped = F.regexp_replace(text, f"(?:{quoted})+$", "")
    return (F.when((stripped == "") & (text != ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, quoted, -1)))


def strip_ws(text: Column) -> Column:
    """Remove surrounding white space (space, tab, line breaks, vertical tab, form feed)."""
    return F.trim(text, F.lit(WHITESPACE))


def parse_long(text: Column) -> Column:
    """Already trimmed text as a 64-bit integer, or null if it is not one."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """Already trimmed text as a 32-bit integer, or null if it is not one."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Already trimmed text as a double if it is a decimal number or NaN."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def render_double(value: Column) -> Column:
    """Shortest text that reads back as the same double, in the JVM's layout: ``35.0``, ``1.0E7``, ``NaN``.

    Some JVMs print more digits than needed (``1.9999999999999998E23`` for
    2e23), so long texts are tried again with 15 and with 16 digits.
    """
    def rounded(digits: int) -> Column:
        text = F.format_string(f"%.{digits - 1}e", value)
        return F.when(text.try_cast("double") == value, text)

    def trimmed(text: Column) -> Column:
        return F.regexp_replace(text, r"(\.\d+?)0*$", "$1")
    printed, short = value.cast("string"), F.coalesce(rounded(15), rounded(16))
    plain = trimmed(short.try_cast("decimal(38,22)").cast("string"))
    scientific = F.concat(trimmed(F.substring_index(short, "e", 1)), F.lit("E"),
                          F.substring_index(short, "e", -1).try_cast("int").cast("string"))
    in_layout = F.when((F.abs(value) >= 1e-3) & (F.abs(value) < 1e7), plain).otherwise(scientific)
    return F.when(F.length(printed) >= 17, F.coalesce(in_layout, printed)).otherwise(printed)
