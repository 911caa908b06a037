"""Strict parsing of individual CSV lines.

``from_csv`` tolerates unescaped quotes and accepts numbers such as ``1e3`` or ``" 7"``. Loaders must detect malformed
lines to quarantine them, so lines are matched against the RFC 4180 grammar instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit, regexp_extract_all, split, when
from pyspark.sql.types import DataType, DoubleType, StringType

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def split_fields(line: str) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    text = expr(line)
    terminated = concat(text, lit(","))
    return when(~text.contains('"'), split(text, ",")).when(
        terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)++\z"),
        regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),"), 1),
    )


def unquote_field(field: str) -> Column:
    """Unquote and unescape a field. Return null if it is empty."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return expr(
        f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN {field} LIKE '"%' THEN {unquoted} ELSE {field} END"""
    )


def cast_field(text: str, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``. Numbers that overflow or are not in plain ASCII decimal notation become null."""
    column = expr(text)
    if isinstance(data_type, StringType):
        return column
    number = column.try_cast(data_type)
    if isinstance(data_type, DoubleType):
        return when(
            column.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
        )
    return when(column.rlike(_INTEGER_PATTERN), number)
