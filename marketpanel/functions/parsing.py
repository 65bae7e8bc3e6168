"""Strict parsers for numbers, dates and JSON in feed text.

Spark's casts are lenient: they accept ``1d``, ``NaN`` or ``2020-1``. Such values indicate a broken
feed, so these functions return null and leave error handling to the decoder.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    raise_error,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

_DECIMAL = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_END_MARKER = 10**9 + secrets.randbelow(10**9)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_number(
    text: Column, null_values: Sequence[str] = (), strict: bool = False
) -> Column:
    """Parse a finite decimal as a double, treating ``null_values`` as null.

    Any other text also returns null, or fails the job if ``strict`` is set.
    """
    number = text.try_cast("double")
    parsed = when(text.isNull() | text.isin(*null_values), None).when(
        text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number
    )
    if strict:
        return parsed.otherwise(raise_error(concat(lit("not a number: "), text)))
    return parsed


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def _build_sentinel_value(data_type: DataType) -> object:
    """Build a JSON value of ``data_type`` with every string and integer set to the end marker."""
    if isinstance(data_type, StructType):
        return {
            field.name: _build_sentinel_value(field.dataType) for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [_build_sentinel_value(data_type.elementType)]
    return (
        _END_MARKER if data_type.simpleString() in ("string", "int", "bigint") else None
    )


def parse_json(text: Column, schema: str) -> Column:
    """Parse exactly one complete JSON value of ``schema``, or return null. Ignore extra fields.

    ``from_json`` alone stops after the first value and returns partial results for malformed input.
    To detect both cases, the text is wrapped in an array and followed by a random sentinel. Only a
    single complete value leaves the sentinel in second position; spoofing it requires guessing it.
    """
    sentinel = json.dumps(_build_sentinel_value(DataType.fromDDL(schema)))
    if str(_END_MARKER) not in sentinel:
        raise ValueError(
            f"{schema} has no string or whole number that could hold the marker"
        )
    envelope = from_json(
        concat(lit('{"values":['), text, lit(f",{sentinel}]}}")),
        f"values array<{schema}>, corrupt string",
        _STRICT_JSON,
    )

    def is_valid(parsed: Column) -> Column:
        second_element = to_json(F.slice(parsed["values"], 2, 1))
        return parsed["corrupt"].isNull() & second_element.contains(str(_END_MARKER))

    # Validate inside a one-element array so the envelope is parsed once, not once per condition.
    return get(get(F.filter(array(envelope), is_valid), 0)["values"], 0)
