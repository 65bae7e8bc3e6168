"""Map feed codes to labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, right, when


def decode_code(
    code: Column, mapping: Mapping[str, str], default: str | None = None
) -> Column:
    """Look up ``code`` in a small mapping, falling back to ``default`` if set, else to the code."""
    cases = (when(code == key, label) for key, label in mapping.items())
    return coalesce(*cases, code if default is None else lit(default))


def classify_suffix(
    code: Column, length: int, mapping: Mapping[str, str], default: str
) -> Column:
    """Map the last ``length`` characters of ``code`` to a label."""
    return decode_code(right(code, lit(length)), mapping, default)
