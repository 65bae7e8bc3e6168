"""Split delimited files into lines, keeping each file's header alongside its lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    get,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
)

from marketpanel.functions.delimited import (
    decompress_lines,
    split_fields,
    split_lines,
    unquote,
)
from marketpanel.operators.skew import repartition_for_compute

LINES_PER_BLOCK = 256


def _with_header(files: DataFrame, delimiter: str) -> DataFrame:
    column_names = transform(split_fields(get("lines", 0), delimiter), unquote)
    return files.withColumn("header", column_names)


def split_plain_lines(files: DataFrame, delimiter: str) -> DataFrame:
    """Split each ``body`` into non-blank ``lines`` and parse the first line as the ``header``."""
    line_columns = {
        "lines": split_lines(col("body"), delimiter),
        "lines_before": lit(0),
    }
    return _with_header(files.withColumns(line_columns), delimiter)


def split_gzipped_lines(files: DataFrame, delimiter: str) -> DataFrame:
    """Add ``lines`` and ``header`` from ``content``, one row per :func:`decompress_lines` block."""
    return _with_header(decompress_lines(files, delimiter), delimiter)


def explode_lines(
    files: DataFrame, delimiter: str, balanced: bool = False
) -> DataFrame:
    """Explode files into one row per data line, with its 1-based ``position`` and its ``cells``.

    A file with a fault or no data yields one row of nulls. Lines are repartitioned in blocks
    before splitting so that a very large file is parsed in parallel. Set ``balanced`` to skip
    the shuffle when the input bytes are already evenly distributed across tasks.
    """
    data_lines = when(col("fault").isNull(), F.slice("lines", 2, size("lines")))
    lines = files.select("*", posexplode_outer(data_lines).alias("position", "line"))
    numbered = lines.withColumn("position", col("lines_before") + col("position") + 1)
    if not balanced:
        numbered = repartition_for_compute(
            numbered, "landed_id", floor(col("position") / LINES_PER_BLOCK)
        )
    return numbered.withColumn("cells", split_fields(col("line"), delimiter))
