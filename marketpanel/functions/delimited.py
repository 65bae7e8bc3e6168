"""Parse CSV and TSV text whose columns vary between files.

Spark's CSV reader applies one schema to every file in a read, so it can't handle a header that
gains a column every month. These expressions keep fields as arrays and run inside the JVM.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    lit,
    regexp_extract_all,
    replace,
    when,
)
from pyspark.sql.types import StructType

from marketpanel.session import task_function

BLOCK_CHARS = 1 << 20

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def _field_pattern(delimiter: str, closing_quote: str = '"') -> str:
    """Build a regex matching a closed quoted field, or text up to the next delimiter or line end."""
    return (
        rf'(?:"(?:[^"]++|"")*+{closing_quote}(?=[{delimiter}\n]|\z)|[^{delimiter}\n]*+)'
    )


def _line_pattern(delimiter: str, closing_quote: str = '"') -> str:
    field = _field_pattern(delimiter, closing_quote)
    unquoted_line = r'[^"\n]*+$'
    delimited_fields = rf"{field}(?:[{delimiter}]{field})*+"
    return rf"^{_BYTE_ORDER_MARK}?+(?! *+$)({unquoted_line}|{delimited_fields})"


def split_lines(text: Column, delimiter: str) -> Column:
    """Split text into non-blank lines on LF or CRLF. A quoted field may span lines."""
    normalized = replace(text, lit("\r\n"), lit("\n"))
    return regexp_extract_all(normalized, lit(f"(?md){_line_pattern(delimiter)}"), 1)


def split_fields(line: Column, delimiter: str) -> Column:
    """Split a line into fields, preserving quotes. Apply :func:`unquote` to the fields you use."""
    pattern = rf"({_field_pattern(delimiter)})[{delimiter}]"
    return regexp_extract_all(concat(line, lit(delimiter)), lit(pattern), 1)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    length = F.length(field)
    is_quoted = field.startswith('"') & field.endswith('"') & (length > 1)
    unescaped = replace(field.substr(lit(2), length - 2), lit('""'), lit('"'))
    return when(is_quoted, unescaped).otherwise(field)


def get_cell_by_header(header: Column, cells: Column, name: Column | str) -> Column:
    """Return the cell for the first header matching ``name``, or null if either is missing."""
    return get(cells, (array_position(header, name) - 1).cast("int"))


def _iter_line_blocks(
    content: pa.Buffer, delimiter: str, block_chars: int
) -> Iterator[list[str]]:
    """Decompress gzipped UTF-8 block by block, yielding lines split as in :func:`split_lines`."""
    final_pattern, partial_pattern = (
        re.compile(
            _line_pattern(delimiter, closing_quote).replace(r"\z", r"\Z"), re.MULTILINE
        )
        for closing_quote in ('"', r'(?:"|\z)')
    )
    with gzip.open(
        pa.BufferReader(content), "rt", encoding="utf-8", newline="\n"
    ) as file:
        remainder = ""
        while block := file.read(max(block_chars, len(remainder))) + file.readline():
            text = remainder + block.replace("\r\n", "\n")
            matches = list(partial_pattern.finditer(text))
            # A line reaching the end of the block may have a quoted field that closes in the next.
            remainder = (
                matches.pop()[0] if matches and matches[-1].end() == len(text) else ""
            )
            yield [match[1] for match in matches]
        yield final_pattern.findall(remainder)


@task_function
def _decompress_batches(
    delimiter: str, block_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_blocks_with_header(
        content: pa.Buffer | None,
    ) -> Iterator[tuple[list[str] | None, int]]:
        if content is None:
            yield None, 0
            return
        header, line_offset = [], 0
        try:
            for block in filter(
                None, _iter_line_blocks(content, delimiter, block_chars)
            ):
                lines = header + block
                yield lines, line_offset
                header, line_offset = lines[:1], line_offset + len(lines) - 1
            if not header:
                yield [], 0
        except (OSError, EOFError, zlib.error, UnicodeDecodeError):
            yield None, line_offset

    for batch in batches:
        for row_index, content in enumerate(batch["content"]):
            metadata = batch.drop_columns(["content"]).slice(row_index, 1)
            for lines, line_offset in iter_blocks_with_header(content.as_buffer()):
                row = metadata.append_column(
                    "lines", pa.array([lines], pa.list_(pa.string()))
                )
                yield row.append_column(
                    "lines_before", pa.array([line_offset], pa.int32())
                )


def decompress_lines(
    files: DataFrame, delimiter: str, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Decompress each file's gzipped ``content`` into rows of ``lines``, repeating the header.

    ``lines_before`` counts the data lines in the file's earlier rows. If a file isn't complete
    gzipped UTF-8, its last row has null ``lines``. Files are decompressed one block at a time.
    Spark has no built-in function for this, so it is the only decoding step that runs in Python.
    """
    metadata_fields = (field for field in files.schema if field.name != "content")
    schema = StructType(
        [*metadata_fields, *StructType.fromDDL("lines array<string>, lines_before int")]
    )
    return files.mapInArrow(
        partial(_decompress_batches, delimiter, block_chars), schema
    )
