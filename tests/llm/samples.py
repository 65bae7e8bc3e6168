"""Small test corpora. All text is synthetic, generated from a few syllables per language."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

SYLLABLES = {
    "north": ("sk", "or", "vi", "kå", "en", "dal", "fj", "ø", "st", "ing"),
    "south": ("la", "mi", "co", "ña", "de", "ra", "to", "si", "que", "on"),
    "east": ("ко", "ва", "ни", "ст", "ро", "ли", "да", "ж", "ое", "ть"),
    "island": ("hu", "wa", "ke", "pu", "ah", "zy", "bo", "xe", "uu", "gw"),
}

# Null and duplicate IDs, nulls in every column, and empty, blank or irregularly spaced text.
EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "north", ""),
    (9003, " \t\r\n\x0b\x0c ", None, "web"),
    (9004, "12 + 30 = 42", "south", "web"),
    (9005, "Ünïcode stays WHOLE 😀 \x00 İß", None, "web"),
    (9006, "  one\n\ntwo  ", None, None),
    (9006, "  one\n\ntwo  ", None, None),
    (9006, "same id, other text", None, "web"),
    (None, "one two", None, "web"),
    (None, None, None, None),
    (-(2**63), "one", None, "web"),
    (2**63 - 1, "one", None, "web"),
]

# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "hash",
        "salt",
        "number",
        "bitmap",
        "group",
        "id",
        "count",
        "pos",
        "col",
    ),
    *(
        "fingerprint",
        "features",
        "score",
        "draw",
        "volume",
        "size",
        "rejected",
        "hashes",
    ),
    *("bytes", "start", "training", "leads", "a.b", "with space"),
)


def generate_text(seed: object, num_words: int, language: str = "north") -> str:
    """Generate synthetic text that is deterministic for a given seed and language."""
    rng = random.Random(f"{seed}-{language}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def to_documents_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from (doc_id, text, lang, source) rows. Omitted fields are null."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(to_documents_table(rows)).repartition(partitions)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted by ``repr`` so the comparison is null-safe."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
