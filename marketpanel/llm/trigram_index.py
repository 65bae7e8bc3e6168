"""A trigram inverted index for finding candidate documents for a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index". A pattern compiles to a Boolean
trigram query that every matching text satisfies. Trigrams are lowercased, so one index supports
patterns with and without ``(?i)``. All document processing uses built-in SQL functions.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    sequence,
    shiftright,
    size,
    struct,
    substring,
    xxhash64,
)

from marketpanel.llm.corpus import text_or_empty

# Maximum number of exact strings to enumerate when expanding a subpattern.
MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean AND or OR over ``parts``, each a trigram or a nested query."""

    needs_all: bool
    parts: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return {
            t for p in self.parts for t in ({p} if isinstance(p, str) else p.trigrams())
        }

    def evaluate(self, postings: Column) -> Column:
        """Return the bitmap of documents that satisfy the query, given a trigram-to-bitmap map."""
        bitmaps = (
            (
                coalesce(postings[p], lit(0))
                if isinstance(p, str)
                else p.evaluate(postings)
            )
            for p in self.parts
        )
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )


# Analysis of a subpattern: its exact strings (None if unknown or too many) and its trigram query.
_RegexInfo = tuple[set[str] | None, TrigramQuery | None]


def _all_of(parts: Iterable[TrigramQuery | str | None]) -> TrigramQuery | None:
    operands = tuple(dict.fromkeys(part for part in parts if part))
    return TrigramQuery(True, operands) if operands else None


def _any_of(parts: Iterable[TrigramQuery | None]) -> TrigramQuery | None:
    operands = tuple(dict.fromkeys(parts))
    return TrigramQuery(False, operands) if all(operands) else None


def _build_substring_query(strings: set[str]) -> TrigramQuery | None:
    return _any_of(
        _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(strings)
    )


def _analyse_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    exact_sets = [strings for strings, _ in branches]
    return set().union(*exact_sets) if all(exact_sets) else None, _any_of(
        q for _, q in branches
    )


def _analyse_element(opcode: object, argument) -> _RegexInfo:
    if opcode is syntax.LITERAL and ord(" ") <= argument <= ord("~"):
        return {chr(argument).lower()}, None
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}, None
    if opcode is syntax.SUBPATTERN:
        return _analyse_sequence(argument[-1])
    if opcode is syntax.BRANCH:
        return _analyse_alternation(
            [_analyse_sequence(branch) for branch in argument[1]]
        )
    if opcode is syntax.IN:
        if (syntax.LITERAL, ord("[")) in argument:
            raise re.error("Java reads a bracket inside a class as a nested class")
        return _analyse_alternation([_analyse_element(*member) for member in argument])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = argument
        strings, query = _analyse_sequence(body)
        body_info = (strings if max_repeats == 1 else None), query
        return (
            body_info
            if min_repeats
            else _analyse_alternation([body_info, ({""}, None)])
        )
    return None, None


def _analyse_sequence(elements: Iterable[tuple]) -> _RegexInfo:
    clauses, exact_set = [], {""}
    for element in elements:
        strings, query = _analyse_element(*element)
        if strings and len(exact_set) * len(strings) <= MAX_EXACT_STRINGS:
            exact_set = {prefix + suffix for prefix in exact_set for suffix in strings}
        else:
            clauses += [_build_substring_query(exact_set), query]
            exact_set = strings or {""}
    return None if clauses else exact_set, _all_of(
        [*clauses, _build_substring_query(exact_set)]
    )


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Build a query that every matching text satisfies, or return None if no trigram is required.

    Java-only regex syntax also returns None, so no matches are lost to prefiltering.
    """
    try:
        with warnings.catch_warnings(action="error", category=FutureWarning):
            return _analyse_sequence(syntax.parse(pattern))[1]
    except (re.error, FutureWarning):
        return None


def posting_id() -> Column:
    """Return a document's id in the index: ``doc_id``, or a hash of its text if that is null.

    Rows with the same id are indexed under the union of their trigrams.
    """
    return coalesce(col("doc_id").cast("long"), xxhash64(text_or_empty()))


def build_trigram_postings(docs: DataFrame) -> DataFrame:
    """Build the index: a document ``bitmap`` per UTF-8 byte ``trigram`` and ``block`` of 64 ids.

    Persist it to query new patterns cheaply. If queried directly, it is built only for the
    requested trigrams, because Spark pushes that filter below the shuffle.
    """
    lowercase_bytes = lower(text_or_empty()).cast("binary")
    starts = explode(sequence(lit(1), greatest(length("bytes") - 2, lit(1))))
    return (
        docs.select(posting_id().alias("id"), lowercase_bytes.alias("bytes"))
        .withColumn("start", starts)
        .groupBy(
            substring("bytes", col("start"), 3).cast("string").alias("trigram"),
            shiftright("id", 6).alias("block"),
        )
        .agg(bit_or(expr("shiftleft(1L, int(id & 63))")).alias("bitmap"))
    )


def search_postings(
    postings: DataFrame, queries: Mapping[int, TrigramQuery]
) -> DataFrame:
    """Return each ``id`` that matches any query, with the matching query ids in ``satisfies``."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    blocks = (
        postings.filter(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct("trigram", "bitmap"))).alias(
                "postings"
            )
        )
    )
    query_bitmaps = map_from_arrays(
        lit(list(queries)),
        array(*(q.evaluate(col("postings")) for q in queries.values())),
    )
    matched_queries = map_filter(
        "answers", lambda _, bitmap: bit_get(bitmap, "bit") == 1
    )
    return (
        blocks.select("block", query_bitmaps.alias("answers"))
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .select(
            expr("block * 64 + bit AS id"), map_keys(matched_queries).alias("satisfies")
        )
        .filter(size("satisfies") > 0)
    )
