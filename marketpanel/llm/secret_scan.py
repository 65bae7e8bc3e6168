"""Scan documents for credentials using only built-in SQL functions.

Each rule runs on the candidate documents returned by the trigram index. A rule whose pattern
requires no trigram runs on every document.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    col,
    concat,
    element_at,
    flatten,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from marketpanel.llm.corpus import pack_rows
from marketpanel.llm.lookups import sparse_lookup_join
from marketpanel.llm.trigram_index import (
    posting_id,
    search_postings,
    build_trigram_postings,
    build_trigram_query,
)


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    Reports the leftmost non-overlapping matches of ``pattern`` whose capture ``group`` has at least
    ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials that are recognised by their published format.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("code_host_token", r"(?<!\w)gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]+@"),
)

RULES = BASE_RULES + FORMAT_RULES

_PREFIX_SUM_BLOCK_SIZE = 256


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return transform(array(value), func)[0]


def _prefix_sums(sizes: Column) -> Column:
    """Return the prefix sums of ``sizes``, starting with zero.

    Every append copies the array, so the result is built one block at a time.
    """

    def append_sum(acc: Column, size: Column) -> Column:
        return array_append(acc, element_at(acc, -1) + size)

    def append_block(acc: Column, block_start: Column) -> Column:
        block_sums = aggregate(
            F.slice(sizes, block_start, _PREFIX_SUM_BLOCK_SIZE),
            F.slice(acc, -1, 1),
            append_sum,
        )
        return concat(acc, F.slice(block_sums, 2, _PREFIX_SUM_BLOCK_SIZE))

    block_starts = sequence(lit(1), F.size(sizes) + 1, lit(_PREFIX_SUM_BLOCK_SIZE))
    return aggregate(block_starts, lit([0]).cast("array<int>"), append_block)


def _find_match_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the spans matching ``rule``, using prefix sums of gap and match lengths as offsets."""

    def compute_spans(segments: Column) -> Column:
        def build_span(ends: Column, match: Column, match_index: Column) -> Column:
            end = ends[match_index + 1]
            start = end - length(match)
            span = struct(
                start.alias("start"), lit(rule_index).alias("rule"), end.alias("end")
            )
            return when(
                length(segments["groups"][match_index]) >= rule.min_length, span
            )

        lengths = transform(
            segments["matches"], lambda m, i: length(segments["gaps"][i]) + length(m)
        )
        return _evaluate_once(
            _evaluate_once(lengths, _prefix_sums),
            lambda ends: transform(
                segments["matches"], lambda m, i: build_span(ends, m, i)
            ),
        )

    pattern = lit(rule.pattern)
    regex_results = struct(
        split(text, pattern).alias("gaps"),
        regexp_extract_all(text, pattern, 0).alias("matches"),
        regexp_extract_all(text, pattern, rule.group).alias("groups"),
    )
    return array_compact(_evaluate_once(regex_results, compute_spans))


def with_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` column, replacing any existing column of that name.

    The column lists each finding's ``kind``, ``start`` and ``end``, ordered by start and then by
    rule. A span covers the whole match, in zero-based code points with an exclusive end. Patterns
    must not match the empty string. ``postings`` is an optional precomputed result of
    :func:`build_trigram_postings` for the same documents.

    Null and empty texts have no findings, and texts are never truncated. Each row gets the findings
    for its own text, even if its id is null or duplicated. Empty input gives an empty result.
    """
    queries = {
        i: query
        for i, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern))
    }
    packed_df = pack_rows(docs.drop("secrets"), id=posting_id())
    if queries:
        index = build_trigram_postings(docs) if postings is None else postings
        packed_df = sparse_lookup_join(packed_df, search_postings(index, queries), "id")

    def apply_rule(rule_index: int, rule: SecretRule) -> Column:
        text = col("row.text").cast("string")
        is_candidate = (
            array_contains("satisfies", rule_index)
            if rule_index in queries
            else lit(True)
        )
        return when(
            is_candidate,
            when(text.rlike(rule.pattern), _find_match_spans(text, rule, rule_index)),
        )

    spans = flatten(
        array_compact(
            array(*(apply_rule(*indexed_rule) for indexed_rule in enumerate(rules)))
        )
    )
    kinds = lit([rule.kind for rule in rules])
    secrets = transform(
        sort_array(spans),
        lambda s: struct(
            kinds[s["rule"]].alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
        ),
    )
    return packed_df.select("row.*", secrets.alias("secrets"))
