"""Compare secret scanning with running every rule on every text. All credentials here are fake."""

import random
import re

import pytest

from marketpanel.llm.secret_scan import RULES, SecretRule, with_secrets
from marketpanel.llm.trigram_index import (
    search_postings,
    build_trigram_postings,
    build_trigram_query,
)
from marketpanel.storage.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    sort_rows,
    generate_text,
)

# Fake credentials, near misses, and filler whose code point, byte and UTF-16 lengths differ.
FRAGMENTS = (
    *("password", "PassWd", "SECRET", "token", "api_key", "ApiKey", "toKen", "ſecret"),
    *(
        "=",
        " = ",
        ":",
        '": "',
        "'",
        "=",
        "short",
        "long-enough_1",
        "token=token =abcdefg",
    ),
    *(
        "AKIA" + "X" * 16,
        "AKIA" + "7" * 15,
        "akia" + "X" * 16,
        "0123456789abcdef" * 2,
        "f" * 23,
    ),
    *("ghp_" + "x" * 36, "xoxb-0000000000-fake", "ftp://nobody:nothing@example.com"),
    *("-----BEGIN FAKE PRIVATE KEY-----", "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx"),
    *(" ", " ", " ", "\n", "😀", "é", "İ"),
)


def reference_secret_scan(text, rules=RULES):
    spans = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [(rules[rule_index].kind, start, end) for start, rule_index, end in spans]


def satisfies(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return not query or (all if query.needs_all else any)(
        satisfies(p, text) for p in query.parts
    )


def test_findings_match_full_scan_without_python_udfs(spark, either_join):
    rng = random.Random(1)
    rows = [
        (n - 200, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))))
        for n in range(500)
    ]
    rows += [
        (None, "secret=abcdef"),
        (9006, "token: 123456"),
        (700, "😀 token=abcdef " * 700),
    ]
    scanned_df = with_secrets(documents(spark, rows + EDGE_CASE_ROWS))
    actual = scanned_df.collect()
    assert len(actual) == len(rows + EDGE_CASE_ROWS)
    assert [list(map(tuple, row.secrets)) for row in actual] == [
        reference_secret_scan(r.text) for r in actual
    ]
    assert {secret.kind for row in actual for secret in row.secrets} == {
        r.kind for r in RULES
    }
    assert "Python" not in get_executed_plan(
        scanned_df
    ) and "Arrow" not in get_executed_plan(scanned_df)


def test_index_excludes_texts_missing_required_trigrams(spark):
    rows = [
        (1, "AKIA"),
        (-2, "a kia"),
        (70, "Token akia"),
        (4, "tok ken"),
        (5, generate_text(0, 50)),
    ]
    queries = {n: build_trigram_query(RULES[n].pattern) for n in (0, 1)}
    candidates = search_postings(
        build_trigram_postings(documents(spark, rows)), queries
    )
    assert sort_rows(candidates) == [(1, [1]), (70, [0, 1])]


def test_materialized_index_supports_new_rules(spark):
    docs = documents(spark, [(1, "pin 1234, pin 12"), (2, "nip 1234"), (3, "ÉCOLE 9")])
    rules = [
        SecretRule("pin", r"pin (\d+)", group=1, min_length=4),
        SecretRule("upper", r"\p{Lu}{5}"),
    ]
    scanned_df = with_secrets(
        docs, rules, materialize(build_trigram_postings(docs))
    ).orderBy("doc_id")
    spans = [list(map(tuple, row.secrets)) for row in scanned_df.collect()]
    assert spans == [[("pin", 0, 8)], [], [("upper", 0, 5)]]


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24,}", "ab", "abc|x", "(abc)*", "a.c.e", r"\p{L}abc", "[a[b]]cde"],
)
def test_query_is_none_when_no_trigram_can_be_derived(pattern):
    assert build_trigram_query(pattern) is None


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(2)
    atoms = ("a", "b", "C", "ab", "abC", "[ab]", "[^a]", ".", r"\b", "(?=a)")

    def generate_pattern(depth):
        if not depth:
            return "".join(rng.choices(atoms, k=rng.randint(1, 3)))
        body = rng.choice(["", "", "|"]).join(
            generate_pattern(depth - 1) for _ in range(2)
        )
        return f"({body}){rng.choice(['', '', '', '?', '+', '*', '{2}'])}{generate_pattern(0)}"

    texts = ["".join(rng.choices("abC ", [3, 3, 2, 1], k=16)) for _ in range(300)]
    indexable_count = 0
    for pattern in (generate_pattern(rng.randint(0, 2)) for _ in range(400)):
        query = build_trigram_query(pattern)
        indexable_count += query is not None
        assert all(satisfies(query, t) for t in texts if re.search(pattern, t)), pattern
    assert indexable_count > 150


def test_null_id_rows_are_indexed_separately(spark):
    docs = documents(
        spark, [(None, "secr"), (None, "cret"), (None, "a secret"), (None, None)]
    )
    assert (
        search_postings(
            build_trigram_postings(docs), {0: build_trigram_query("secret")}
        ).count()
        == 1
    )
    fragment_postings = build_trigram_postings(docs.filter("length(text) = 4"))
    assert search_postings(
        fragment_postings, {0: build_trigram_query("secret")}
    ).isEmpty()
