"""Test the indexed secret scan against a brute-force regex scan. All credentials here are fake."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from candlelake.llm import trigrams
from candlelake.llm.secret_scan import RULES, SecretRule, find_secrets
from tests.llm.texts import EDGE_CASE_TEXTS, DETERMINISTIC_SETTINGS, documents

# Fake credential fragments that combine into secrets and near misses.
FRAGMENTS = [
    "token",
    "TOKEN",
    "toKen",
    "Api_Key",
    "apikey",
    "passwd",
    "secret'",
    "=",
    " = ",
    ':"',
]
FRAGMENTS += [
    " ",
    "\n",
    "😀",
    "İ",
    "short",
    "0123abcd",
    "MADEUP00",
    "AKIA",
    "ghp_" + "x" * 36,
]
FRAGMENTS += ["ftp://me:not-real@a.test", "-----BEGIN FAKE PRIVATE KEY-----", "xoxb-"]

PATTERNS = [
    "ab(cd|ef)+gh",
    "(?i)colou?r",
    "a[bc]{2}d*efg",
    "x(yz){2,}",
    "abc|d",
    "[^a]bcd[1-3]",
]
PATTERNS += [
    r"\bkey(?!s)\W?val",
    "(abc)?def",
    "né(e|s)abc",
    "(ab|cd){5}e",
    "(a|b|)(c|de)fg",
]


def scan_secrets_reference(rows, rules) -> list[tuple]:
    return [
        (doc_id, rule_index, rule.kind, *match.span(rule.group))
        for doc_id, text in set(rows)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]


def satisfies(query: trigrams.TrigramQuery | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        satisfies(term, text) for term in query.terms
    )


@pytest.mark.parametrize("has_full_index", [False, True])
def test_indexed_scan_matches_reference(spark, has_full_index):
    rng = random.Random(7)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 60))) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token:abcdefghijklmnop",
        "0123456789abcdef " * 5000,
    ]
    rows = [
        *enumerate(texts),
        *enumerate(texts[:50]),
        *((None, text) for text in texts[:50]),
    ]
    docs = documents(spark, rows).withColumns({"document": lit(1), "start": lit(2)})
    actual = find_secrets(
        docs, postings=trigrams.build_postings(docs) if has_full_index else None
    )
    expected = scan_secrets_reference(rows, RULES)
    assert len({span[2] for span in expected}) >= 7
    assert sorted(map(tuple, actual.collect()), key=str) == sorted(expected, key=str)


def test_search_returns_only_documents_with_required_trigrams(spark):
    docs = documents(
        spark, enumerate(["a Token", "tok oke", "ken oke tok", None, "secret"])
    )
    candidates = trigrams.search(
        trigrams.build_postings(docs), [trigrams.build_trigram_query("token|secret")]
    )
    assert sorted(row.document.doc_id for row in candidates.collect()) == [0, 2, 4]


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{16,}", "abc|d", "(abc)*", r"\p{L}abc", "[a[b]]cde"]
)
def test_pattern_without_required_trigrams_falls_back_to_full_scan(pattern):
    assert trigrams.build_trigram_query(pattern) == trigrams.MATCH_ALL


def test_all_rules_except_hex_use_index():
    unindexed = [
        r.kind
        for r in RULES
        if trigrams.build_trigram_query(r.pattern) == trigrams.MATCH_ALL
    ]
    assert unindexed == ["hex"]
    assert trigrams.build_trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}


@pytest.mark.parametrize("pattern", [*PATTERNS, *(rule.pattern for rule in RULES)])
@settings(DETERMINISTIC_SETTINGS, max_examples=25)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    assert satisfies(trigrams.build_trigram_query(pattern), text)


def test_handles_unindexed_rules_and_empty_input(spark):
    actual = find_secrets(
        documents(spark, [(1, "é 12 345")]), [SecretRule("digits", r"\p{N}+", 0, 3)]
    )
    assert actual.collect() == [(1, 0, "digits", 5, 8)]
    assert find_secrets(documents(spark, [])).collect() == []
