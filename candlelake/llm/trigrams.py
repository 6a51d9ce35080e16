"""An inverted index of trigrams that narrows down where a regular expression can match.

Every match of ``secret|token`` holds either sec, ecr, cre and ret, or tok, oke and ken. Such a
Boolean query follows from the expression's syntax (Cox, 2012), and the postings answer it. The
index ignores case, so it serves expressions of either kind. It runs in built-in functions only.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    explode,
    is_valid_utf8,
    length,
    lit,
    lower,
    sequence,
    substring,
    when,
)

from candlelake.llm.corpus import document_key

# A part of an expression is spelled out while it stands for no more strings than this.
MAX_SPELLINGS = 24

# Java reads these otherwise than Python: nested classes, \v, octal codes, the flags x and u.
JAVA_ONLY_SYNTAX = re.compile(r"\[(\\.|[^]\\])*(\[|&&)|\\[v0]|\(\?[a-zA-Z]*[xu]")


@dataclass(frozen=True)
class TrigramQuery:
    """All or any of some terms, which are trigrams or further queries."""

    needs_all: bool
    terms: frozenset[TrigramQuery | str]

    @staticmethod
    def all_of(terms: Iterable[TrigramQuery | str]) -> TrigramQuery:
        return TrigramQuery(True, frozenset(terms) - {MATCH_ALL})

    @staticmethod
    def any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
        choices = frozenset(terms)
        return MATCH_ALL if MATCH_ALL in choices else TrigramQuery(False, choices)

    def trigrams(self) -> set[str]:
        parts = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*parts)

    def holds(self, held: Column) -> Column:
        """Whether a document with the array of trigrams ``held`` satisfies the query."""
        tests = [
            array_contains(held, term) if isinstance(term, str) else term.holds(held)
            for term in self.terms
        ]
        combine = operator.and_ if self.needs_all else operator.or_
        return reduce(combine, tests, lit(self.needs_all))


MATCH_ALL = TrigramQuery(True, frozenset())

# What is known about a part of an expression: all strings that it matches, or only a query.
RegexInfo = set[str] | TrigramQuery


def build_trigram_query(pattern: str) -> TrigramQuery:
    """A query that each text with a match satisfies; ``EVERYTHING`` if no trigram is mandatory."""
    if JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _to_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def build_postings(docs: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """One row per ``trigram`` and ``document`` that holds it: three bytes of its lower-cased text.

    An index for one scan needs ``only`` the trigrams of its queries, and then is small.
    """
    texts = docs.select(
        document_key().alias("document"), lower("text").cast("binary").alias("b")
    )
    starts = when(length("b") >= 3, sequence(lit(1), length("b") - 2))
    trigram = substring("b", col("start"), 3).cast("string").alias("trigram")
    postings = texts.withColumn("start", explode(starts)).select(trigram, "document")
    is_wanted = (
        is_valid_utf8("trigram") if only is None else col("trigram").isin(sorted(only))
    )
    return postings.where(is_wanted).distinct()


def search(postings: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Each ``document`` that satisfies some query, with one flag per query in ``satisfies``.

    All queries are answered by one intersection on the document, so the long postings of a frequent
    trigram never meet in one task. No query may be ``EVERYTHING``.
    """
    wanted = sorted(set().union(*(query.trigrams() for query in queries)))
    by_document = postings.where(col("trigram").isin(wanted)).groupBy("document")
    flags = array(*(query.holds(col("held")) for query in queries)).cast(
        "array<boolean>"
    )
    held = by_document.agg(collect_set("trigram").alias("held"))
    answers = held.select("document", flags.alias("satisfies"))
    return answers.where(array_contains("satisfies", True))


def _to_query(known: RegexInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    shortest = [
        text for text in known if not any(other in text for other in known - {text})
    ]
    return TrigramQuery.any_of(
        TrigramQuery.all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in shortest
    )


def _analyze_sequence(items: Iterable[tuple]) -> RegexInfo:
    spelled, required = {""}, []
    for known in (_analyze_node(*item) for item in items):
        if isinstance(known, TrigramQuery):
            required += [_to_query(spelled), known]
            spelled = {""}
        elif len(spelled) * len(known) > MAX_SPELLINGS:
            required.append(_to_query(spelled))
            spelled = known
        else:
            spelled = {before + after for before in spelled for after in known}
    return TrigramQuery.all_of([*required, _to_query(spelled)]) if required else spelled


def _analyze_alternation(options: list[RegexInfo]) -> RegexInfo:
    if all(isinstance(known, set) for known in options):
        if len(spelled := set().union(*options)) <= MAX_SPELLINGS:
            return spelled
    return TrigramQuery.any_of(map(_to_query, options))


def _analyze_node(kind: object, detail: object) -> RegexInfo:
    match kind, detail:
        case syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case syntax.RANGE, (low, high) if high - low < MAX_SPELLINGS // 4:
            return _analyze_alternation(
                [_analyze_node(syntax.LITERAL, code) for code in range(low, high + 1)]
            )
        case syntax.IN, members:
            return _analyze_alternation([_analyze_node(*member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (*_, inner):
            return _analyze_sequence(inner)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (0, 1, inner):
            return _analyze_alternation([{""}, _analyze_sequence(inner)])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (least, most, inner):
            beginning = _analyze_sequence(list(inner) * min(least, 3))
            return beginning if least == most <= 3 else _to_query(beginning)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
    return MATCH_ALL
