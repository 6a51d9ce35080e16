"""Scan text for credentials: a trigram index selects candidates and regex rules verify them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    split,
    transform,
    when,
)

from candlelake.llm import trigrams
from candlelake.llm.corpus import document_key
from candlelake.session import broadcast_if_small


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must not match the empty string.

    Matches are found left to right and do not overlap. The secret is the capture ``group``, which
    must end where the match does. It is reported if it has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY( BLOCK)?-----"),
    SecretRule("github_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/:@]+)(?=@)", group=1, min_length=6),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return one row per secret: ``doc_id``, ``rule`` (its index), ``kind``, ``start`` and ``end``.

    Spans cover only the secret, as zero-based code point offsets with an exclusive end. A rule runs
    only on documents that contain its required trigrams, or on all documents if it has none.
    ``postings`` may be a precomputed full index of ``docs``; otherwise one is built for these rules.

    Null text yields no secrets. Exact duplicate rows are reported once, and rows without an id are
    reported under a null id.
    """
    findings = find_secrets_by_row(docs, rules, postings).drop("match_start")
    return findings.select("document.doc_id", *findings.columns[1:])


def find_secrets_by_row(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`find_secrets`, but keyed by ``document`` (the ``document_key``) instead of id.

    This key joins each span back to its source text, even if the id is null or duplicated.
    ``match_start`` is the offset of the full match, such as the key name in an assignment.
    """
    queries = [trigrams.build_trigram_query(rule.pattern) for rule in rules]
    selective_queries = [query for query in queries if query != trigrams.MATCH_ALL]
    texts = docs.select(document_key().alias("document"), col("text").cast("string"))
    if selective_queries:
        if postings is None:
            postings = trigrams.build_postings(
                docs, trigrams.TrigramQuery.any_of(selective_queries).trigrams()
            )
        candidates = broadcast_if_small(trigrams.search(postings, selective_queries))
        texts = texts.join(candidates, "document", "left")

    def apply_rule(rule: SecretRule, query: trigrams.TrigramQuery) -> Column:
        is_candidate = (
            col("satisfies")[selective_queries.index(query)]
            if query in selective_queries
            else True
        )
        return when(
            lit(is_candidate) & col("text").rlike(rule.pattern), _match_lengths(rule)
        )

    matches_by_rule = posexplode(array(*map(apply_rule, rules, queries))).alias(
        "rule", "pieces"
    )
    matches = (
        texts.select("document", matches_by_rule)
        .select("document", "rule", posexplode("pieces").alias("place", "piece"))
        .select("document", "rule", "place", "piece.*")
        .distinct()
    )
    running_window = Window.partitionBy("document", "rule").orderBy("place")
    spans = matches.withColumn(
        "end", F.sum(col("gap") + col("match")).over(running_window)
    )
    meets_min_length = (
        col("group") >= lit([rule.min_length for rule in rules])[col("rule")]
    )
    return spans.where(meets_min_length).select(
        "document",
        "rule",
        lit([rule.kind for rule in rules])[col("rule")].alias("kind"),
        (col("end") - col("group")).alias("start"),
        "end",
        (col("end") - col("match")).alias("match_start"),
    )


def _match_lengths(rule: SecretRule) -> Column:
    """Return the lengths of the preceding gap, full match and capture group for each match.

    Spark returns matched strings but not their offsets, which are running sums of these lengths.
    """
    substrings = {
        "gap": split("text", rule.pattern),
        "match": regexp_extract_all("text", lit(rule.pattern), 0),
        "group": regexp_extract_all("text", lit(rule.pattern), rule.group),
    }
    lengths = (
        transform(parts, length).alias(name) for name, parts in substrings.items()
    )
    return arrays_zip(*lengths)
