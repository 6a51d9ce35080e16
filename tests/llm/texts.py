"""Synthetic texts and DataFrame helpers for the corpus tests."""

from __future__ import annotations

import random
import re
import string

from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

# Keep property tests deterministic across runs, regardless of machine load.
DETERMINISTIC_SETTINGS = settings(
    deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow]
)

SYLLABLES = [
    "an",
    "be",
    "ci",
    "do",
    "er",
    "fa",
    "gü",
    "hi",
    "jo",
    "ké",
    "lu",
    "mo",
    "ne",
    "or",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "one two",
    "two one",
    "a\x00b a\x00 a",
    "Éa éa ß İ ΟΔΟΣ 😀 é",
    "same " * 300,
    "x" * 200_000,
]


def make_random_text(rng: random.Random, num_words: int) -> str:
    word_syllables = (
        rng.choices(SYLLABLES, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete up to ``num_edits`` words."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = make_random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def get_shingles(text: str | None, shingle_size: int) -> frozenset[tuple[str, ...]]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def index_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def find_connected_components(neighbours: dict[int, set[int]]) -> dict[int, int]:
    roots: dict[int, int] = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots
