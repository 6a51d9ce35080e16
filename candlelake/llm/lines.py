"""Deduplicate runs of consecutive lines across a corpus using winnowing.

A *window* is the shortest run starting or ending at a line that is long enough to be deleted.
Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum line hash of each window as a
fingerprint, so two copies of a run always share one. Positions are joined on fingerprint, and each
match is extended backwards and forwards over the windows that selected it. Extensions overlap, so
together they cover the whole repeated run.

Each position is compared only with the earliest one that has the same extension. Even a line found
in a third of the corpus therefore costs an aggregation instead of a quadratic self-join.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    col,
    collect_list,
    flatten,
    inline,
    inline_outer,
    lit,
    nvl,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from candlelake.functions.barriers import once, allow_skew_join
from candlelake.llm.arrays import map_texts
from candlelake.llm.corpus import document_key
from candlelake.llm.shingles import encode_utf8
from candlelake.llm.staging import staging
from candlelake.session import materialize

POSITIONS_SCHEMA = "array<struct<fingerprint: long, extensions: array<struct<run: long, first: int, last: int>>>>"


def delete_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove repeated runs of at least ``min_lines`` lines or ``min_words`` words from ``text``.

    A run is a repeat if it occurs in a document with a smaller id or earlier in the same document,
    so the first occurrence of every line is kept. Lines are split on ``\\n`` and trimmed for
    comparison. Blank lines neither count towards nor interrupt a run, and are kept or deleted with
    the preceding line. Adds ``n_lines`` and ``n_deleted``. All rows are kept, even if their text
    becomes empty.

    A null text stays null and has no lines. Null ids sort first. Exact duplicate rows are treated
    as one document and all get the same result.
    """
    row = col("row")
    for name in ("text", "n_lines", "n_deleted"):
        row = row.withField(name, col(name))
    return (
        _strip_repeated_runs(docs, min_lines, min_words)
        .select(row.alias("row"))
        .select("row.*")
    )


def without_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Like :func:`delete_repeated_runs`, but add no columns and drop rows that become blank."""
    rows = _strip_repeated_runs(docs, min_lines, min_words)
    remaining = rows.where((col("n_deleted") == 0) | col("text").rlike(r"\S"))
    row = col("row").withField("text", col("text"))
    return remaining.select(row.alias("row")).select("row.*")


def _strip_repeated_runs(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return each input ``row`` as a struct with its new ``text``, ``n_lines`` and ``n_deleted``."""
    if min_lines < 1 or min_words < 1:
        raise ValueError("A run needs a line and a word at least")
    winnowing = _Winnowing(
        min_lines, min_words, to_arrow_type(DataType.fromDDL(POSITIONS_SCHEMA))
    )
    key = document_key().alias("document")
    with staging(docs.sparkSession) as stage:
        positions = map_texts(winnowing.apply, POSITIONS_SCHEMA, col("text"))
        deletions = materialize(
            _find_duplicate_lines(stage(docs.select(key, inline_outer(positions))))
        )

    rows = docs.select(key, struct("*").alias("row")).join(
        deletions, "document", "left"
    )
    lines, deleted = col("lines"), col("deleted")
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), deleted)
    deduped_text = array_join(transform(retained_indices, lambda i: lines[i]), "\n")
    return rows.withColumn("lines", once(split("row.text", "\n"))).select(
        "row",
        when(deleted.isNotNull(), deduped_text)
        .otherwise(col("row.text"))
        .alias("text"),
        nvl(array_size(lines), lit(0)).cast("long").alias("n_lines"),
        nvl(array_size(deleted), lit(0)).cast("long").alias("n_deleted"),
    )


def _find_duplicate_lines(positions: DataFrame) -> DataFrame:
    """Return the ``deleted`` line indices for each ``document`` that contains a repeated run."""
    repeated = positions.groupBy("fingerprint").count().where(col("count") > 1)
    matches = positions.join(allow_skew_join(repeated), "fingerprint", "left_semi")
    extensions = matches.select("document", "fingerprint", inline("extensions"))
    position = struct("document", "first")
    earliest = extensions.groupBy("fingerprint", "run").agg(
        F.min(position).alias("earliest")
    )
    with_earliest = extensions.join(allow_skew_join(earliest), ["fingerprint", "run"])
    duplicates = with_earliest.where(position > col("earliest"))
    line_indices = array_distinct(flatten(collect_list(sequence("first", "last"))))
    return duplicates.groupBy("document").agg(line_indices.alias("deleted"))


@dataclass(frozen=True)
class _Winnowing:
    min_lines: int
    min_words: int
    result_type: pa.DataType

    def apply(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self.positions(text) for text in encode_utf8(texts)], self.result_type
        )

    def positions(self, text: bytes) -> list[tuple[int, list[tuple[int, int, int]]]]:
        """Return each fingerprint with the hash and line range of every window that selected it."""
        lines = [line.strip() for line in text.split(b"\n")]
        line_indices = [i for i, line in enumerate(lines) if line] + [len(lines)]
        hashes = [xxhash.xxh3_128_digest(line) for line in lines if line]
        word_counts = (len(line.split(None, self.min_words)) for line in lines if line)

        extensions: dict[int, list[tuple[int, int, int]]] = {}
        for start, end in self.windows([0, *accumulate(word_counts)]):
            window = hashes[start:end]
            run_hash = _to_signed_int64(xxhash.xxh3_64_digest(b"".join(window)))
            min_idx = start + window.index(min(window))
            extensions.setdefault(min_idx, []).append(
                (run_hash, line_indices[start], line_indices[end] - 1)
            )
        return [
            (_to_signed_int64(hashes[min_idx]), windows)
            for min_idx, windows in extensions.items()
        ]

    def windows(self, word_offsets: list[int]) -> list[tuple[int, int]]:
        """Return the start and exclusive end of each window."""
        bounds = set()
        for i, offset in enumerate(word_offsets):
            end = min(
                i + self.min_lines, bisect_left(word_offsets, offset + self.min_words)
            )
            start_by_words = bisect_right(word_offsets, offset - self.min_words) - 1
            start = max(i - self.min_lines, start_by_words)
            bounds |= {(i, end), (start, i)}
        return sorted(
            (start, end)
            for start, end in bounds
            if 0 <= start < end < len(word_offsets)
        )


def _to_signed_int64(digest: bytes) -> int:
    return int.from_bytes(digest[-8:], signed=True)
