"""Test line deduplication against a brute-force search for repeated runs of lines."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

from candlelake.llm import lines
from tests.llm.texts import EDGE_CASE_TEXTS, index_by_id, documents, make_random_text


def dedup_lines_reference(
    texts: list[str | None], min_lines: int, min_words: int
) -> list[str | None]:
    seen, results = set(), []
    for text in texts:
        all_lines, deleted = (text or "").encode().split(b"\n"), set()
        nonblank_idx = [i for i, line in enumerate(all_lines) if line.strip()]
        for start in range(len(nonblank_idx)):
            for end in range(start + 1, len(nonblank_idx) + 1):
                run = tuple(all_lines[i].strip() for i in nonblank_idx[start:end])
                is_long = (
                    len(run) >= min_lines or len(b" ".join(run).split()) >= min_words
                )
                if is_long and run in seen:
                    deleted.update(
                        range(nonblank_idx[start], [*nonblank_idx, len(all_lines)][end])
                    )
                seen.add(run)
        deduped = b"\n".join(
            line for i, line in enumerate(all_lines) if i not in deleted
        )
        results.append(text and deduped.decode())
    return results


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 50), (5, 1000), (1, 50)])
def test_line_dedup_matches_reference(spark, min_lines, min_words):
    rng = random.Random(9)
    line_pool = [
        make_random_text(rng, rng.choice((1, 4, 4, 20, 30, 55))) for _ in range(40)
    ]
    line_pool += ["", " ", "menu", " menu\r"] * 6
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 25))) for _ in range(150)
    ]
    texts += (
        [f"new {n}\n{texts[n]}\nend {n}" for n in range(30)]
        + EDGE_CASE_TEXTS * 2
        + ["again\n" * 40]
    )
    docs = documents(spark, enumerate(texts))
    actual = index_by_id(lines.delete_repeated_runs(docs, min_lines, min_words))
    assert [actual[n].text for n in range(len(texts))] == dedup_lines_reference(
        texts, min_lines, min_words
    )


def test_removes_entire_duplicate_run_and_keeps_short_repeats(spark):
    rows = [
        (1, "a\nb\nc\nd\ne"),
        (2, "x\nb\n\nc\nd\ne\n\ny"),
        (3, "a\nb\nz\nd\ne"),
        (4, None),
    ]
    docs = documents(spark, rows).withColumn("n_lines", lit("replaced"))
    assert sorted(lines.delete_repeated_runs(docs).collect()) == [
        (1, "a\nb\nc\nd\ne", 5, 0),
        (2, "x\ny", 8, 6),
        (3, "a\nb\nz\nd\ne", 5, 0),
        (4, None, 0, 0),
    ]


def test_drops_emptied_documents_and_preserves_edge_case_rows(spark):
    rows = [
        (None, "a\nb\nc"),
        (1, "a\nb\nc\n"),
        (2, "d\ne\nf"),
        (2, "d\ne\nf"),
        (3, ""),
        (4, None),
    ]
    conflicting_cols = ("document", "row", "lines", "deleted", "n_deleted")
    docs = documents(spark, rows).withColumns(
        {name: lit(name) for name in conflicting_cols}
    )
    result = lines.without_repeated_runs(docs)
    assert result.dtypes == docs.dtypes
    assert result.orderBy("doc_id").collect() == [
        (*row, *conflicting_cols) for row in rows if row[0] != 1
    ]


def test_empty_input_returns_no_rows(spark):
    assert lines.delete_repeated_runs(documents(spark, [])).collect() == []
