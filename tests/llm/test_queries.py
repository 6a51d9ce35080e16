"""Test the built-in reports and the pipeline on synthetic and empty corpora and the dataset."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

import corpus_pipeline
from candlelake.llm import quality, queries
from candlelake.llm.corpus import load
from tests.llm.texts import index_by_id, make_random_text

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, source string, n_chars long, row string, kept string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
JUNK = 100
COPY = 200
NEAR_COPY = 201
QUOTING = 202
SECRET = 203
NO_TEXT = 204


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def write_corpus(spark, corpus_dir, **tables) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        df = spark.createDataFrame(tables.get(name, []), schema)
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(16)
    by_id = {i: make_random_text(rng, 200) for i in range(60)}
    by_id |= {
        JUNK + i: make_random_text(rng, 80).replace(" ", "### ") for i in range(20)
    }
    by_id |= {COPY: by_id[0], NEAR_COPY: f"{by_id[1]} more", NO_TEXT: None}
    by_id[QUOTING] = f"{by_id[2]}\n{make_random_text(rng, 300)}"
    # These are fake test credentials.
    by_id[SECRET] = (
        f"😀 token=0123456789abcdef xoxb-made-up-token {make_random_text(rng, 200)}"
    )
    return by_id


@pytest.fixture(scope="module")
def corpus(spark, texts, tmp_path_factory) -> str:
    rows = [
        (n, text, [None, "a", "b"][n % 3], None, "extra", "extra")
        for n, text in texts.items()
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=rows,
        labels=[(n, int(n < JUNK), 0) for n in texts if n < COPY and n % 2]
        + [(4, None, None)],
        pages=[(1, None, None), (2, "u", ""), (3, "v", "é")],
        embeddings=[(1, [1.0, 0.0]), (2, [1.0, 0.3]), (3, [1.0, 0.6]), (4, None)],
    )


def test_token_digests_match_reference_tokenizer(spark, corpus, texts, tokenizer_dir):
    reference = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE))
    actual = index_by_id(queries.token_round_trip(spark, corpus))
    for doc_id, text in texts.items():
        ids = reference.encode(text or "", add_special_tokens=False).ids
        digests = sha256(" ".join(map(str, ids))), sha256(reference.decode(ids, False))
        assert actual[doc_id] == (doc_id, len(ids), *digests)


def test_secret_findings_cover_every_document(spark, corpus, texts):
    actual = index_by_id(queries.secret_findings(spark, corpus))
    generic = "assign:2:24,hex:8:24"
    assert actual[SECRET] == (
        SECRET,
        1,
        0,
        1,
        sha256(generic),
        f"{generic},slack_token:25:43",
    )
    assert (
        actual[NO_TEXT] == (NO_TEXT, 0, 0, 0, sha256(""), "")
        and actual.keys() == texts.keys()
    )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These are fake test credentials.
    texts = [
        'é "Api_Key" : "AKIAMADEUP00000000"',
        "password = only11chars",
        "ftp://me:not-real@a",
    ]
    rows = [(doc_id, text, *[None] * 4) for doc_id, text in enumerate(texts)]
    actual = index_by_id(
        queries.secret_findings(spark, write_corpus(spark, tmp_path, documents=rows))
    )
    generic = "assign:3:33,access:15:33"
    assert actual[0] == (0, 1, 1, 0, sha256(generic), generic)
    assert actual[1] == (1, 0, 0, 0, sha256(""), "")
    assert actual[2] == (2, 0, 0, 0, sha256(""), "url_password:9:17")


def test_secrets_are_reported_per_row_for_null_or_duplicate_ids(spark, tmp_path):
    # This is a fake test key.
    key = "0123456789abcdef"
    rows = [
        (None, key),
        (None, "none"),
        (1, f"a {key}"),
        (1, "none"),
        (2, key),
        (2, key),
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=[(*row, *[None] * 4) for row in rows]
    )
    actual = (
        queries.secret_findings(spark, corpus_dir).select("doc_id", "spans").collect()
    )
    expected_unique = [(None, "hex:0:16"), (None, ""), (1, "hex:2:18"), (1, "")]
    assert Counter(actual) == Counter(expected_unique + [(2, "hex:0:16")] * 2)


def test_reports_detect_injected_duplicates_and_junk(spark, corpus, texts):
    components = queries.near_duplicate_components(spark, corpus).where(
        "doc_id != component_id"
    )
    assert {row.doc_id: row.component_id for row in components.collect()} == {
        COPY: 0,
        NEAR_COPY: 1,
    }
    line_deduped = queries.deduplicated_lines(spark, corpus).where("n_deleted > 0")
    assert index_by_id(line_deduped).keys() == {COPY, QUOTING}
    rejected_ids = index_by_id(
        queries.quality_grades(spark, corpus).where("NOT kept")
    ).keys()
    assert rejected_ids - {NO_TEXT} == set(range(JUNK, JUNK + 20))
    assert index_by_id(queries.source_mix(spark, corpus)).keys() == texts.keys()
    records = queries.archived_pages(spark, corpus).drop("payload_digest").collect()
    responses = [(2, 0, "response", None), (3, 2, "response", None)]
    assert sorted(records) == [(1, 0, "revisit", 2), *responses]
    vectors = sorted(
        row[:3] for row in queries.embedding_components(spark, corpus).collect()
    )
    assert vectors == [(1, 1, 1), (2, 2, 1), (3, 1, 1), (4, 0, 4)]


def test_each_pipeline_stage_produces_expected_output(
    spark, corpus, texts, tokenizer_dir
):
    docs = load(spark, corpus, "documents")
    docs = docs.union(docs.where("doc_id = 7"))
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == load(spark, corpus, "documents").dtypes
        result = stage(spark, docs, corpus)
        outputs.append(result.collect())
        docs = spark.createDataFrame(outputs[-1], result.schema)
    counts = (Counter(row.doc_id for row in rows) for rows in outputs)
    clean, line_deduped, doc_deduped, mixed, encoded = counts

    assert texts.keys() - clean.keys() - {NO_TEXT} == set(range(JUNK, JUNK + 20))
    assert clean - line_deduped == {COPY: 1}
    (quoting,) = (row for row in outputs[1] if row.doc_id == QUOTING)
    assert quoting.text == texts[QUOTING].split("\n")[1] and quoting.n_chars == len(
        quoting.text
    )
    assert line_deduped - doc_deduped == {NEAR_COPY: 1, 7: 1}
    before, after = (
        sum(len((row.text or "").split()) for row in rows) for rows in outputs[2:4]
    )
    assert (
        after == pytest.approx(1.5 * before, abs=3 * 300) and max(mixed.values()) == 2
    )
    assert encoded == mixed and all(
        row.n_tokens == len(row.token_ids) for row in outputs[4]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path, tokenizer_dir):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []


@pytest.mark.dataset
def test_quality_model_is_accurate_on_held_out_documents(spark, data_dir):
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    is_held_out = col("doc_id") % 4 == 0
    model = queries.fit_standard_quality_model(docs, labels.where(~is_held_out))
    held_out = docs.join(labels.where(is_held_out), "doc_id")
    predictions = quality.grade_documents(held_out, model, queries.CLEAN).collect()
    assert (
        mean(row.kept == (row.quality == 1 and row.toxic == 0) for row in predictions)
        > 0.9
    )
