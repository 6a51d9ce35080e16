"""Predefined queries, each applying one operator to a full corpus table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from candlelake.functions.barriers import allow_skew_join
from candlelake.llm import (
    bpe,
    embeddings,
    jaccard,
    lines,
    mixing,
    quality,
    secret_scan,
    warc,
)
from candlelake.llm.corpus import document_key, load
from candlelake.session import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
JUNK, TOXIC, CLEAN = 0, 1, 2


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary with end-of-word markers from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def fit_standard_quality_model(
    docs: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    """Fit a three-grade model (junk, readable but toxic, clean), ignoring ambiguous labels."""
    readable_grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, CLEAN)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, readable_grade)
    return quality.fit_quality_model(
        docs, labels.select("doc_id", grade.alias("grade"))
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the words, with cyclic source weights 5, 2, 1 and up to two copies."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, (5, 2, 1)), scale=1.5, max_copies=2
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 0.9 Jaccard similarity on 3-word shingles."""
    return jaccard.jaccard_join(
        load(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    texts = load(spark, data_dir, "documents").select("doc_id", "text")
    serialized_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.round_trip(texts, load_standard_vocabulary()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in shared storage and read the records back."""
    archive_dir = new_scratch_path(spark)
    warc.write_archives(
        load(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return warc.read_archives(spark, archive_dir).select(*columns)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of generic ones.

    Spans for generic rules cover the full match, so an assignment's span starts at the key name.
    """
    docs = load(spark, data_dir, "documents")
    generic_rules = secret_scan.GENERIC_RULES
    start = when(col("rule") < len(generic_rules), col("match_start")).otherwise(
        col("start")
    )
    label = concat_ws(":", "kind", "start", "end").alias("label")
    spans = (
        secret_scan.find_secrets_by_row(docs)
        .withColumn("start", start)
        .groupBy("document")
    )
    sorted_spans = spans.agg(
        sort_array(collect_list(struct("start", "rule", label))).alias("all")
    )

    def get_labels(first_rule: int, last_rule: int) -> Column:
        matching_spans = F.filter(
            "all", lambda span: span["rule"].between(first_rule, last_rule)
        )
        return coalesce(matching_spans["label"], array())

    counts = [
        size(get_labels(i, i)).cast("long").alias(f"n_{r.kind}")
        for i, r in enumerate(generic_rules)
    ]
    digest = sha2(array_join(get_labels(0, len(generic_rules) - 1), ","), 256).alias(
        "base_sha256"
    )
    all_labels = array_join(get_labels(0, len(secret_scan.RULES) - 1), ",").alias(
        "spans"
    )
    doc_keys = docs.select(document_key().alias("document"))
    findings = doc_keys.join(allow_skew_join(sorted_spans), "document", "left")
    return findings.select("document.doc_id", *counts, digest, all_labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    columns = "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    return plan_standard_mix(load(spark, data_dir, "documents")).select(*columns)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and connected component at 0.95 cosine similarity."""
    vectors = load(spark, data_dir, "embeddings")
    return embeddings.find_near_duplicate_vectors(
        vectors, embeddings.Descent(threshold=0.95)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed."""
    return lines.delete_repeated_runs(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean and ``kept`` flag."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_standard_quality_model(docs, load(spark, data_dir, "labels"))
    return quality.grade_documents(docs, model, min_grade=CLEAN).drop("text")
