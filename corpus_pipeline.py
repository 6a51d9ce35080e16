"""Turn raw documents into a tokenized training mix.

Run it as ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``. Each stage consumes the
output of the previous one, and all but the last preserve the document schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from candlelake.llm import bpe, jaccard, lines, mixing, quality, queries
from candlelake.llm.corpus import load
from candlelake.session import build_session, new_scratch_path


def keep_clean_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out junk and toxic documents using a classifier trained on the corpus labels."""
    model = queries.fit_standard_quality_model(docs, load(spark, sf_dir, "labels"))
    return quality.select_documents(docs, model, min_grade=queries.CLEAN)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines and drop any documents this leaves empty."""
    deduped_df = lines.without_repeated_runs(docs)
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Copies keep their original id."""
    return mixing.apply_mix(docs, queries.plan_standard_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, the token count and a SHA-256 of the decoded text.

    The digest lets a trainer verify that it decodes the ids with the same vocabulary.
    """
    decoded = bpe.round_trip(docs, queries.load_standard_vocabulary())
    summary = {
        "n_tokens": size("token_ids").cast("long"),
        "decoded_sha256": sha2("text", 256),
    }
    return decoded.withColumns(summary).drop("text")


STAGES = [
    ("quality_classifier", keep_clean_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus, materializing each output in the shared scratch directory."""
    docs = load(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenized mix")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
