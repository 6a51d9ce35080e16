"""Test BPE encoding and decoding against the tokenizers library."""

from __future__ import annotations

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from candlelake.llm import bpe
from candlelake.llm.arrays import RaggedArray
from candlelake.llm.pair_index import MergeRules
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    DETERMINISTIC_SETTINGS,
    documents,
    make_random_text,
)

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    " ",
]
EDGE_CASE_FRAGMENTS += [
    " ",
    "　",
    "\x85",
    "\x1c",
    "́",
    "à",
    "aaaaa",
    "!!!",
    "123",
    "Σ",
    "İ",
    "漢",
]
EDGE_CASE_FRAGMENTS += ["Word", " ÀÞß", ".", ",", "?!", "×", "ª"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request, tokenizer_dir) -> tuple[bpe.Vocabulary, Tokenizer]:
    path = tokenizer_dir / request.param
    return bpe.Vocabulary(path), Tokenizer.from_file(str(path))


def test_dataframe_encode_and_decode_match_reference(spark, tokenizers):
    vocabulary, reference = tokenizers
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "".join(EDGE_CASE_FRAGMENTS),
        make_random_text(rng, 150_000),
        make_random_text(rng, 40),
    ]
    docs = documents(spark, enumerate(texts)).withColumn("token_ids", lit("replaced"))
    result = bpe.decode(
        bpe.encode(docs.withColumn("extra", lit(7)), vocabulary), vocabulary
    )
    assert result.columns == ["doc_id", "extra", "token_ids", "text"]
    for row, text in zip(result.collect(), texts, strict=True):
        assert (
            row.token_ids == reference.encode(text or "", add_special_tokens=False).ids
        )
        assert row.text == reference.decode(row.token_ids, skip_special_tokens=False)


@settings(DETERMINISTIC_SETTINGS, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        )
    )
)
def test_token_ids_match_reference_for_arbitrary_text(tokenizers, texts):
    vocabulary, reference = tokenizers
    chunks = vocabulary.encode(pa.array(texts, pa.string()))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids for chunk in chunks for ids in chunk.to_pylist()] == expected


def test_byte_level_round_trip_is_lossless(spark, tokenizer_dir):
    vocabulary = bpe.Vocabulary(tokenizer_dir / "byte_bpe_50k.json")
    encoded = bpe.encode(documents(spark, enumerate(EDGE_CASE_TEXTS)), vocabulary)
    decoded = [row.text for row in bpe.decode(encoded, vocabulary).collect()]
    assert decoded == [text or "" for text in EDGE_CASE_TEXTS]


def test_decode_skips_invalid_token_ids(spark, tokenizers):
    vocabulary, reference = tokenizers
    rows = [(None,), ([],), ([500, None, -4, 10**6, 127, 600],)]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "token_ids array<int>"), vocabulary
    )
    assert [row.text for row in decoded.collect()] == [
        "",
        "",
        reference.decode([500, 127, 600]),
    ]


def test_empty_input_returns_no_rows(spark, tokenizers):
    vocabulary, _ = tokenizers
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_overlapping_pairs_merge_left_to_right_within_words():
    words = RaggedArray.of_lengths(np.zeros(9, np.int64), [5, 1, 3])
    merged = MergeRules([(0, 0, 1), (1, 0, 2)]).apply(words)
    assert [word.tolist() for word in merged] == [[1, 2], [0], [2]]


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="later merge"):
        MergeRules([(1, 0, 2), (0, 0, 1)])


@pytest.mark.parametrize(
    ("step", "change", "complaint"),
    [
        (1, {"add_prefix_space": True}, "prefix space"),
        (0, {"pattern": {"Regex": ".."}}, "splits"),
    ],
)
def test_rejects_unsupported_pre_tokenizer_config(
    tokenizer_dir, tmp_path, step, change, complaint
):
    config = json.loads((tokenizer_dir / "word_bpe_49k.json").read_text())
    config["pre_tokenizer"]["pretokenizers"][step] |= change
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match=complaint):
        bpe.Vocabulary(tmp_path / "changed.json")
