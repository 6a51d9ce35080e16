"""Encode text to byte-level BPE token ids and decode ids back to text.

The vocabulary is a JSON file in the ``tokenizers`` format, and these operators match that library's
output. Each partition's texts are split into chunks, and BPE merges are applied once per distinct
word by :mod:`candlelake.llm.pair_index`. A chunk of Latin letters is treated as a single word.
The library only normalizes and pre-tokenizes the remaining chunks, which need its Unicode tables.
Neither operator triggers a shuffle.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)
from tokenizers import Tokenizer

from candlelake.llm.arrays import RaggedArray, iter_slices
from candlelake.llm.pair_index import MergeRules
from candlelake.llm.shingles import SPACE

# Bytes of a partition's text covered by one pair index, which bounds memory use per task.
INDEX_BYTES = 4 * 2**20
DECODE_TOKENS = 2**18

TOKEN_IDS_FIELD = StructField("token_ids", ArrayType(IntegerType()))
TEXT_FIELD = StructField("text", StringType())

# Byte-level vocabularies map these bytes to themselves, and the rest sequentially from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(0x100 + i): byte for i, byte in enumerate(NON_PRINTABLE_BYTES)
}

# Possible last bytes of a UTF-8 whitespace character. U+3000 is the highest whitespace code point.
WHITESPACE_LAST_BYTES = [
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
]

# This byte never occurs in UTF-8, so it distinguishes an added token from an identical word.
ADDED_TOKEN_MARKER = b"\xff"

PUNCTUATION = ".,;:!?"
ACCENTED_LETTERS = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100)))).encode()
LATIN_WORD_PATTERN = f"^ ?[A-Za-z{ACCENTED_LETTERS.decode()}]+$"

# A tokenizer is supported only if chunking leaves its token ids for this text unchanged.
PROBE_TEXT = (
    "The  élan's MixedCase,\n\n it's: 1234.5 ÀÞß! Why?not; a... b.\n"
    + "".join(f" {chr(code)}x{chr(code)}" for code in range(0x100))
)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with ``token_ids``, without adding special tokens, truncating or padding.

    Null text is treated as empty. A special token's string inside a text is encoded as that token.
    Every row is encoded, including duplicates.
    """
    return _map_column(
        _prepare_texts(docs),
        "text",
        lambda texts: zip(vocabulary.encode(texts)),
        TOKEN_IDS_FIELD,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``text`` column decoded from ``token_ids``, including special tokens.

    Null lists are treated as empty, and null or unknown ids are skipped. Invalid UTF-8 is replaced
    with U+FFFD. If the vocabulary has no decoder, the raw tokens are joined with spaces.
    """
    return _map_column(
        encoded.drop("text"),
        "token_ids",
        vocabulary.with_texts,
        TOKEN_IDS_FIELD,
        TEXT_FIELD,
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
        for token_ids in vocabulary.encode(texts):
            yield from vocabulary.with_texts(token_ids)

    return _map_column(
        _prepare_texts(docs), "text", encode_and_decode, TOKEN_IDS_FIELD, TEXT_FIELD
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return docs.drop("token_ids").withColumn("text", col("text").cast("string"))


def _map_column(
    df: DataFrame,
    input_col: str,
    kernel: Callable[[pa.Array], Iterator[tuple[pa.Array, ...]]],
    *output_fields: StructField,
) -> DataFrame:
    """Replace a column with the kernel's outputs, using smaller batches since they are larger."""
    passthrough_schema = df.drop(input_col).schema
    schema = StructType([*passthrough_schema, *output_fields])

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for columns in kernel(batch.column(input_col)):
                passthrough = (
                    batch.slice(offset, len(columns[0]))
                    .select(passthrough_schema.names)
                    .columns
                )
                yield pa.record_batch([*passthrough, *columns], schema.names)
                offset += len(columns[0])
        # Spark keeps idle workers alive, so they hold on to any memory Arrow has not released.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_batches, schema)


class Vocabulary:
    """A byte-level BPE tokenizer. Its file is read once and its tables are serialized to tasks."""

    def __init__(self, path: str | Path) -> None:
        tokenizer = Tokenizer.from_file(str(path))
        config = json.loads(tokenizer.to_str())
        _validate_tokenizer(config)
        vocab = tokenizer.get_vocab()
        model = config["model"]
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._merges = MergeRules(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        )

        sample = self._words(" Aa")[0]
        self._keeps_space = sample.startswith(b" ")
        self._keeps_case = b"A" in sample

        # Token id of each byte: row 0 within a word, row 1 at the end of a word.
        self._byte_ids = np.zeros((2, 256), np.int32)
        for char, byte in CHAR_TO_BYTE.items():
            self._byte_ids[:, byte] = (
                vocab[char],
                vocab[char + (model["end_of_word_suffix"] or "")],
            )

        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )[::-1]
        self._added_words = pa.array(
            [ADDED_TOKEN_MARKER + token.encode() for token in added_tokens], pa.binary()
        )
        self._added_ids = np.array([vocab[token] for token in added_tokens], np.int32)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )

        self._spells_bytes = config["decoder"] is not None
        id_to_bytes: list[bytes | None] = [None] * (max(vocab.values()) + 2)
        for token, token_id in vocab.items():
            is_byte_level = self._spells_bytes and all(
                char in CHAR_TO_BYTE for char in token
            )
            token_bytes = (
                map(CHAR_TO_BYTE.get, token) if is_byte_level else token.encode()
            )
            id_to_bytes[token_id] = bytes(token_bytes)
        self._spellings = pa.array(id_to_bytes, pa.binary())

        tokenizer.no_truncation()
        tokenizer.no_padding()
        expected = tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids
        if next(self.encode(pa.array([PROBE_TEXT]))).to_pylist() != [expected]:
            raise ValueError("Unsupported tokenizer: it splits words in another way")

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the token ids of the texts in small batches, preserving row order."""
        for batch_slice in iter_slices(texts, INDEX_BYTES):
            batch = texts[batch_slice]
            chunks_by_text, chunks = _split_distinct_chunks(batch)
            ids_by_chunk = self._encode_chunks(chunks)
            for row_slice in iter_slices(batch):
                chunk_indices = chunks_by_text.take(
                    np.arange(row_slice.start, row_slice.stop)
                )
                yield chunk_indices.expand(ids_by_chunk).to_arrow()

    def with_texts(self, token_ids: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Yield token id lists with their decoded texts in small batches, preserving row order."""
        is_known = self._spellings.is_valid().to_numpy(zero_copy_only=False)
        for row_slice in iter_slices(token_ids, DECODE_TOKENS):
            # Map out-of-range ids to the last entry, which is a null sentinel.
            flat_ids = (
                token_ids[row_slice]
                .flatten()
                .fill_null(-1)
                .to_numpy()
                .clip(-1, len(is_known) - 1)
            )
            lengths = pc.list_value_length(token_ids[row_slice]).fill_null(0).to_numpy()
            known_ids = (
                RaggedArray.of_lengths(flat_ids, lengths)
                .where(is_known[flat_ids])
                .to_arrow()
            )
            tokens = pa.ListArray.from_arrays(
                known_ids.offsets, self._spellings.take(known_ids.values)
            )
            if self._spells_bytes:
                byte_strings = pc.binary_join(tokens, b"").to_pylist()
                texts = pa.array(
                    [text.decode(errors="replace") for text in byte_strings],
                    pa.string(),
                )
            else:
                texts = pc.binary_join(tokens, b" ").view(pa.string())
            yield token_ids[row_slice], texts

    def _words(self, text: str) -> list[bytes]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        words = self._splitter.pre_tokenize_str(normalized)
        return [bytes(map(CHAR_TO_BYTE.get, word)) for word, _ in words]

    def _split(self, chunks: pa.Array) -> pa.Array:
        """Pre-tokenize each chunk into words and added tokens."""

        def pre_tokenize(chunk: str) -> Iterator[bytes]:
            for i, segment in enumerate(self._added_pattern.split(chunk)):
                yield from (
                    [ADDED_TOKEN_MARKER + segment.encode()]
                    if i % 2
                    else self._words(segment)
                )

        is_latin = pc.match_substring_regex(chunks, LATIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        latin = chunks.filter(is_latin)
        latin = latin if self._keeps_case else pc.utf8_lower(latin)
        latin = latin if self._keeps_space else pc.ascii_ltrim(latin, " ")
        latin_words = pa.ListArray.from_arrays(
            np.arange(len(latin) + 1), latin.cast(pa.binary())
        )
        other_words = [
            list(pre_tokenize(chunk)) for chunk in chunks.filter(~is_latin).to_pylist()
        ]
        combined = pa.concat_arrays(
            [latin_words, pa.array(other_words, latin_words.type)]
        )
        positions = np.where(
            is_latin, np.cumsum(is_latin), len(latin) + np.cumsum(~is_latin)
        )
        return combined.take(positions - 1)

    def _encode_chunks(self, chunks: pa.Array) -> RaggedArray:
        """Return the token ids of each chunk."""
        chunk_words = self._split(chunks)
        num_added = len(self._added_ids)
        dict_encoded = pa.concat_arrays(
            [self._added_words, chunk_words.values]
        ).dictionary_encode()
        words = _to_byte_rows(dict_encoded.dictionary[num_added:])
        is_word_end = np.zeros(len(words.values), np.uint8)
        is_word_end[words.offsets[1:] - 1] = 1
        symbols = RaggedArray.of_lengths(
            np.concatenate(
                [self._added_ids, self._byte_ids[is_word_end, words.values]]
            ),
            np.concatenate([np.ones(num_added, np.int64), words.lengths]),
        )
        word_indices = RaggedArray(
            dict_encoded.indices.to_numpy()[num_added:], chunk_words.offsets.to_numpy()
        )
        return word_indices.expand(self._merges.apply(symbols))


def _to_byte_rows(texts: pa.Array) -> RaggedArray:
    """Convert each text to a row of bytes, treating nulls as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return RaggedArray(
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _split_distinct_chunks(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split texts into chunks, returning each text's chunk indices and the distinct chunks.

    A text is split where a space follows a non-whitespace character, and where punctuation
    follows a letter. Neither tokens nor normalization cross these boundaries.
    """
    boundary_lookup = np.zeros((256, 256), bool)
    boundary_lookup[:, SPACE] = ~np.isin(np.arange(256), WHITESPACE_LAST_BYTES)
    boundary_lookup[
        np.ix_(list(string.ascii_letters.encode()), list(PUNCTUATION.encode()))
    ] = True

    rows = _to_byte_rows(texts)
    data = rows.values
    is_boundary = np.zeros(len(rows.values) + 1, bool)
    prev_idx = np.flatnonzero(data[1:] <= ord(max(PUNCTUATION)))
    is_accented = (data[prev_idx - 1] == ACCENTED_LETTERS[0]) & np.isin(
        data[prev_idx], list(ACCENTED_LETTERS[1::2])
    )
    prev_bytes = np.where(is_accented, ord("a"), data[prev_idx])
    is_boundary[prev_idx + 1] = boundary_lookup[prev_bytes, data[prev_idx + 1]]
    is_boundary[rows.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    dict_encoded = chunks.dictionary_encode()
    return (
        RaggedArray(
            dict_encoded.indices.to_numpy(), np.searchsorted(offsets, rows.offsets)
        ),
        dict_encoded.dictionary,
    )


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    matching_options = ("single_word", "lstrip", "rstrip", "normalized")
    checks = {
        "is not a BPE": model["type"] != "BPE",
        "is not byte-level": last_step.get("type") != "ByteLevel",
        "adds a prefix space": last_step.get("add_prefix_space"),
        "skips merges": model.get("dropout") or model.get("ignore_merges"),
        "marks continuing subwords": model.get("continuing_subword_prefix"),
        "has another decoder": config["decoder"]
        and config["decoder"]["type"] != "ByteLevel",
        "has added tokens that depend on their surroundings": any(
            " " in token["content"] or any(token[option] for option in matching_options)
            for token in config["added_tokens"]
        ),
    }
    if errors := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(f"Unsupported tokenizer: it {' and '.join(errors)}")
