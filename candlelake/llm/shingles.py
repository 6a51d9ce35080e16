"""Vectorized 64-bit hashing of words and word n-grams (shingles)."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from candlelake.llm.arrays import GOLDEN_GAMMA, RaggedArray, hash_uint64

SPACE = ord(" ")
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_fold_table(separators: str) -> bytes:
    """Build a translation table that lowercases A-Z and maps ASCII ``separators`` to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


WHITESPACE_FOLD_TABLE = build_fold_table(string.whitespace)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def word_hashes(
    texts: pa.Array,
    fold_table: bytes = WHITESPACE_FOLD_TABLE,
    stem_bytes: int | None = None,
) -> RaggedArray:
    """Return each text's word hashes in order, truncating words to ``stem_bytes`` if given."""
    encoded = encode_utf8(texts)
    joined = b" ".join([b"", *encoded, b" " * 8]).translate(fold_table)
    is_space = np.frombuffer(joined, np.uint8) == SPACE
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    if stem_bytes:
        ends = np.minimum(ends, starts + stem_bytes)

    # Hash each word in 8-byte chunks, salting each chunk with its distance from the word's end.
    chunk_counts = (ends - starts + 7) >> 3
    chunks = RaggedArray.ranges(chunk_counts)
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * chunks.values
    remaining = np.repeat(ends, chunk_counts) - chunk_starts
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    chunk_hashes = hash_uint64(
        uint64_view[chunk_starts] & LOW_BYTE_MASKS[np.minimum(remaining, 8)], remaining
    )

    text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    return RaggedArray(
        RaggedArray(chunk_hashes, chunks.offsets).sums(),
        np.searchsorted(starts, text_starts),
    )


def shingle_hashes(texts: pa.Array, width: int) -> RaggedArray:
    """Hash each ``width``-word shingle. A shorter text yields one, or none if it has no words."""
    words = word_hashes(texts)
    num_words = len(words.values)
    lengths = words.lengths
    remaining = np.repeat(words.offsets[1:], lengths) - np.arange(num_words)
    padded = np.concatenate([words.values, np.zeros(width, np.uint64)])
    hashes = words.values.copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        np.add(
            hashes,
            padded[offset : offset + num_words],
            out=hashes,
            where=remaining > offset,
        )
    is_shingle_start = remaining >= width
    is_shingle_start[words.offsets[:-1][lengths > 0]] = True
    return RaggedArray(hash_uint64(hashes), words.offsets).where(is_shingle_start)


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingle hashes in ascending order."""
    return shingle_hashes(texts, width).tally()[0]
