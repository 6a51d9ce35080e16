"""Compact document fingerprints that estimate Jaccard similarity with one-permutation MinHash.

Every shingle is hashed once and assigned to one bin, which keeps its minimum hash (Li, Owen and
Zhang, 2012). Empty bins are filled by optimal densification (Shrivastava, 2017). Only a few low
bits of each bin are stored, and the estimator corrects for random collisions (Li and König,
2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    col,
    conv,
    greatest,
    lit,
    sequence,
    shiftright,
    transform,
    when,
)

from candlelake.llm.arrays import map_texts, hash_uint64
from candlelake.llm.shingles import shingle_hashes

EMPTY_HASH = np.iinfo(np.uint64).max
WORD_BITS = 32


@dataclass(frozen=True)
class MinHashLayout:
    """The layout of a fingerprint. Only fingerprints with the same layout can be compared.

    The default takes 128 bytes, and its estimates have a standard error of about 0.04 at most.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.bits not in (1, 2, 4, 8):
            raise ValueError(
                "Shingles need a word at least, and a bin 1, 2, 4 or 8 bits"
            )
        if self.bins < 1 or self.bins * self.bits % WORD_BITS:
            raise ValueError(f"The bins must fill a multiple of {WORD_BITS} bits")

    def fingerprint(self, text: Column) -> Column:
        """Return the text's bit-packed MinHash bins as a hex string.

        Text is tokenized on ASCII whitespace, with A-Z lowercased. A text with too few words is a
        single shingle. All null and blank texts have the same fingerprint.
        """
        return map_texts(self.of_texts, "string", text)

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null."""
        digits = WORD_BITS // 4
        low_bit_mask = sum(1 << offset for offset in range(0, WORD_BITS, self.bits))

        def add_mismatches(acc: Column, start: Column) -> Column:
            words = [
                conv(side.substr(start, lit(digits)), 16, 10) for side in (left, right)
            ]
            diff_bits = words[0].cast("long").bitwiseXOR(words[1].cast("long"))
            return acc + transform(array(diff_bits), count_mismatched_bins)[0]

        def count_mismatched_bins(diff_bits: Column) -> Column:
            mismatch_flags = diff_bits
            for shift in range(1, self.bits):
                mismatch_flags = mismatch_flags.bitwiseOR(shiftright(diff_bits, shift))
            return bit_count(mismatch_flags.bitwiseAND(low_bit_mask))

        starts = sequence(lit(1), lit(self.bins * self.bits // 4), lit(digits))
        mismatch_rate = aggregate(starts, lit(0), add_mismatches) / self.bins
        estimate = greatest(1 - mismatch_rate / (1 - 0.5**self.bits), lit(0.0))
        return when(left.isNotNull() & right.isNotNull(), estimate)

    def of_texts(self, texts: pa.Array) -> pa.Array:
        shingles = shingle_hashes(texts, self.shingle_words)
        bins = ((shingles.values >> np.uint64(32)).view(np.int64) * self.bins) >> 32
        min_hashes = np.full(len(texts) * self.bins, EMPTY_HASH)
        np.minimum.at(min_hashes, shingles.owners() * self.bins + bins, shingles.values)
        densified = self._densify(min_hashes.reshape(len(texts), self.bins))

        # Salt by bin index so that bins filled with the same value collide independently.
        low_bits = hash_uint64(densified, np.arange(self.bins)).astype(np.uint8) & (
            2**self.bits - 1
        )
        shifts = np.arange(0, 8, self.bits, dtype=np.uint8)
        by_byte = low_bits.reshape(len(texts), self.bins // len(shifts), len(shifts))
        packed = np.bitwise_or.reduce(by_byte << shifts, axis=2)
        return pa.array([row.tobytes().hex() for row in packed], pa.string())

    @cached_property
    def _donors(self) -> np.ndarray:
        """Probe order shared by all documents: row ``n`` is each bin's source on attempt ``n``."""
        return np.argsort(
            hash_uint64(np.arange(self.bins**2)).reshape(self.bins, self.bins), axis=0
        )

    def _densify(self, min_hashes: np.ndarray) -> np.ndarray:
        """Fill each empty bin from the first non-empty bin in its random probe sequence."""
        densified = min_hashes.copy()
        is_empty = min_hashes == EMPTY_HASH
        rows, bins = np.nonzero(is_empty & ~is_empty.all(axis=1, keepdims=True))
        for source_bins in self._donors:
            if not len(rows):
                break
            densified[rows, bins] = source_hashes = min_hashes[rows, source_bins[bins]]
            still_empty = np.flatnonzero(source_hashes == EMPTY_HASH)
            rows, bins = rows[still_empty], bins[still_empty]
        return densified


def with_fingerprints(
    docs: DataFrame, layout: MinHashLayout = MinHashLayout()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's full ``text``, without a shuffle."""
    return docs.withColumn("fingerprint", layout.fingerprint(col("text")))
