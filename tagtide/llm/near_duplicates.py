"""Near-duplicate removal with HyperMinHash (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

Each shingle is hashed once into a bucket, and each bucket stores its minimum hash as a compact float: the
leading-zero count and the mantissa bits after the first set bit. A 256-bucket sketch takes 512 bytes and one
pass over the shingles. Candidates are found by LSH banding of the registers, filtered by the collision-corrected
Jaccard estimate, and verified against the full shingle sets (see `linking`).
"""

from functools import cache

import numpy as np
from pyspark.sql import DataFrame

from tagtide.llm.arrays import row_indices, splitmix64
from tagtide.llm.linking import drop_similar_docs, find_similarity_components
from tagtide.llm.similarity import Similarity
from tagtide.llm.words import ShingleSets

BUCKET_BITS, ZERO_BITS, MANTISSA_BITS = 8, 5, 10
# The top bit of a register marks a bucket that was originally empty.
DENSIFIED_FLAG = 1 << (ZERO_BITS + MANTISSA_BITS)

_MAX_ZEROS = (1 << ZERO_BITS) - 1
_FLOAT_BITS = 53


class HyperMinHash:
    slots = 1 << BUCKET_BITS
    dtype = "<u2"

    def sketch(self, sets: ShingleSets) -> np.ndarray:
        """Sketch each shingle set. Its hashes are sorted, so the first in each bucket is the minimum."""
        cells = row_indices(sets.bounds) * self.slots + (
            sets.hashes >> np.uint64(64 - BUCKET_BITS)
        ).astype(np.int64)
        min_indices = np.flatnonzero(np.diff(cells, prepend=-1))
        remaining_bits = (
            sets.hashes[min_indices]
            << np.uint64(BUCKET_BITS)
            >> np.uint64(64 - _FLOAT_BITS)
        )
        fraction, exponent = np.frexp(remaining_bits.astype(np.float64))
        leading_zeros = np.minimum(_FLOAT_BITS - exponent, _MAX_ZEROS)
        mantissa = (fraction * (2 << MANTISSA_BITS)).astype(np.int32) & (
            (1 << MANTISSA_BITS) - 1
        )
        registers = np.full(len(sets) * self.slots, DENSIFIED_FLAG, self.dtype)
        registers[cells[min_indices]] = leading_zeros << MANTISSA_BITS | mantissa
        return self._densified(registers.reshape(-1, self.slots))

    def _densified(self, registers: np.ndarray) -> np.ndarray:
        """Fill each empty bucket from the first non-empty one in its own fixed random probe sequence.

        Otherwise all short texts would collide on their empty bands. Densified registers have the same collision
        probability as the others (Shrivastava, "Optimal densification for fast and accurate minwise hashing").
        """
        filled = registers < DENSIFIED_FLAG
        rows, empty = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
        for probe in _densification_order(self.slots):
            if not len(rows):
                break
            source_buckets = probe[empty]
            found = filled[rows, source_buckets]
            registers[rows[found], empty[found]] = (
                registers[rows[found], source_buckets[found]] | DENSIFIED_FLAG
            )
            rows, empty = rows[~found], empty[~found]
        return registers

    def estimate(
        self,
        sketch: np.ndarray,
        size: int,
        other_sketches: np.ndarray,
        other_sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return collision-corrected Jaccard estimates and the number of buckets filled by either set."""
        filled = sketch < DENSIFIED_FLAG
        n_matches = ((other_sketches == sketch) & filled).sum(axis=1)
        n_filled = ((other_sketches < DENSIFIED_FLAG) | filled).sum(axis=1)
        expected_collisions = (
            self.slots
            * (self._zero_chances(other_sizes) @ self._zero_chances(size))
            / (1 << MANTISSA_BITS)
        )
        return (n_matches - expected_collisions) / np.maximum(
            n_filled - expected_collisions, 1
        ), n_filled

    def _zero_chances(self, sizes: np.ndarray | int) -> np.ndarray:
        """Return the distribution of the leading-zero count of a bucket's minimum hash, for each set size."""
        prob_none_below = np.exp(
            np.multiply.outer(
                sizes, np.log1p(-(0.5 ** np.arange(_MAX_ZEROS + 2)) / self.slots)
            )
        )
        return np.diff(prob_none_below)


@cache
def _densification_order(slots: int) -> np.ndarray:
    """Return the probe sequences for densification, where row k holds each bucket's k-th probe."""
    return splitmix64(np.arange(slots * slots)).reshape(slots, slots).argsort(axis=0)


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept), linking documents with Jaccard similarity of at least `percent`.

    `component_id` is the minimum id in the connected component, and `kept` marks the document with that id.
    Null texts and texts without words have no shingles or edges. Texts shorter than a shingle have one
    shingle. Rows are deduplicated by id, keeping the text that sorts last. Rows with a null id
    are never matched and always kept. Empty input returns an empty result.
    """
    return find_similarity_components(
        docs, Similarity(HyperMinHash(), shingle_words, percent)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return one row, with all columns, for each document kept by `near_duplicate_classes`."""
    return drop_similar_docs(docs, Similarity(HyperMinHash(), shingle_words, percent))
