"""MinHash fingerprints: the minimum shingle hash of a text under each of many hash permutations.

The fraction of matching slots in two fingerprints approximates the Jaccard similarity of their texts.
Fingerprints depend only on the text and the parameters, so they can be stored and compared across runs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagtide.llm.arrays import pack_matrix, splitmix64
from tagtide.llm.frames import SLICE_BYTES, map_texts
from tagtide.llm.linking import find_similarity_components
from tagtide.llm.similarity import Similarity
from tagtide.llm.words import ShingleSets

# Number of shingles permuted per block, chosen so that the hash matrix fits in the CPU cache.
_BLOCK_SHINGLES = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash based on multiply-shift hashing, a universal hash family.

    Permutation i is x -> a[i] * x + b[i] modulo 2^64 with a[i] odd. Each slot keeps the top 32 bits of the minimum.
    """

    slots: int = 128
    seed: int = 0
    dtype: ClassVar[str] = "<u4"

    @cached_property
    def coefficients(self) -> tuple[np.ndarray, np.ndarray]:
        random_values = splitmix64(
            np.arange(2 * self.slots, dtype=np.uint64)
            + splitmix64(np.array([self.seed]))
        )
        return random_values[::2] | np.uint64(1), random_values[1::2].copy()

    def sketch(self, shingle_sets: ShingleSets) -> np.ndarray:
        multipliers, increments = self.coefficients
        min_hashes = np.full((len(shingle_sets), self.slots), np.iinfo(np.uint64).max)
        for row, (start, end) in zip(
            min_hashes, pairwise(shingle_sets.bounds.tolist())
        ):
            for block_start in range(start, end, _BLOCK_SHINGLES):
                permuted = (
                    shingle_sets.hashes[
                        block_start : min(block_start + _BLOCK_SHINGLES, end), None
                    ]
                    * multipliers
                )
                permuted += increments
                np.minimum(row, permuted.min(axis=0), out=row)
        return (min_hashes >> np.uint64(32)).astype(self.dtype)

    def estimate(
        self, sketch: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, int]:
        return estimate_jaccard(sketch, others), self.slots


def estimate_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity as the fraction of matching fingerprint slots."""
    return (left == right).mean(axis=-1)


def fingerprint(
    docs: DataFrame,
    against: Sequence[str] = (),
    shingle_words: int = 5,
    minhash: MinHash = MinHash(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append a binary `fingerprint` of the full `text` to the columns in `keep` (default: all), without a shuffle.

    Each text column X in `against` adds `X_fingerprint` and `X_likeness`, its estimated similarity to `text` (0 to 1).

    Ignores ASCII case and whitespace differences. All texts with no words, including nulls, share one
    fingerprint that matches no other. Rows are processed independently, and duplicates are preserved.
    """

    def compute_fingerprints(*columns: pa.BinaryArray) -> list[Any]:
        encoded_texts = pa.concat_arrays(columns).dictionary_encode()
        sketches = minhash.sketch(
            ShingleSets.of(encoded_texts.dictionary, shingle_words)
        )
        reference, *others = sketches[encoded_texts.indices.to_numpy()].reshape(
            len(columns), -1, minhash.slots
        )
        return [
            *map(pack_matrix, [reference, *others]),
            *(estimate_jaccard(reference, other) for other in others),
        ]

    result_fields = [
        "fingerprint binary",
        *(f"`{name}_fingerprint` binary" for name in against),
        *(f"`{name}_likeness` double" for name in against),
    ]
    text_cols = ["text", *against]
    return map_texts(
        docs,
        compute_fingerprints,
        ", ".join(result_fields),
        text_cols,
        keep,
        SLICE_BYTES * len(text_cols),
    )


def find_minhash_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_percent: int = 80,
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Group similar documents by joining on LSH bands and verifying candidate pairs with exact Jaccard similarity.

    See `linking.find_similarity_components` for the output and edge-case handling.
    """
    return find_similarity_components(
        docs, Similarity(minhash, shingle_words, threshold_percent)
    )
