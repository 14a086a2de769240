"""Jaccard similarity criteria and per-task comparison of bounded groups of documents."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tagtide.llm.arrays import (
    counts_to_offsets,
    pack_matrix,
    concat_ranges,
    row_sums,
    unpack_matrix,
)
from tagtide.llm.frames import SLICE_BYTES, Batches, as_bytes, slice_by_size
from tagtide.llm.words import ShingleSets

# A group either has only PEER rows, compared pairwise, or each GUEST row is compared with every HOST row.
PEER, GUEST, HOST = 0, 1, 2

# Prune pairs estimated this many standard deviations below the threshold (false negative rate of about 1e-6).
_MARGIN_SIGMAS = 5


class Sketcher(Protocol):
    """Sketches a set as `slots` values. Two sets match in a slot with probability near their Jaccard similarity."""

    slots: int
    dtype: str

    def sketch(self, sets: ShingleSets) -> np.ndarray:
        """Return a matrix with one sketch row per set."""

    def estimate(
        self, sketch: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray | int]:
        """Return one set's estimated similarity to each of `others`, and the number of slots the estimates use."""


@dataclass(frozen=True)
class Similarity:
    """Matches two documents if the Jaccard similarity of their shingle sets is at least `percent` / 100."""

    sketcher: Sketcher
    shingle_words: int = 5
    percent: int = 80
    max_miss: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be above 0 and at most 100 percent"
            )

    @property
    def band_slots(self) -> int:
        """The largest LSH band width whose false negative rate at the threshold is at most `max_miss`, else 1."""
        slots = self.sketcher.slots
        threshold = self.percent / 100
        valid_widths = (
            width
            for width in range(1, slots + 1)
            if (1 - threshold**width) ** (slots // width) <= self.max_miss
        )
        return max(valid_widths, default=1)

    def summarise(self, texts: pa.BinaryArray) -> list[Any]:
        """Return the size, 128-bit digest and sketch of each text's shingle set."""
        sets = ShingleSets.of(texts, self.shingle_words)
        digests = [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
        return [sets.sizes, digests, pack_matrix(self.sketcher.sketch(sets))]

    def holders(self, batches: Batches) -> Iterator[list[np.ndarray]]:
        """For each slice of (doc_id, text) rows, yield the distinct shingles and the min and max doc_id of each."""
        for batch in batches:
            sorted_batch = batch.sort_by("doc_id")
            texts = as_bytes(sorted_batch["text"])
            for chunk in slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
                sets = ShingleSets.of(texts[chunk], self.shingle_words)
                order = np.argsort(sets.hashes, kind="stable")
                shingles = sets.hashes[order]
                doc_ids = np.repeat(
                    sorted_batch["doc_id"][chunk].to_numpy(), sets.sizes
                )[order]
                distinct, starts, counts = np.unique(
                    shingles, return_index=True, return_counts=True
                )
                yield [
                    distinct.view(np.int64),
                    doc_ids[starts],
                    doc_ids[starts + counts - 1],
                ]

    def screen(self, batch: pa.RecordBatch, group_offsets: np.ndarray) -> list[Any]:
        """Compare sketches and assign candidate matches to verification groups, keyed by `home`.

        Returns (home, role, doc_id, label, n_shingles). A document gets one row per group that contains
        a candidate match, rather than one row per candidate.
        """
        sketches = self._sketches(batch)
        sizes = batch["n_shingles"].to_numpy()
        labels = batch["label"].to_numpy()
        group_keys = batch["home"].to_numpy()
        is_target = np.zeros(len(batch), bool)
        probe_rows = []
        target_keys = []
        for row, others in _candidate_pairs(batch["role"].to_numpy(), group_offsets):
            eligible_rows = others[
                (labels[others] != labels[row])
                & (group_keys[others] != group_keys[row])
            ]
            candidates = self._likely(sketches, sizes, row, eligible_rows)
            is_target[candidates] = True
            for group_key in set(group_keys[candidates].tolist()):
                probe_rows.append(row)
                target_keys.append(group_key)
        target_rows = np.flatnonzero(is_target).tolist()
        docs = batch.select(["doc_id", "label", "n_shingles"]).take(
            pa.array(probe_rows + target_rows, pa.int64())
        )
        return [
            target_keys + group_keys[target_rows].tolist(),
            [GUEST] * len(probe_rows) + [HOST] * len(target_rows),
            *docs.columns,
        ]

    def confirm(self, batch: pa.RecordBatch, group_offsets: np.ndarray) -> list[Any]:
        """Verify candidate pairs by exact Jaccard similarity and return (a, b) edges between component labels.

        Documents already in the same component are not compared, so a group produces fewer edges than rows.
        """
        sets = ShingleSets.of(as_bytes(batch["text"]), self.shingle_words)
        sketches = self._sketches(batch)
        sizes = sets.sizes
        labels = batch["label"].to_numpy().copy()
        edges: list[tuple[int, int]] = []
        for row, others in _candidate_pairs(batch["role"].to_numpy(), group_offsets):
            candidates = self._likely(
                sketches, sizes, row, others[labels[others] != labels[row]]
            )
            if len(candidates):
                overlap = _intersection_sizes(sets, row, candidates)
                matched_labels = labels[
                    candidates[
                        100 * overlap
                        >= self.percent * (sizes[row] + sizes[candidates] - overlap)
                    ]
                ]
                for label in set(matched_labels.tolist()):
                    edges.append((labels[row], label))
                    labels[labels == label] = labels[row]
        return list(np.array(edges, np.int64).reshape(-1, 2).T)

    def _sketches(self, batch: pa.RecordBatch) -> np.ndarray:
        return unpack_matrix(batch["sketch"], self.sketcher.dtype, self.sketcher.slots)

    def _likely(
        self, sketches: np.ndarray, sizes: np.ndarray, row: int, others: np.ndarray
    ) -> np.ndarray:
        """Return the indices in `others` that pass both the set size filter and the sketch similarity filter."""
        size, threshold = sizes[row], self.percent / 100
        others = others[
            100 * np.minimum(size, sizes[others])
            >= self.percent * np.maximum(size, sizes[others])
        ]
        if not len(others):
            return others
        estimates, slots = self.sketcher.estimate(
            sketches[row], size, sketches[others], sizes[others]
        )
        return others[
            estimates
            >= threshold - _MARGIN_SIGMAS * np.sqrt(threshold * (1 - threshold) / slots)
        ]


def _candidate_pairs(
    roles: np.ndarray, group_offsets: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Within each group, pair each PEER row with all subsequent rows and each GUEST row with all HOST rows."""
    for start, end in pairwise(group_offsets.tolist()):
        target_rows = start + np.flatnonzero(roles[start:end] == HOST)
        for row in range(start, end):
            others = np.arange(row + 1, end) if roles[row] == PEER else target_rows
            if roles[row] != HOST and len(others):
                yield row, others


def _intersection_sizes(sets: ShingleSets, row: int, others: np.ndarray) -> np.ndarray:
    """Return the intersection size of the set at `row` with each set indexed by `others`."""
    hashes, starts = sets[row], sets.bounds[others]
    sizes = sets.bounds[others + 1] - starts
    other_hashes = sets.hashes[concat_ranges(starts, sizes)]
    return row_sums(
        hashes.take(np.searchsorted(hashes, other_hashes), mode="clip") == other_hashes,
        counts_to_offsets(sizes),
    )
