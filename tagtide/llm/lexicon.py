"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored in a memory-mapped file.

Each arc consumes one byte or the end-of-word marker and emits the ids common to all words that pass
through it. Because ids are emitted as early as possible, states that map the same suffixes to the same
ids are identical and stored once, so words share both prefixes and suffixes.

The file is an array of little-endian 32-bit integers: the start state, the arc count, the arc keys
(state * 257 + label, ascending), their target states, their output offsets, and the outputs.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa

from tagtide.llm.arrays import counts_to_offsets, concat_lists, pack_lists, unpack_bytes

_END_OF_WORD, _LABELS = 256, 257
_INT32 = np.dtype("<i4")

_Ids = tuple[int, ...]
_Arc = tuple[int, _Ids, int]


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialise the minimal transducer mapping words to token ids. Words are expected to be short."""
    states: dict[tuple[_Arc, ...], int] = {(): 0}

    def build_state(words: list[tuple[bytes, _Ids]], depth: int, n_emitted: int) -> int:
        """Return the state for the words' shared `depth`-byte prefix, with `n_emitted` ids already emitted."""
        arcs = []
        for label, group in groupby(
            words,
            lambda entry: entry[0][depth] if depth < len(entry[0]) else _END_OF_WORD,
        ):
            arc_words = list(group)
            prefix = _common_prefix([ids for _, ids in arc_words])
            target = (
                0
                if label == _END_OF_WORD
                else build_state(arc_words, depth + 1, len(prefix))
            )
            arcs.append((label, prefix[n_emitted:], target))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    start = build_state(
        sorted((word, tuple(ids)) for word, ids in entries.items()), 0, 0
    )
    keys = [
        state * _LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    outputs = [output for arcs in states for _, output, _ in arcs]
    targets = [target for arcs in states for _, _, target in arcs]
    offsets = counts_to_offsets([len(output) for output in outputs]).tolist()
    return np.array(
        [start, len(keys), *keys, *targets, *offsets, *chain(*outputs)], _INT32
    ).tobytes()


def _common_prefix(sequences: list[_Ids]) -> _Ids:
    prefix = min(sequences)
    max_sequence = max(sequences)
    while max_sequence[: len(prefix)] != prefix:
        prefix = prefix[:-1]
    return prefix


class Lexicon:
    """A compiled, memory-mapped lexicon. Processes on a machine that open the same file share its pages."""

    def __init__(self, path: str) -> None:
        data = np.asarray(np.memmap(path, _INT32, mode="r"))
        self._start, self.arcs = data[:2].tolist()
        self._keys, self._targets, offsets, ids = np.split(
            data[2:], [self.arcs, 2 * self.arcs, 3 * self.arcs + 1]
        )
        self._outputs = pack_lists(ids, offsets)

    def lookup(self, words: pa.BinaryArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the known words and their token ids. Traversal is vectorised across all words."""
        data, offsets = unpack_bytes(words)
        labels = np.insert(data.astype(np.int32), offsets[1:], _END_OF_WORD)
        path_lengths = np.diff(offsets) + 1
        path_arcs = np.full(len(labels), -1)
        position = counts_to_offsets(path_lengths)[:-1]
        state = np.full(len(words), self._start, np.int32)
        while len(position) and self.arcs:
            key = state * _LABELS + labels[position]
            arc = np.minimum(np.searchsorted(self._keys, key), self.arcs - 1)
            exists = self._keys[arc] == key
            path_arcs[position[exists]] = arc[exists]
            active = exists & (labels[position] != _END_OF_WORD)
            position = position[active] + 1
            state = self._targets[arc[active]]
        known = path_arcs[counts_to_offsets(path_lengths)[1:] - 1] >= 0
        return known, concat_lists(
            self._outputs.take(path_arcs[np.repeat(known, path_lengths)]),
            counts_to_offsets(path_lengths[known]),
        )
