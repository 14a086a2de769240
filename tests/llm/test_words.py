"""The counting that the operators share, against plain Python, on made-up texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tagtide.llm.frames import as_bytes, slice_by_size
from tagtide.llm.segments import DirectMappedCache, split_segments
from tagtide.llm.words import ShingleSets, Words, count_repeated_lines
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS

TEXTS = st.lists(
    st.none() | st.text("aAbé\x00 \n\t\u00a0", max_size=40), min_size=1, max_size=6
)
hypothesis_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def make_sliced_batch(texts: list[str | None]) -> pa.BinaryArray:
    """A slice of a larger array, as a task gets it."""
    return as_bytes(pa.array(["before", *texts, "after"], pa.string()))[1:-1]


@hypothesis_settings
@given(TEXTS)
@example(EDGE_CASE_TEXTS)
def test_word_counts(texts):
    words = Words.of(make_sliced_batch(texts))
    expected = [brute_force.base_counts(text) for text in texts]
    found = zip(
        words.counts,
        count_repeated_lines(make_sliced_batch(texts)),
        words.repeated_counts(3),
        strict=True,
    )
    assert list(found) == [(row[0], row[3], row[4]) for row in expected]
    split = [brute_force.words(text) for text in texts]
    assert words.distinct_counts().tolist() == [len(set(each)) for each in split]
    assert words.doubled_counts().tolist() == [
        sum(map(str.__eq__, each, each[1:])) for each in split
    ]


@hypothesis_settings
@given(TEXTS, st.integers(1, 5))
@example(EDGE_CASE_TEXTS, 3)
def test_shingle_sets_have_the_sizes_and_overlaps_of_the_real_ones(texts, width):
    sets = ShingleSets.of(make_sliced_batch(texts), width)
    expected = [brute_force.shingles(text, width) for text in texts]
    assert sets.sizes.tolist() == [len(each) for each in expected]
    for row, each in enumerate(expected):
        assert len(np.intersect1d(sets[0], sets[row])) == len(expected[0] & each)


def test_every_byte_of_a_long_word_counts():
    variants = ["x" * place + "y" + "x" * (40 - place) for place in range(41)] + [
        "x" * 41,
        "x" * 41 + "\x00",
    ]
    assert len(set(Words.of(make_sliced_batch(variants)).hashes)) == len(variants)


@hypothesis_settings
@given(TEXTS)
def test_segments_add_up_to_their_text(texts):
    assert [
        b"".join(parts).decode()
        for parts in split_segments(make_sliced_batch(texts)).to_pylist()
    ] == [t or "" for t in texts]


def test_a_memo_stays_right_through_collisions_and_resets():
    memo = DirectMappedCache(max_bytes=1500)
    computed = []

    def reverse(values: pa.BinaryArray) -> pa.BinaryArray:
        computed.append(len(values))
        return pc.binary_reverse(values)

    for start in (0, 0, 10, 100, 0, 200, 0):
        values = [b"%d." % number for number in range(start, start + 40)]
        assert memo.apply(reverse, pa.array(values)).to_pylist() == [
            value[::-1] for value in values
        ]
    assert 0 < computed[2] < computed[1] == 40 and computed.count(1) > 1


def test_slices_cover_all_rows_and_end_after_a_huge_one():
    assert list(slice_by_size(np.array([4, 4, 4, 99, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(slice_by_size(np.zeros(0, int), 10)) == []
