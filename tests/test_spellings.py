"""Compare spelling normalization and typo detection with a brute-force pairwise reference implementation."""

import random
import unicodedata
from collections import Counter, defaultdict
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from tagtide.functions.event_time import DAY_MS
from tagtide.operators import spellings
from tagtide.operators.trends import total_counts
from tests.support import (
    assert_rows_equal,
    captured,
    get_executed_plan,
    records,
    measure_job_shuffle_bytes,
    measure_shuffle_bytes,
    ms_to_utc,
)


@pytest.fixture(params=["captured", "awkward"])
def tags(request, data_dir) -> list[str | None]:
    if request.param == "captured":
        return [
            tag
            for row in captured(data_dir, "archive_records")
            for tag in row["hashtags"] or ()
        ]
    request.getfixturevalue("as_if_large")
    rng = random.Random(5)
    # A small alphabet puts nearly every tag one edit from another, including edits to repeated characters.
    similar_tags = [
        "".join(rng.choices("aA𠁔b", k=rng.randint(4, 7))) for _ in range(500)
    ]
    variants = [
        "Été",
        "été",
        "été",
        "ＥＴＥ",
        "ete",
        " ete",
        "ΟΔΟΣ",
        "οδος",
        "İ",
        "",
        None,
    ]
    return (
        similar_tags
        + similar_tags[:30] * 4
        + similar_tags[:8] * 30
        + variants
        + variants[1:4]
    )


def is_one_edit_apart(tag: str, other: str) -> bool:
    shorter, longer = sorted((tag, other), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def group_by_normalized_tag(tags: list[str | None]) -> dict[str, Counter]:
    groups = defaultdict(Counter)
    for tag in tags:
        if tag is not None:
            groups[unicodedata.normalize("NFKC", tag).lower()][tag] += 1
    return groups


def sort_by_count_desc(counts: dict[str, int]) -> list[tuple[str, int]]:
    return sorted(counts.items(), key=lambda item: (-item[1], item[0]))


def find_typos(counts: dict[str, int], min_length: int = 5) -> list[tuple]:
    candidates = sort_by_count_desc(
        {tag: count for tag, count in counts.items() if len(tag) >= min_length}
    )
    typos = []
    for tag, count in candidates:
        for candidate, candidate_count in candidates:
            if candidate_count < 5 * count:
                break
            if abs(len(tag) - len(candidate)) <= 1 and is_one_edit_apart(
                tag, candidate
            ):
                typos.append((tag, count, candidate, candidate_count))
                break
    return typos


def test_preferred_spellings(spark, tags):
    groups = group_by_normalized_tag(tags)
    expected = [
        (
            tag,
            count,
            normalized,
            group.total(),
            min((-freq, spelling) for spelling, freq in group.items())[1],
        )
        for normalized, group in groups.items()
        for tag, count in group.items()
    ]
    assert_rows_equal(
        spellings.preferred_spellings(records(spark, [(None, [tag]) for tag in tags])),
        expected,
    )


def test_case_insensitive_counts_use_one_shuffle(spark, tags):
    counts_df = total_counts(
        records(spark, [(None, tags), (0, tags), (0, []), (0, None)]), caseless=True
    )
    assert get_executed_plan(counts_df).count("Exchange") == 1
    assert_rows_equal(
        counts_df, Counter(tag.lower() for tag in tags * 2 if tag is not None).items()
    )


def test_misspellings(spark, tags):
    expected = find_typos(Counter(tag.lower() for tag in tags if tag is not None))
    assert expected
    assert_rows_equal(
        spellings.misspellings(records(spark, [(None, [tag]) for tag in tags])),
        expected,
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_single_edits_are_detected_at_any_position_and_tag_length(
    spark, monkeypatch, crowded
):
    monkeypatch.setattr(spellings, "is_crowded", lambda *_: F.lit(crowded))
    frequent_tags = [
        "".join(chr(0x20000 + 16 * length + i) for i in range(length))
        for length in range(10)
    ]
    edited_tags = [
        tag[:i] + inserted + tag[i + num_deleted :]
        for tag in frequent_tags
        for i in range(len(tag) + 1)
        for inserted, num_deleted in (("X", 0), ("x", 1), ("", 1))
    ]
    df = records(
        spark,
        [(0, frequent_tags)] * 20
        + [(None, edited_tags), (0, None), (0, []), (0, [None])],
    )
    expected = find_typos(
        Counter(tag.lower() for tag in frequent_tags * 20 + edited_tags), min_length=0
    )
    assert {row[0] for row in expected} == {tag.lower() for tag in edited_tags} - set(
        frequent_tags
    )
    assert_rows_equal(spellings.misspellings(df, min_length=0), expected)


def test_edit_patterns_are_not_shuffled(spark):
    rng = random.Random(7)
    tags = ["".join(rng.choices(ascii_lowercase, k=15)) for _ in range(1000)]
    baseline_bytes = measure_shuffle_bytes(
        records(spark, [(None, [tag]) for tag in tags]).repartition(8)
    )
    df = records(spark, [(None, [tag] * 5) for tag in tags] + [(None, [tags[0][1:]])])
    assert (
        measure_job_shuffle_bytes(lambda: spellings.misspellings(df))
        < 6 * baseline_bytes
    )


def test_corrected_trend_lists(spark, tags):
    groups = group_by_normalized_tag(tags)
    corrections = {
        typo[0]: typo[2]
        for typo in find_typos(
            {normalized: group.total() for normalized, group in groups.items()}
        )
    }
    canonical_by_tag = {}
    for normalized, group in groups.items():
        while normalized in corrections:
            normalized = corrections[normalized]
        canonical_by_tag |= dict.fromkeys(
            group, sort_by_count_desc(groups[normalized])[0][0]
        )

    rows = [(i % 3 * DAY_MS, [tag]) for i, tag in enumerate(tags)]
    expected = []
    for day in range(3):
        day_tags = [tag for tag in tags[day::3] if tag is not None]
        for rank, (canonical, count) in enumerate(
            sort_by_count_desc(Counter(map(canonical_by_tag.get, day_tags)))[:10],
            start=1,
        ):
            raw_tags = [tag for tag in day_tags if canonical_by_tag[tag] == canonical]
            expected.append(
                (
                    ms_to_utc(day * DAY_MS),
                    canonical,
                    count,
                    len(set(raw_tags)),
                    count - raw_tags.count(canonical),
                    rank,
                )
            )
    assert_rows_equal(spellings.corrected_trend_lists(records(spark, rows)), expected)
