"""Test source mixing on synthetic documents."""

import math
import random
from collections import Counter

import pytest

from tagtide.llm.mixing import plan_mix
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_unchanged,
    documents,
    with_colliding_columns,
)
from tests.support import frame, get_executed_plan, collect_tuples

# Sorted by code point: U+FF5E comes before U+1F600, unlike in UTF-16 order.
SOURCES = {"": 40, "B": 900, "a": 300, "～": 130, "😀": 600, None: 200}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    sources = [source for source, count in SOURCES.items() for _ in range(count)]
    return [
        (doc_id, "w " * rng.randrange(40), None, source)
        for doc_id, source in enumerate(sources)
    ]


def test_sampled_sizes_approximate_capped_targets(spark, rows, both_join_paths):
    docs = frame(spark, rows, DOCUMENTS_SCHEMA)
    mix = plan_mix(docs, (5, 2, 1))
    allocations = mix.allotments().collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(text.split())
    targets = brute_force.mix_targets(
        sizes, dict(zip(SOURCES, (5, 2, 1) * 2, strict=True)), 3
    )
    assert targets[""] == 3 * sizes[""] and len(allocations) == len(rows)
    for row in allocations:
        rate = targets[row.source] / sizes[row.source]
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.copies in (math.floor(rate), math.ceil(rate))
            and row.taken == row.copies * row.size
        )
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.02)
    assert Counter(collect_tuples(mix.apply(docs))) == +Counter(
        {rows[row.doc_id]: row.copies for row in allocations}
    )


def test_sampling_is_independent_of_partitioning(spark, rows):
    def collect_sample(input_rows: list, partitions: int) -> list[tuple]:
        mix = plan_mix(
            frame(spark, input_rows, DOCUMENTS_SCHEMA).repartition(partitions),
            {"B": 1},
            share=0.1,
            seeds=[7],
        )
        return sorted(
            collect_tuples(
                mix.allotments().where("copies > 0").select("doc_id", "source")
            )
        )

    sample = collect_sample(rows, 1)
    assert sample == collect_sample(rows[::-1], 5) and {
        source for _, source in sample
    } == {"B"}
    assert len(sample) == pytest.approx(0.1 * len(rows), rel=0.2)


def test_handles_edge_case_rows(spark):
    edge_cases = [(n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "a b", None, "odd")
    ] * 2
    docs = with_colliding_columns(
        frame(
            spark,
            [*edge_cases, edge_cases[3], (99, " ", None, "wordless")],
            DOCUMENTS_SCHEMA,
        ),
        "target",
    )
    mix = plan_mix(docs, {"odd": 1, "wordless": 9, None: 1}, share=2.0)
    expected = [
        (doc_id, len(brute_force.words(text)), 2)
        for doc_id, text, _, _ in [*edge_cases, edge_cases[3]]
    ] + [(99, 0, 0)]
    assert Counter(
        collect_tuples(mix.allotments().select("doc_id", "size", "copies"))
    ) == Counter(expected)
    mixed_df = mix.apply(docs)
    assert mixed_df.columns == docs.columns and len(
        assert_colliding_columns_unchanged(mixed_df)
    ) == 2 * (len(edge_cases) + 1)
    assert not any(
        node in get_executed_plan(mixed_df)
        for node in ("Python", "Arrow", "hashpartitioning")
    )


def test_empty_table_produces_empty_mix(spark):
    mix = plan_mix(documents(spark, []), (1,))
    assert (
        mix.allotments().collect()
        == mix.apply(documents(spark, ["unplanned"])).collect()
        == []
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(documents(spark, []), (1, -1))
