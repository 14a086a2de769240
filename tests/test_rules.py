"""Compare association rules with a brute-force reference implementation."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tagtide.operators import cooccurrence
from tests.support import (
    assert_rows_equal,
    records,
    measure_job_shuffle_bytes,
    measure_shuffle_bytes,
)


def make_edge_case_tag_lists() -> list[list | None]:
    """Build lists of varying length, edge cases, and an itemset frequent only across short and long lists combined."""
    rng = random.Random(6)
    tags = [f"tag{i}" for i in range(25)]
    random_lists = [rng.sample(tags, length) for length in range(15)] * 2
    shared_itemset_lists = [
        ["x", "y", "z"],
        ["z", "rare", "y", "x"],
        ["x", "y", "z", *tags, *(f"own{i}" for i in range(20))],
    ]
    edge_cases = [
        ["𠁔", "ｚ", None, "ｚ", ""],
        ["same"] * 12 + [" "],
        ["alone", "alone"],
        [None, None],
        [],
        None,
    ]
    return random_lists + shared_itemset_lists + edge_cases * 3


def compute_association_rules(tag_lists: list[list | None]) -> list[tuple]:
    transactions = [sorted(set(tags or ()) - {None}) for tags in tag_lists]
    support_counts = Counter(
        itemset
        for tags in transactions
        for size in (1, 2, 3)
        for itemset in combinations(tags, size)
    )
    rules = []
    for itemset, support in support_counts.items():
        for consequent in itemset:
            antecedent = tuple(tag for tag in itemset if tag != consequent)
            if antecedent and support >= 3:
                rules.append(
                    (
                        antecedent[0],
                        antecedent[-1],
                        consequent,
                        support,
                        support / support_counts[antecedent],
                    )
                )
    return rules


def test_rules_sum_support_across_short_and_long_lists(spark, both_join_paths):
    tag_lists = make_edge_case_tag_lists()
    assert ("x", "y", "z", 3, 1.0) in compute_association_rules(tag_lists)
    assert_rows_equal(
        cooccurrence.rules(records(spark, [(None, tags) for tags in tag_lists])),
        compute_association_rules(tag_lists),
    )


def test_rules_are_exact_when_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.pmod(F.hash(*columns), F.lit(200))
    )
    tag_lists = make_edge_case_tag_lists()
    assert_rows_equal(
        cooccurrence.rules(records(spark, [(None, tags) for tags in tag_lists])),
        compute_association_rules(tag_lists),
    )


def test_records_without_tags_produce_no_rules(spark):
    assert (
        cooccurrence.rules(
            records(spark, [(None, None), (0, []), (0, [None, None])])
        ).collect()
        == []
    )


def test_short_lists_are_not_shuffled(spark):
    df = records(
        spark,
        [(None, ["snow", "ice", f"town{i % 5}", f"rare{i // 2}"]) for i in range(4000)],
    ).coalesce(2)
    assert measure_job_shuffle_bytes(
        lambda: cooccurrence.rules(df)
    ) < 0.5 * measure_shuffle_bytes(df.repartition(8))
