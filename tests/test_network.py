"""Compare the graph operators with in-memory reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from tagtide import schemas
from tagtide.operators import network
from tagtide.operators.posts import resolve_threads
from tests.support import (
    assert_rows_equal,
    captured,
    frame,
    post,
    records,
    collect_tuples,
)


def make_edge_case_tag_lists() -> list[list | None]:
    """Build a shuffled path, star, equal-weight ring, isolated high-weight edge, bridged cliques and edge-case rows."""
    path = [f"path{i:03d}" for i in range(120)]
    random.Random(4).shuffle(path)
    ring = [f"ring{i}" for i in (0, 1, 2, 3, 4, 5, 0)]
    return [
        *map(list, pairwise(path)),
        *map(list, pairwise(ring)),
        *(["star", f"ray{i}"] for i in range(200)),
        *[["heavy", "pair"]] * 5000,
        *[["a1", "a2", "a3", "a4"], ["b1", "b2", "b3", "b4"]] * 5,
        *[["a1", "a2"], ["a3", "a4"], ["a4", "b1"]],
        *[["𠁔", "ｚ", None, "ｚ"], ["", " "], ["alone", "alone"], [None], [], None],
    ]


@pytest.fixture(params=["captured", "awkward"])
def lists(request, data_dir) -> list[list | None]:
    if request.param == "captured":
        return [row["hashtags"] for row in captured(data_dir, "archive_records")]
    request.getfixturevalue("as_if_large")
    return make_edge_case_tag_lists()


def build_adjacency(tag_lists: list) -> dict[str, Counter]:
    adjacency = defaultdict(Counter)
    for tags in tag_lists:
        for a, b in combinations(set(tags or ()) - {None}, 2):
            adjacency[a][b] += 1
            adjacency[b][a] += 1
    return dict(adjacency)


def find_connected_components(tags, edges) -> dict[str, str]:
    """Map each tag to the lexicographically smallest tag in its connected component, using union-find."""
    parent = {tag: tag for tag in tags}

    def find_root(tag: str) -> str:
        while parent[tag] != tag:
            tag = parent[tag]
        return tag

    for a, b in edges:
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parent[max_root] = parent[a] = parent[b] = min_root
    return {tag: find_root(tag) for tag in tags}


def modularity(adjacency: dict[str, Counter], labels: dict[str, str]) -> float:
    strength, internal_weight = Counter(), 0
    for tag, neighbours in adjacency.items():
        strength[labels[tag]] += neighbours.total()
        internal_weight += sum(
            weight
            for neighbour, weight in neighbours.items()
            if labels[neighbour] == labels[tag]
        )
    return internal_weight / strength.total() - sum(
        (value / strength.total()) ** 2 for value in strength.values()
    )


def test_connected_components_match_reference(spark, lists):
    tags = {tag for tag_list in lists for tag in tag_list or ()} - {None}
    roots = find_connected_components(
        tags,
        (
            (a, b)
            for a, neighbours in build_adjacency(lists).items()
            for b in neighbours
        ),
    )
    sizes = Counter(roots.values())
    result_df = network.components(
        records(spark, [(None, tag_list) for tag_list in lists])
    )
    assert_rows_equal(
        result_df, [(tag, root, sizes[root]) for tag, root in roots.items()]
    )


def test_pagerank_is_within_one_percent_for_every_tag(spark, lists):
    adjacency = build_adjacency(lists)
    strength = {tag: neighbours.total() for tag, neighbours in adjacency.items()}
    expected = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(120):
        expected = {
            tag: 0.15 / len(adjacency)
            + 0.85
            * sum(
                expected[src] * weight / strength[src]
                for src, weight in neighbours.items()
            )
            for tag, neighbours in adjacency.items()
        }
    result = collect_tuples(
        network.pagerank(records(spark, [(None, tags) for tags in lists]))
    )
    assert sorted(row[:2] for row in result) == sorted(strength.items())
    assert max(abs(score / expected[tag] - 1) for tag, _, score in result) < 0.01


def test_communities_are_connected_and_exceed_baseline_modularity(spark, lists):
    adjacency = build_adjacency(lists)
    result = network.communities(
        records(spark, [(None, tags) for tags in lists])
    ).toArrow()
    labels = {tag: label for tag, _, label, _ in collect_tuples(result)}
    internal_edges = (
        (a, b)
        for a, neighbours in adjacency.items()
        for b in neighbours
        if labels[a] == labels[b]
    )
    roots = find_connected_components(adjacency, internal_edges)
    sizes = Counter(labels.values())
    assert_rows_equal(
        result,
        [
            (tag, adjacency[tag].total(), root, sizes[root])
            for tag, root in roots.items()
        ],
    )

    max_weight_edges = (
        (tag, min(neighbours, key=lambda dst: (-neighbours[dst], dst)))
        for tag, neighbours in adjacency.items()
    )
    assert modularity(adjacency, labels) > modularity(
        adjacency, find_connected_components(adjacency, max_weight_edges)
    )


def test_resolve_threads_handles_deep_chains_and_cycles(spark, both_join_paths):
    chain = [
        post(0, ["b", None, "a", "b"]),
        *(post(depth, ["own"], reply_to=depth - 1) for depth in range(1, 131)),
    ]
    cycles = {
        200: 200,
        201: 200,
        210: 211,
        211: 212,
        212: 210,
        213: 212,
        220: 221,
        221: 220,
    }
    orphans = [post(300, None, reply_to=999), post(301, ["own"], None, reply_to=300)]
    rows = (
        chain
        + chain[5:9]
        + orphans
        + [post(post_id, ["x"], reply_to=parent) for post_id, parent in cycles.items()]
    )
    expected = [
        *((depth, 0, depth, ["a", "b"]) for depth in range(131)),
        *((post_id, None, None, None) for post_id in cycles),
        *[(300, 300, 0, []), (301, 300, 1, [])],
    ]
    assert_rows_equal(resolve_threads(frame(spark, rows, schemas.POSTS)), expected)
