"""Algorithms on the tag co-occurrence graph, where edge weight is the number of records containing both tags."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.cooccurrence import (
    symmetrize_pairs,
    cooccurrence_edges,
    tag_lists,
)
from tagtide.operators.forests import component_roots, replace_with_roots, find_roots
from tagtide.operators.ranking import most_frequent
from tagtide.operators.skew import (
    with_join_hint,
    fits_broadcast,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from tagtide.scratch import Stored, materialize

_STEPS_PER_PASS = 6
_MAX_PASSES = 50


def components(records: DataFrame) -> DataFrame:
    """Return each tag's connected component, labelled by its minimum tag, and the component's size."""
    # A star from each record's first tag gives the same connectivity as linking all pairs.
    star_edges = tag_lists(records).select(
        F.get("tags", 0).alias("a"), F.explode("tags").alias("b")
    )
    edges = materialize(star_edges.distinct()).frame
    roots = component_roots(edges)
    tags = edges.select(
        F.col("b").alias("hashtag"), F.col("b").alias("component")
    ).distinct()
    sizes = roots.frame.groupBy(F.col("root").alias("component")).agg(
        (F.count("*") + 1).alias("size")
    )
    members = lookup_join(
        replace_with_roots(tags, "component", roots),
        sizes,
        ["component"],
        "left",
        weight="size",
    )
    return members.select(
        "hashtag", "component", F.coalesce("size", F.lit(1)).alias("size")
    )


def pagerank(
    records: DataFrame, damping: float = 0.85, tolerance: float = 0.008
) -> DataFrame:
    """Compute weighted PageRank for non-isolated tags, with each score's relative error within `tolerance`.

    The graph is undirected, so the iteration matrix has real eigenvalues and momentum can be applied
    (second-order Richardson iteration). At the default damping, errors shrink by 0.56 per step instead of 0.85.
    """
    pairs = materialize(cooccurrence_edges(records)).frame
    tags = materialize(
        symmetrize_pairs(pairs, "weight")
        .groupBy(F.col("a").alias("hashtag"))
        .agg(F.sum("weight").alias("strength"), F.count("*").alias("degree"))
        # Numeric IDs are much cheaper to join and shuffle than strings. They are stable once materialized.
        .withColumn("number", F.monotonically_increasing_id()),
        total=F.sum("strength"),
    )
    if not tags.rows:
        return tags.frame.select("hashtag", "strength", F.lit(0.0).alias("score"))
    for side in ("a", "b"):
        node_ids = tags.select(F.col("hashtag").alias(side), "number", "degree")
        indexed_pairs = lookup_join(
            pairs, node_ids, [side], weight="degree"
        ).withColumn(side, F.col("number"))
        pairs = indexed_pairs.select("a", "b", "weight")
    nodes = tags.select(F.col("number").alias("a"), "hashtag", "strength", "degree")
    scores = _iterate_pagerank(
        nodes, symmetrize_pairs(pairs, "weight"), damping, tolerance
    )
    return nodes.frame.join(with_join_hint(scores), "a").select(
        "hashtag", "strength", "score"
    )


def _iterate_pagerank(
    nodes: Stored, edges: DataFrame, damping: float, tolerance: float
) -> Stored:
    """Iterate to convergence and return (a, score). Steps within a pass reuse the edge shuffle or broadcast."""
    # Zero-weight self-loops carry each node's previous scores forward, avoiding a second join per step.
    with_loops = materialize(edges.union(nodes.frame.select("a", "a", F.lit(0))))
    hot_keys = (
        None
        if fits_broadcast(with_loops)
        else find_hot_keys(nodes.frame, ["a"], "degree")
    )

    def join_edges(scores: DataFrame) -> DataFrame:
        if hot_keys is None:
            return F.broadcast(with_loops.frame).join(scores, "a")
        return salted_join(with_loops.frame, scores, ["a"], hot_keys)

    teleport = (1 - damping) / nodes.rows
    initial = teleport + damping * F.col("strength") / nodes.metrics["total"]
    state, scores = None, nodes.frame.select(
        "a", "strength", initial.alias("score"), initial.alias("previous")
    )
    for _ in range(_MAX_PASSES):
        for _ in range(_STEPS_PER_PASS):
            scores = _pagerank_step(join_edges(scores), teleport, damping)
        prev_state = state
        state = materialize(
            scores, least_rate=F.min(F.col("previous") / F.col("strength"))
        )
        if prev_state:
            prev_state.discard()
        if _error_bound(state, teleport, damping) <= tolerance:
            with_loops.discard()
            return state.select("a", F.col("refined").alias("score"))
        scores = state.frame
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}")


def _pagerank_step(
    scored_edges: DataFrame, teleport: float, damping: float
) -> DataFrame:
    """Run one PageRank step: `previous` is the input score, `refined` the plain update, and `score` adds momentum."""
    momentum = 2 / (1 + math.sqrt(1 - damping**2))
    is_self_loop = F.col("weight") == 0
    older = F.col("older")
    return (
        scored_edges.groupBy(F.col("b").alias("a"))
        .agg(
            F.sum("weight").alias("strength"),
            (
                teleport
                + damping * F.sum(F.col("score") * F.col("weight") / F.col("strength"))
            ).alias("refined"),
            F.max(F.when(is_self_loop, F.col("score"))).alias("previous"),
            F.max(F.when(is_self_loop, F.col("previous"))).alias("older"),
        )
        .select(
            "a",
            "strength",
            "refined",
            "previous",
            (older + momentum * (F.col("refined") - older)).alias("score"),
        )
    )


def _error_bound(state: Stored, teleport: float, damping: float) -> float:
    """Return an upper bound on every tag's relative error, based on the last step's residuals.

    A residual of `teleport` at every tag corresponds to an error equal to the exact score, and a residual
    proportional to strength corresponds to an error proportional to strength. Each tag's residual is
    normalized by the sum of these two terms.
    """
    scale = teleport + (1 - damping) * max(state.metrics["least_rate"], 0.0) * F.col(
        "strength"
    )
    max_residual = state.frame.agg(
        F.max(F.abs(F.col("refined") - F.col("previous")) / scale)
    ).first()[0]
    return 2 * max_residual / (1 - max_residual) if max_residual < 1 else math.inf


def communities(records: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Cluster non-isolated tags into connected communities, each labelled by its minimum tag.

    Each tag is first merged along its highest-weight edge. Each pass then merges communities into the
    higher-strength neighbour with the best modularity gain, until the total gain falls below `min_gain`.
    A pass is accepted only if modularity actually increases.
    """
    edges = materialize(
        symmetrize_pairs(cooccurrence_edges(records), "weight"), total=F.sum("weight")
    )
    total_weight = edges.metrics["total"] or 1
    tags = materialize(
        edges.frame.groupBy("a").agg(
            F.sum("weight").alias("strength"), most_frequent("b", "weight").alias("b")
        )
    )
    root_mappings = [find_roots(_break_mutual_links(tags.frame))]
    graph, strengths = _contract_graph(edges, root_mappings[0], total_weight)
    while True:
        best_merges = materialize(
            _find_best_merges(graph, strengths, total_weight), gain=F.sum("gain")
        )
        if (best_merges.metrics["gain"] or 0) < min_gain or not best_merges.rows:
            break
        roots = find_roots(best_merges.frame)
        merged_graph, merged_strengths = _contract_graph(graph, roots, total_weight)
        if merged_strengths.metrics["modularity"] <= strengths.metrics["modularity"]:
            break
        root_mappings.append(roots)
        graph, strengths = merged_graph, merged_strengths

    members = tags.frame.select(
        F.col("a").alias("hashtag"), "strength", F.col("a").alias("label")
    )
    for roots in root_mappings:
        members = replace_with_roots(members, "label", roots)
    community_lookup = members.groupBy("label").agg(
        F.min("hashtag").alias("community"), F.count("*").alias("size")
    )
    return lookup_join(members, community_lookup, ["label"], weight="size").drop(
        "label"
    )


def _break_mutual_links(best_edges: DataFrame) -> DataFrame:
    """Convert each tag's highest-weight edge (a, b) into the (node, parent) links of a forest.

    The only possible cycles are pairs of tags that select each other. The smaller tag of each
    such pair becomes the root.
    """
    first = F.col("first")
    second = F.col("second")
    node = F.col("node")
    return (
        best_edges.groupBy(
            F.least("a", "b").alias("first"), F.greatest("a", "b").alias("second")
        )
        .agg(F.max("a").alias("node"))
        .select(node, F.when(node == second, first).otherwise(second).alias("parent"))
    )


def _contract_graph(
    graph: Stored, roots: Stored, total_weight: int
) -> tuple[Stored, Stored]:
    """Contract nodes to their roots, returning the community edges and strengths (with a `modularity` metric)."""
    relabelled = replace_with_roots(
        replace_with_roots(graph.frame, "a", roots), "b", roots
    )
    merged = materialize(
        relabelled.groupBy("a", "b").agg(F.sum("weight").alias("weight"))
    )
    strengths = merged.frame.groupBy("a").agg(
        F.sum("weight").alias("strength"),
        F.sum(F.when(F.col("a") == F.col("b"), F.col("weight")).otherwise(0)).alias(
            "inside"
        ),
    )
    modularity = F.sum(
        F.col("inside") / total_weight - F.pow(F.col("strength") / total_weight, 2)
    )
    return merged, materialize(strengths, modularity=modularity)


def _find_best_merges(graph: Stored, strengths: Stored, total_weight: int) -> DataFrame:
    """Find each community's higher-strength neighbour with the best modularity gain, as (node, parent, gain)."""
    cross_edges = graph.frame.where(F.col("a") != F.col("b"))
    for side in ("a", "b"):
        lookup = strengths.select(
            F.col("a").alias(side), F.col("strength").alias(f"strength_{side}")
        )
        cross_edges = lookup_join(
            cross_edges, lookup, [side], weight=f"strength_{side}"
        )
    own = F.col("strength_a")
    other = F.col("strength_b")
    return (
        cross_edges.where((other > own) | ((other == own) & (F.col("b") < F.col("a"))))
        .withColumn(
            "gain",
            2
            * (
                F.col("weight") / total_weight
                - (own / total_weight) * (other / total_weight)
            ),
        )
        .where(F.col("gain") > 0)
        .groupBy(F.col("a").alias("node"))
        .agg(most_frequent("b", "gain").alias("parent"), F.max("gain").alias("gain"))
    )
