"""Forest roots and connected components, computed in a logarithmic number of iterations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.skew import fits_broadcast, lookup_join
from tagtide.scratch import Stored, materialize

# Extra pointer jumps against a broadcast table need no shuffle, so each iteration runs several.
_JUMPS_PER_BROADCAST = 7


def find_roots(links: DataFrame) -> Stored:
    """Resolve (node, parent) links to (node, root, depth) for every node with a parent.

    Each node has at most one parent; a node without one is a root. Root and depth are null if the
    path reaches a cycle. Uses pointer jumping: each iteration advances every node to its ancestor's
    ancestor, at least doubling the distance covered.
    """
    active_count = F.count_if(~F.col("done"))
    initial_state = links.select(
        "node",
        F.col("parent").alias("ancestor"),
        F.lit(1).cast("long").alias("depth"),
        F.lit(False).alias("done"),
    )
    state = materialize(initial_state, unfinished=active_count)
    while state.metrics["unfinished"]:
        active = state.frame.where(~F.col("done"))
        for _ in range(_JUMPS_PER_BROADCAST if fits_broadcast(state) else 1):
            active = _pointer_jump(active, state)
        prev_state = state
        state = materialize(
            active.unionByName(state.frame.where("done")), unfinished=active_count
        )
        prev_state.discard()
        # Depths are contiguous, so if no node reached a root in this iteration, all remaining paths are cyclic.
        if state.metrics["unfinished"] == prev_state.metrics["unfinished"]:
            break
    done = F.col("done")
    return state.select(
        "node",
        F.when(done, F.col("ancestor")).alias("root"),
        F.when(done, F.col("depth")).alias("depth"),
    )


def _pointer_jump(active: DataFrame, state: Stored) -> DataFrame:
    next_hops = state.select(
        F.col("node").alias("ancestor"),
        F.struct("ancestor", "depth", "done").alias("onward"),
    )
    return lookup_join(active, next_hops, ["ancestor"], "left").select(
        "node",
        F.coalesce("onward.ancestor", "ancestor").alias("ancestor"),
        (F.col("depth") + F.coalesce("onward.depth", F.lit(0))).alias("depth"),
        F.coalesce("onward.done", F.lit(True)).alias("done"),
    )


def replace_with_roots(df: DataFrame, column: str, roots: Stored) -> DataFrame:
    """Replace each node in `column` with its root. Nodes missing from `roots` are left unchanged."""
    lookup = roots.select(F.col("node").alias(column), "root")
    return (
        lookup_join(df, lookup, [column], "left")
        .withColumn(column, F.coalesce("root", column))
        .drop("root")
    )


def component_roots(edges: DataFrame) -> Stored:
    """Return (node, root) for undirected edges (a, b), where root is the minimum node in the connected component.

    Roots have no row of their own. Each iteration links every node to its minimum neighbour, if smaller,
    and contracts the resulting trees to their roots. The node count halves at least every two iterations.
    """
    forests = []
    remaining = materialize(_normalize_edges(edges))
    while remaining.rows or not forests:
        links = remaining.frame.groupBy(F.col("b").alias("node")).agg(
            F.min("a").alias("parent")
        )
        forests.append(find_roots(links))
        contracted = replace_with_roots(
            replace_with_roots(remaining.frame, "a", forests[-1]), "b", forests[-1]
        )
        prev_edges = remaining
        remaining = materialize(_normalize_edges(contracted))
        prev_edges.discard()
    if len(forests) == 1:
        return forests[0]
    combined_forest = reduce(DataFrame.union, (forest.frame for forest in forests))
    return find_roots(combined_forest.select("node", F.col("root").alias("parent")))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Put the smaller node of each edge first, drop self-loops and deduplicate."""
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.where(F.col("a") != F.col("b")).distinct()
