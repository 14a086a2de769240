"""Hashtag embeddings in which tags with similar co-occurrence patterns have similar vectors."""

import sys
from collections.abc import Iterable, Iterator
from functools import reduce
from math import ceil, isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.operators.cooccurrence import symmetrize_pairs, pair_lifts
from tagtide.operators.ranking import most_frequent
from tagtide.operators.skew import (
    with_join_hint,
    lookup_join,
    split_lookup_join,
    with_row_index,
)
from tagtide.scratch import Stored, materialize

# Pickle this module's helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CODE_BITS = 63
# Shorter bands prune so few candidates that a brute-force search costs about the same.
_MIN_BAND_BITS = 8
# Maximum number of vectors from each side in a tile (one matrix multiplication).
_VECTORS_PER_TILE = 1024
# Buckets up to this size are too small to justify their own matrix multiplication.
_SMALL_BUCKET_POINTS = 8
# Target size of a vector block. A task compares two blocks at a time.
_BLOCK_BYTES = 32 << 20
# A query with more exclusions than this per point block gets one row per block; others get one row for all blocks.
_COMPANIONS_PER_BLOCK, _ALL_BLOCKS = 256, -1


def embed_hashtags(
    records: DataFrame,
    dimensions: int = 32,
    steps: int = 3,
    bands: int = 16,
    miss_chance: float = 0.01,
) -> DataFrame:
    """Return a unit `vector` and a nearest neighbour (`lookalike`) for each tag that co-occurs with another.

    The lookalike is the tag with the highest cosine `similarity` among those it never co-occurs with,
    or null if no similarity is above 0. Rare tags are eligible too. Candidates are the tags that match
    in one of the LSH `bands`. The search widens, to all tags if necessary, until the probability of
    missing a better match is at most `miss_chance`, regardless of vocabulary size.
    """
    pairs = pair_lifts(records).toDF("a", "b", "together", "lift")
    # Edge weight (`pull`) increases with both co-occurrence count and lift.
    weighted_pairs = pairs.withColumn("pull", F.col("together") * F.log1p("lift"))
    # Co-locate each tag's edges so tasks can partially aggregate them before the shuffle.
    by_tag = (
        symmetrize_pairs(weighted_pairs, "together", "pull")
        .repartitionByRange("a", "b")
        .sortWithinPartitions("a")
    )
    edges = materialize(by_tag).frame
    vectors = _train_embeddings(edges, dimensions, steps).frame
    return vectors.join(
        _find_nearest_neighbours(vectors, edges, dimensions, bands, miss_chance),
        "hashtag",
        "left",
    )


def _train_embeddings(edges: DataFrame, dimensions: int, steps: int) -> Stored:
    """Compute (hashtag, strength, vector) by iterated random projection (Chen et al., 2019).

    Vectors are initialized with random signs hashed from the tag text. Each step replaces a tag's vector
    with the weighted sum of its neighbours' vectors, so it encodes where short random walks from the tag
    end. Each task holds only its own partition of the vectors.
    """
    signs = (F.signum(F.xxhash64(F.lit(axis), "b")) for axis in range(dimensions))
    vectors = materialize(_sum_neighbour_vectors(edges, list(signs)))
    for _ in range(steps - 1):
        lookup = vectors.select(F.col("hashtag").alias("b"), "strength", "vector")
        neighbours = split_lookup_join(edges, lookup, ["b"], weight="strength")
        coordinates = [F.col("vector")[axis] for axis in range(dimensions)]
        previous = vectors
        vectors = materialize(_sum_neighbour_vectors(neighbours, coordinates))
        previous.discard()
    return vectors


def _sum_neighbour_vectors(edges: DataFrame, coordinates: list[Column]) -> DataFrame:
    summed = edges.groupBy(F.col("a").alias("hashtag")).agg(
        F.sum("together").alias("strength"),
        F.array(
            *(F.sum(F.col("pull") * coordinate) for coordinate in coordinates)
        ).alias("sum"),
    )
    unit_vector = F.aggregate(
        "sum",
        F.lit(np.finfo(float).tiny),
        lambda acc, x: acc + x * x,
        lambda squared_norm: F.transform(
            "sum", lambda x: (x / F.sqrt(squared_norm)).cast("float")
        ),
    )
    return summed.select("hashtag", "strength", unit_vector.alias("vector"))


def _find_nearest_neighbours(
    vectors: DataFrame,
    edges: DataFrame,
    dimensions: int,
    bands: int,
    miss_chance: float,
) -> DataFrame:
    """Return (hashtag, lookalike, similarity) for each tag's nearest neighbour that it never co-occurs with.

    Identical vectors are deduplicated into one `point`, within which each tag has a slot index (`seat`).
    A point is excluded for a tag if it contains only that tag or tags it co-occurs with. Only tags whose
    own point is excluded need a nearest-neighbour search.
    """
    tag_points = vectors.select(
        "hashtag", "vector", F.xxhash64("vector").alias("point")
    )
    distinct = tag_points.groupBy("point").agg(
        F.first("vector").alias("vector"), F.count("*").alias("seats")
    )
    points = materialize(
        distinct.withColumn("codes", _simhash_codes("vector", dimensions, bands))
    )
    indexed = with_row_index(tag_points.drop("vector"), "seat", ["point"], "hashtag")
    slots = materialize(
        lookup_join(
            indexed, points.frame.select("point", "seats"), ["point"], weight="seats"
        )
    )
    first_slots = materialize(_first_eligible_slots(edges, slots)).frame
    eligible_slots = materialize(first_slots.where(F.col("seat").isNotNull()))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    exact_matches = lookup_join(
        eligible_slots.frame.where("own"), points, ["point"], weight="seats"
    )
    exact_matches = exact_matches.select(
        "hashtag", "point", squared_norm.alias("similarity")
    )
    queries = materialize(
        _build_queries(first_slots.where(F.col("seat").isNull()), points)
    )
    nearest = reduce(
        DataFrame.union,
        _multi_pass_lsh_search(queries, points, bands, miss_chance),
        exact_matches,
    )
    matches = (
        nearest.where(F.col("similarity") > 0)
        .join(with_join_hint(eligible_slots), ["hashtag", "point"], "left")
        .withColumns(
            {
                "seat": F.coalesce("seat", F.lit(0)),
                "similarity": F.least("similarity", F.lit(1.0)),
            }
        )
    )
    tag_lookup = slots.select("point", "seat", F.col("hashtag").alias("lookalike"))
    return lookup_join(matches, tag_lookup, ["point", "seat"]).select(
        "hashtag", "lookalike", "similarity"
    )


def _simhash_codes(vector_col: str, dimensions: int, bands: int) -> Column:
    """Compute a 63-bit random-hyperplane hash per band. Similar vectors share a long prefix (Charikar, 2002)."""
    hyperplanes = np.random.default_rng(0).standard_normal(
        (dimensions, bands * _CODE_BITS)
    )
    bit_weights = 1 << np.arange(_CODE_BITS)

    @F.pandas_udf("array<bigint>")
    def compute_codes(vectors: pd.Series) -> pd.Series:
        sign_bits = (np.stack(vectors) @ hyperplanes > 0).reshape(
            len(vectors), bands, -1
        )
        return pd.Series(list(sign_bits @ bit_weights))

    return compute_codes(vector_col)


def _first_eligible_slots(edges: DataFrame, slots: Stored) -> DataFrame:
    """Return (hashtag, point, seat, own) for each point containing the tag or a tag it co-occurs with.

    `seat` is the first slot not occupied by any of those tags. It is null if the point is excluded,
    which is always the case for single-slot points.
    """

    def get_occupied_slots(subset: Stored) -> DataFrame:
        lookup = subset.select(F.col("hashtag").alias("b"), "point", "seat", "seats")
        cooccurring = lookup_join(
            edges.select(F.col("a").alias("hashtag"), "b"), lookup, ["b"]
        ).drop("b")
        return cooccurring.withColumn("own", F.lit(False)).unionByName(
            subset.frame.withColumn("own", F.lit(True))
        )

    # The first eligible slot is 0 or follows an occupied one, which avoids collecting a hot tag's co-occurring tags.
    candidate_slot = F.explode(
        F.array_distinct(F.array(F.lit(0), F.col("seat"), F.col("seat") + 1))
    )
    multi_slot = (
        get_occupied_slots(materialize(slots.frame.where("seats > 1")))
        .withColumn("tried", candidate_slot)
        .where("tried < seats")
        .groupBy("hashtag", "point", "tried")
        .agg(
            F.bool_and(F.col("tried") != F.col("seat")).alias("free"),
            F.bool_or("own").alias("own"),
        )
        .groupBy("hashtag", "point")
        .agg(
            F.min(F.when(F.col("free"), F.col("tried"))).alias("seat"),
            F.bool_or("own").alias("own"),
        )
    )
    single_slot = get_occupied_slots(slots.where(F.col("seats") == 1)).select(
        "hashtag", "point", "own"
    )
    return multi_slot.unionByName(single_slot, allowMissingColumns=True)


def _build_queries(exclusions: DataFrame, points: Stored) -> DataFrame:
    """Build queries (hashtag, vector, codes, within, barred), listing excluded points `within` one block or all."""
    num_blocks = _block_count(points)
    hot_tags = materialize(
        exclusions.groupBy("hashtag")
        .count()
        .where(F.col("count") > _COMPANIONS_PER_BLOCK * num_blocks)
    )
    flagged = lookup_join(exclusions, hot_tags, ["hashtag"], "left", weight="count")
    is_hot = F.col("count").isNotNull()
    block_id = F.when(is_hot, _block_id(num_blocks, "point")).otherwise(_ALL_BLOCKS)
    exclusion_lists = flagged.groupBy("hashtag", block_id.alias("within")).agg(
        F.collect_list("point").alias("barred")
    )
    target_blocks = F.when(
        is_hot, F.sequence(F.lit(0), F.lit(num_blocks - 1))
    ).otherwise(F.array(F.lit(_ALL_BLOCKS)))
    return (
        lookup_join(flagged.where("own"), points, ["point"], weight="seats")
        .select("hashtag", "vector", "codes", F.explode(target_blocks).alias("within"))
        .join(exclusion_lists.hint("merge"), ["hashtag", "within"], "left")
    )


def _multi_pass_lsh_search(
    queries: Stored, points: Stored, bands: int, miss_chance: float
) -> list[DataFrame]:
    """Return one DataFrame of (hashtag, point, similarity) per pass, for the queries that pass resolves.

    Each pass halves the band length and retries queries whose best match is too distant to be confident that a
    closer point would have shared a band. The final pass uses a single bucket, so it is exact; it runs early if
    banding saves no work. Tasks read vector blocks in pairs, so vectors are not replicated per band or tile.
    """
    point_blocks = _pack_blocks(
        points.frame.drop("seats"), _block_count(points), "point"
    )
    target_tasks = 2 * points.frame.sparkSession.sparkContext.defaultParallelism
    # Each point partition emits one match per query, so scale the partition count with the cluster, not the vocabulary.
    num_partitions = max(1, min(point_blocks.rows, isqrt(target_tasks)))
    streamed = point_blocks.frame.withColumnRenamed("rows", "points").coalesce(
        num_partitions
    )

    def run_pass(
        queries: Stored, bands: int, bits: int, is_confident: Column
    ) -> Stored:
        min_blocks = min(
            ceil(target_tasks / num_partitions), ceil(queries.rows / _VECTORS_PER_TILE)
        )
        query_blocks = _pack_blocks(
            queries.frame, max(_block_count(queries), min_blocks), "hashtag", "within"
        )
        pairs = streamed.crossJoin(
            query_blocks.frame.select(F.col("rows").alias("seekers")).hint(
                "shuffle_replicate_nl"
            )
        )
        nearest = _find_nearest_across_blocks(
            pairs.withColumns({"bands": F.lit(bands), "bits": F.lit(bits)})
        )
        matches = materialize(nearest.where(is_confident))
        query_blocks.discard()
        return matches

    results, bits = [], min(2 * points.rows.bit_length(), _CODE_BITS)
    bit_match_prob = 1 - F.acos(F.least("similarity", F.lit(1.0))) / np.pi
    while (
        queries.rows
        and bits >= _MIN_BAND_BITS
        and _is_banding_cheaper(queries, points, bits)
    ):
        matches = run_pass(
            queries,
            bands,
            bits,
            is_confident=(1 - bit_match_prob**bits) ** bands <= miss_chance,
        )
        results.append(matches.frame)
        previous, queries = queries, materialize(
            queries.frame.join(with_join_hint(matches), "hashtag", "left_anti")
        )
        previous.discard()
        bits //= 2
    if queries.rows:
        results.append(
            run_pass(queries, bands=1, bits=0, is_confident=F.lit(True)).frame
        )
    point_blocks.discard()
    return results


def _is_banding_cheaper(queries: Stored, points: Stored, bits: int) -> bool:
    """Return whether tiling all buckets of `bits` bits loads fewer vectors than tiling an exact pass."""
    tags = queries.frame.where(F.col("within").isin(_ALL_BLOCKS, 0))
    all_codes = tags.select("codes", F.lit(True).alias("seeks")).union(
        points.frame.select("codes", F.lit(False))
    )
    buckets = F.transform(
        "codes",
        lambda code, band: F.xxhash64(band, F.shiftright(code, _CODE_BITS - bits)),
    )
    num_queries = F.count_if("seeks")
    num_points = F.count_if(~F.col("seeks"))
    cost = num_queries * F.ceil(num_points / _VECTORS_PER_TILE) + num_points * F.ceil(
        num_queries / _VECTORS_PER_TILE
    )
    entries = all_codes.withColumn("bucket", F.explode(buckets))
    # A query's bucket always contains the query's own point.
    bucket_costs = entries.groupBy("bucket").agg(
        F.when(num_points > 1, cost).alias("load")
    )
    return (bucket_costs.agg(F.sum("load")).first()[0] or 0) < all_codes.agg(
        cost
    ).first()[0]


def _block_count(stored: Stored) -> int:
    return max(1, ceil(stored.size_bytes / _BLOCK_BYTES))


def _block_id(num_blocks: int, *keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_blocks)).cast("int")


def _pack_blocks(df: DataFrame, num_blocks: int, *keys: str) -> Stored:
    """Hash-partition rows by `keys` and serialize each block as one Arrow IPC stream, returning (block, rows)."""

    def serialize_block(block: pa.Table) -> pa.Table:
        content = block.drop_columns("block")
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(stream, content.schema) as writer:
            writer.write_table(content.combine_chunks())
        return pa.table(
            {"block": block["block"][:1], "rows": [stream.getvalue().to_pybytes()]}
        )

    partitioned = df.withColumn("block", _block_id(num_blocks, *keys)).repartitionById(
        num_blocks, F.col("block")
    )
    return materialize(
        partitioned.groupBy("block").applyInArrow(
            serialize_block, "block int, rows binary"
        )
    )


def _find_nearest_across_blocks(block_pairs: DataFrame) -> DataFrame:
    """Return (hashtag, point, similarity) for each query's nearest point across all block pairs."""

    def search_block_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_struct_array():
                queries, points = (
                    next(pa.ipc.open_stream(pair[side].as_buffer()))
                    for side in ("seekers", "points")
                )
                block, bands, bits = (
                    pair[name].as_py() for name in ("block", "bands", "bits")
                )
                queries = queries.filter(
                    np.isin(queries["within"], [_ALL_BLOCKS, block])
                )
                if len(queries):
                    yield _find_nearest_in_block(queries, points, bands, bits)

    return (
        block_pairs.mapInArrow(
            search_block_pairs, "hashtag string, point bigint, similarity double"
        )
        .groupBy("hashtag")
        .agg(
            most_frequent("point", "similarity").alias("point"),
            F.max("similarity").alias("similarity"),
        )
    )


def _find_nearest_in_block(
    queries: pa.RecordBatch, points: pa.RecordBatch, bands: int, bits: int
) -> pa.RecordBatch:
    """Find each query's nearest non-excluded point sharing its first `bits` bits in a band. Break ties by lowest id."""

    def to_matrices(column: str) -> list[np.ndarray]:
        return [
            batch[column].flatten().to_numpy().reshape(len(batch), -1)
            for batch in (queries, points)
        ]

    points = points.sort_by("point")
    point_ids = points["point"].to_numpy()
    (query_vectors, point_vectors), (query_codes, point_codes) = to_matrices(
        "vector"
    ), to_matrices("codes")
    positions = pc.index_in(queries["barred"].flatten(), points["point"])
    excluded_rows = (
        pc.list_parent_indices(queries["barred"])
        .filter(positions.is_valid())
        .to_numpy()
    )
    excluded_cols = positions.drop_null().to_numpy()
    best_idx = np.zeros(len(queries), int)
    similarity = np.zeros(len(queries))
    for band in range(bands):
        keys = (
            codes[:, band] >> (_CODE_BITS - bits)
            for codes in (query_codes, point_codes)
        )
        for rows, cols, cosines in _match_within_buckets(
            query_vectors, point_vectors, *keys, excluded_rows, excluded_cols
        ):
            is_better = (cosines > similarity[rows]) | (
                (cosines == similarity[rows]) & (cols < best_idx[rows])
            )
            best_idx[rows[is_better]], similarity[rows[is_better]] = (
                cols[is_better],
                cosines[is_better],
            )
    matches = pa.record_batch(
        {
            "hashtag": queries["hashtag"],
            "point": point_ids[best_idx],
            "similarity": similarity,
        }
    )
    return matches.filter(similarity > 0)


def _match_within_buckets(
    query_vectors: np.ndarray,
    point_vectors: np.ndarray,
    query_keys: np.ndarray,
    point_keys: np.ndarray,
    excluded_rows: np.ndarray,
    excluded_cols: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Compare queries (rows) with all points (columns) that have the same bucket key, skipping excluded pairs.

    Yield (query indices, best point indices, cosine similarities) per tile. Small buckets are instead
    processed together, in one vectorized step per offset within the bucket.
    """
    rows = np.argsort(query_keys)
    cols = np.argsort(point_keys, kind="stable")
    bucket_start, bucket_end = (
        point_keys[cols].searchsorted(query_keys[rows], side)
        for side in ("left", "right")
    )
    same_key = query_keys[excluded_rows] == point_keys[excluded_cols]
    exclusions = np.stack(
        [
            _invert_permutation(rows)[excluded_rows[same_key]],
            _invert_permutation(cols)[excluded_cols[same_key]],
        ]
    )
    exclusions = exclusions.take(np.argsort(exclusions[0]), axis=1)
    is_small = bucket_end - bucket_start <= _SMALL_BUCKET_POINTS
    small_exclusions = exclusions[:, is_small[exclusions[0]]]
    for offset in range(_SMALL_BUCKET_POINTS):
        active = np.flatnonzero(is_small & (bucket_start + offset < bucket_end))
        active = active[
            ~np.isin(
                active,
                small_exclusions[
                    0, small_exclusions[1] == bucket_start[small_exclusions[0]] + offset
                ],
            )
        ]
        query_idx = rows[active]
        point_idx = cols[bucket_start[active] + offset]
        yield query_idx, point_idx, np.einsum(
            "ij,ij->i", query_vectors[query_idx], point_vectors[point_idx], dtype=float
        )
    large_idx = np.flatnonzero(~is_small)
    _, starts, counts = np.unique(
        bucket_start[large_idx], return_index=True, return_counts=True
    )
    for start, stop in zip(
        large_idx[starts].tolist(), (large_idx[starts] + counts).tolist()
    ):
        for top, bottom in _tile_ranges(start, stop):
            query_idx = rows[top:bottom]
            tile_exclusions = exclusions[
                :, slice(*exclusions[0].searchsorted([top, bottom]))
            ]
            vectors = query_vectors[query_idx].astype(float)
            for left, right in _tile_ranges(bucket_start[start], bucket_end[start]):
                cosines = vectors @ point_vectors[cols[left:right]].astype(float).T
                if tile_exclusions.size:
                    row, col = tile_exclusions[
                        :, (left <= tile_exclusions[1]) & (tile_exclusions[1] < right)
                    ]
                    cosines[row - top, col - left] = -np.inf
                best_idx = cosines.argmax(axis=1)
                yield query_idx, cols[left + best_idx], cosines[
                    np.arange(len(query_idx)), best_idx
                ]


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    """Return the position of each index in the permutation."""
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _tile_ranges(start: int, stop: int) -> list[tuple[int, int]]:
    return [
        (offset, min(offset + _VECTORS_PER_TILE, stop))
        for offset in range(start, stop, _VECTORS_PER_TILE)
    ]
