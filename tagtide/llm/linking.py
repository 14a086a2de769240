"""Cluster similar documents using LSH banding and connected components, without enumerating candidate pairs.

1. Sketch every text. Documents with identical shingle sets are represented by the one with the minimum id.
2. Split the sketches into bands. Documents that share a band's bucket are candidates.
3. Assign each candidate to a primary partition (`home`) with its most likely matches, and verify edges within
   each bounded-size logical partition (`room`). Members of large buckets also get a second partition, which
   connects their primary ones. This resolves a large cluster of mutually similar documents in linear time.
4. Some buckets still span several components. Where many members fall outside the largest one, as with pages
   that share a template, count shingles and prune members with too many unique ones to have a match there.
5. Compare the remaining members outside the largest component with the rest of their bucket by sketch, in
   bounded-size tiles. Send those with a likely match to its primary partition and verify edges as before.

Every candidate pair ends up connected or ruled out. Only step 5 is not linear: it costs a bucket's size times
the number of members still outside its largest component, distributed over as many tasks as needed.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.frames import map_batches, map_groups, map_texts
from tagtide.llm.id_filter import filter_by_ids
from tagtide.llm.similarity import GUEST, HOST, PEER, Similarity
from tagtide.operators.forests import component_roots, replace_with_roots
from tagtide.operators.skew import with_join_hint, lookup_join, deduplicate_by_key
from tagtide.scratch import Stored, materialize, quoted_col

# Approximate capacity per side: documents or shingles for a verification partition, sketches for a tile.
ROOM_DOCUMENTS, ROOM_SHINGLES = 200, 1_000_000
TILE_DOCUMENTS = 500

_SUMMARY = "n_shingles bigint, digest binary, sketch binary"


def find_similarity_components(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Cluster (doc_id, text) rows by similarity and return (doc_id, n_shingles, component_id, kept).

    `component_id` is the minimum id in the connected component, and `kept` marks the document with that id.
    Null texts and texts without words have no shingles or edges. Texts shorter than a shingle have one
    shingle. Rows are deduplicated by id, keeping the text that sorts last. Rows with a null id
    are never matched and always kept. Empty input returns an empty result.
    """
    return _assign_components(
        _deduplicate_by_id(docs.select("doc_id", "text")), similarity
    )


def drop_similar_docs(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the rows kept by `find_similarity_components`, with all columns, deduplicated by id.

    Ties on both id and text are broken by a hash of the other columns, so the result is deterministic.
    """
    unique_docs = _deduplicate_by_id(docs)
    duplicate_ids = (
        _assign_components(unique_docs, similarity)
        .where(~F.col("kept"))
        .select("doc_id")
    )
    return filter_by_ids(unique_docs, materialize(duplicate_ids), listed=False)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    other_columns = F.struct(
        *(quoted_col(name) for name in docs.columns if name != "text")
    )
    return deduplicate_by_key(
        docs, "doc_id", prefer=F.struct("text", F.xxhash64(F.to_json(other_columns)))
    )


def _assign_components(docs: DataFrame, similarity: Similarity) -> DataFrame:
    doc_id = F.col("doc_id")
    size = F.col("n_shingles")
    texts = docs.select(doc_id.cast("long").alias("doc_id"), "text")
    sketches = materialize(
        map_texts(texts, similarity.summarise, _SUMMARY, keep=["doc_id"])
    ).frame
    duplicates = (
        sketches.groupBy("digest")
        .agg(F.min(doc_id).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    canonical_id = F.when((size > 0) & doc_id.isNotNull(), F.col("first"))
    sets = lookup_join(sketches, duplicates, ["digest"], "left", weight="n").withColumn(
        "set_id", F.coalesce(canonical_id, doc_id)
    )
    # Skip sets so small that one extra shingle drops similarity below the threshold: they cannot match another set.
    eligible = sets.where(
        (doc_id == F.col("set_id")) & (100 * size >= similarity.percent * (size + 1))
    )
    roots = _link_candidates(
        texts, _candidate_buckets(eligible, similarity), similarity
    )
    labelled = replace_with_roots(
        sets.select(doc_id, size, F.col("set_id").alias("component_id")),
        "component_id",
        roots,
    )
    return labelled.select(
        doc_id,
        size,
        "component_id",
        doc_id.eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _candidate_buckets(sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """Return (bucket, doc_id, n_shingles, n, least) for LSH buckets with n >= 2; `least` is the bucket's minimum id."""
    band_bytes = similarity.band_slots * np.dtype(similarity.sketcher.dtype).itemsize
    bands = F.explode(
        F.sequence(
            F.lit(0), F.lit(similarity.sketcher.slots // similarity.band_slots - 1)
        )
    )
    bucket = F.xxhash64(
        "band", F.substring("sketch", F.col("band") * band_bytes + 1, band_bytes)
    )
    members = sketches.withColumn("band", bands).select(
        bucket.alias("bucket"), "doc_id", "n_shingles"
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("least"))
        .where("n > 1")
    )
    return materialize(
        lookup_join(members, shared_buckets, ["bucket"], weight="n")
    ).frame


def _link_candidates(
    texts: DataFrame, buckets: DataFrame, similarity: Similarity
) -> Stored:
    """Return (node, root) for every candidate except the root (minimum id) of each component."""
    assignments = materialize(
        _salt_groups(_assign_initial_groups(buckets)).select(
            "doc_id", "room", "role", "at_home"
        )
    )
    primary_partitions = assignments.where(F.col("at_home")).select(
        "doc_id", F.col("room").alias("home")
    )
    candidate_texts = filter_by_ids(texts, primary_partitions)
    candidates = materialize(
        map_texts(candidate_texts, similarity.summarise, _SUMMARY).select(
            "doc_id", "text", "sketch"
        )
    )

    def verify_edges(assigned_docs: DataFrame) -> DataFrame:
        rows = candidates.frame.join(assigned_docs, "doc_id").select(
            "room", "role", "label", "text", "sketch"
        )
        return map_groups(
            rows, "room", similarity.confirm, "a bigint, b bigint", bulk="text"
        )

    roots = component_roots(
        verify_edges(
            with_join_hint(assignments.select("*", F.col("doc_id").alias("label")))
        )
    )
    members = buckets.join(with_join_hint(primary_partitions), "doc_id").select(
        "bucket", "doc_id", "n_shingles", "home"
    )
    members = replace_with_roots(
        members.withColumn("label", F.col("doc_id")), "label", roots
    )
    unresolved = _unresolved_buckets(members)
    if unresolved.metrics["crowded"]:
        members = _prune_low_overlap_members(
            members,
            unresolved.where(F.col("outer_blocks") > 1),
            candidates.frame,
            similarity,
        )
        unresolved = _unresolved_buckets(members)
    tiles = _open_tiles(members, unresolved, candidates.frame)
    match_schema = (
        "group bigint, role int, doc_id bigint, label bigint, n_shingles bigint"
    )
    likely_matches = materialize(
        map_groups(
            tiles, "tile", similarity.screen, match_schema, bulk="sketch"
        ).distinct()
    )
    if likely_matches.rows:
        roots = component_roots(
            verify_edges(_salt_groups(likely_matches.frame)).union(
                roots.frame.select("node", "root")
            )
        )
    candidates.discard()
    return roots


def _assign_initial_groups(buckets: DataFrame) -> DataFrame:
    """Group each candidate by the minimum id across its buckets, and also by its largest bucket if that is oversized."""
    largest_bucket = F.max(
        F.when(F.col("n") > ROOM_DOCUMENTS, F.struct("n", "bucket"))
    )["bucket"]
    groups = buckets.groupBy("doc_id", "n_shingles").agg(
        F.array(F.xxhash64(F.min("least")), largest_bucket).alias("groups")
    )
    return (
        groups.select(
            "doc_id", "n_shingles", F.posexplode("groups").alias("choice", "group")
        )
        .where(F.col("group").isNotNull())
        .withColumns({"role": F.lit(PEER), "at_home": F.col("choice") == 0})
    )


def _salt_groups(assignments: DataFrame) -> DataFrame:
    """Add the partition key `room` by salting each group's PEER or GUEST rows and replicating HOST rows to every salt."""
    is_host = F.col("role") == HOST
    load = F.when(
        ~is_host,
        F.greatest(F.lit(1 / ROOM_DOCUMENTS), F.col("n_shingles") / ROOM_SHINGLES),
    )
    large_groups = (
        assignments.groupBy("group")
        .agg(F.ceil(F.sum(load)).alias("rooms"), F.count("*").alias("n"))
        .where("rooms > 1")
    )
    n_salts = F.coalesce("rooms", F.lit(1))
    salts = F.when(is_host, F.sequence(F.lit(0), n_salts - 1)).otherwise(
        F.array(_hash_salt("group", n_salts))
    )
    salted = lookup_join(
        assignments, large_groups, ["group"], "left", weight="n"
    ).withColumn("number", F.explode(salts))
    return salted.withColumn("room", F.xxhash64("group", "number"))


def _unresolved_buckets(members: DataFrame) -> Stored:
    """Return buckets spanning multiple components and primary partitions, with their size and block counts.

    Members outside the largest component (`main`) fill the first `outer_blocks` blocks; `main` fills the rest.
    """
    component_stats = members.groupBy("bucket", "label").agg(
        F.count("*").alias("n"), F.min("home").alias("low"), F.max("home").alias("high")
    )
    outer_blocks = F.ceil((F.sum("n") - F.max("n")) / TILE_DOCUMENTS)
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(F.struct("n", "label"))["label"].alias("main"),
        outer_blocks.alias("outer_blocks"),
        (outer_blocks + F.ceil(F.max("n") / TILE_DOCUMENTS)).alias("blocks"),
        F.when(F.min("low") != F.max("high"), F.sum("n")).alias("size"),
    )
    return materialize(
        bucket_stats.where("outer_blocks > 0 AND size > 0"),
        crowded=F.count_if(F.col("outer_blocks") > 1),
    )


def _prune_low_overlap_members(
    members: DataFrame, crowded: Stored, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Prune members of the `crowded` buckets that share too few shingles with all other members of those buckets."""
    joined = lookup_join(
        members, crowded.select("bucket", "size"), ["bucket"], "left", weight="size"
    )
    in_large_bucket = F.col("size").isNotNull()
    size = F.col("n_shingles")
    texts = candidates.select("doc_id", "text").join(
        joined.where(in_large_bucket), "doc_id", "left_semi"
    )
    unique_counts = (
        map_batches(
            texts, similarity.holders, "shingle bigint, least bigint, greatest bigint"
        )
        .groupBy("shingle")
        .agg(F.min("least").alias("doc_id"), F.max("greatest").alias("greatest"))
        .where("doc_id = greatest")
        .groupBy("doc_id")
        .agg(F.count("*").alias("unshared"))
    )
    can_match = (
        100 * (size - F.coalesce("unshared", F.lit(0))) >= similarity.percent * size
    )
    remaining = joined.join(unique_counts, "doc_id", "left").where(
        ~in_large_bucket | can_match
    )
    return materialize(remaining.select(*members.columns)).frame


def _open_tiles(
    members: DataFrame, unsettled: Stored, candidates: DataFrame
) -> DataFrame:
    """Assign members of unresolved buckets, with sketches and roles, to one tile per block pair that has an outer block."""
    rows = lookup_join(members, unsettled, ["bucket"], weight="size")
    outside_main = F.col("label") != F.col("main")
    n_outer = F.col("outer_blocks")
    n_blocks = F.col("blocks")
    assigned_block = F.when(outside_main, _hash_salt("bucket", n_outer)).otherwise(
        n_outer + _hash_salt("bucket", n_blocks - n_outer)
    )
    paired_blocks = F.explode(
        F.sequence(F.lit(0), F.when(outside_main, n_blocks).otherwise(n_outer) - 1)
    )
    block = F.col("block")
    other_block = F.col("other")
    return (
        rows.join(candidates.select("doc_id", "sketch"), "doc_id")
        .withColumn("block", assigned_block)
        .withColumn("other", paired_blocks)
        .select(
            F.xxhash64(
                "bucket", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            F.when(block == other_block, PEER)
            .when(block < other_block, GUEST)
            .otherwise(HOST)
            .alias("role"),
            *("doc_id", "label", "home", "n_shingles", "sketch"),
        )
    )


def _hash_salt(key: str, n_salts: Column) -> Column:
    """Return a per-document salt that is deterministic across retries and independent across keys."""
    return F.pmod(F.xxhash64(key, "doc_id"), n_salts)
