"""Hashtags that are used together. A record counts once for each of its different tags.

Pairs are only ever formed within one record's own list, never between records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.text import tag_set
from tagtide.operators.ranking import top_k
from tagtide.operators.skew import lookup_join
from tagtide.scratch import Stored, materialize

_ANCHORS_PER_CHUNK = 32
# A list of this length has 45 pairs and 120 triples, few enough to generate in the task that reads it.
_SHORT_LIST_LENGTH = 10


def tag_lists(records: DataFrame) -> DataFrame:
    """Return each record's sorted, distinct `tags` with a `weight` of 1."""
    return records.select(
        tag_set(F.col("hashtags")).alias("tags"), F.lit(1).cast("long").alias("weight")
    )


def cooccurrence_edges(records: DataFrame) -> DataFrame:
    """Return (a, b, weight) edges, where `weight` counts records with both tags and a < b in code point order."""
    return _sum_weights(_pairs(tag_lists(records)), "a", "b")


def symmetrize_pairs(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    """Emit each pair as both (a, b) and (b, a) in a single pass."""
    forward = F.struct("a", "b")
    backward = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return pairs.select(F.inline(F.array(forward, backward)), *extra_cols)


def _sum_weights(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("weight").alias("weight"))


def _pairs(tags_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return unaggregated (*extra_cols, a, b, weight) rows for every tag pair in each sorted list.

    Each list is first split into chunks that pair at most 32 anchor tags with the tags after them.
    A single shuffle then merges identical chunks and distributes a long list's chunks across the cluster.
    """
    tags, tag_count = F.col("tags"), F.size("tags")
    starts = F.sequence(
        F.lit(1), F.greatest(tag_count, F.lit(1)), F.lit(_ANCHORS_PER_CHUNK)
    )
    chunks = (
        tags_df.withColumn("start", F.explode(starts))
        .withColumn("tags", F.slice(tags, F.col("start"), tag_count))
        .where(tag_count > 1)
    )
    return (
        _sum_weights(chunks, *extra_cols, "tags")
        .select(
            "*", F.posexplode(F.slice(tags, 1, _ANCHORS_PER_CHUNK)).alias("place", "a")
        )
        .select(
            *extra_cols,
            "a",
            F.explode(F.slice(tags, F.col("place") + 2, tag_count)).alias("b"),
            "weight",
        )
    )


def _count_records_per_tag(records: DataFrame) -> Stored:
    """Materialize (tag, records) counts. The `tagged` metric is the number of records with at least one tag."""
    exploded_df = tag_lists(records).select(F.posexplode("tags").alias("place", "tag"))
    record_counts = exploded_df.groupBy("tag").agg(
        F.count("*").alias("records"), F.count_if(F.col("place") == 0).alias("leads")
    )
    return materialize(
        record_counts, tagged=F.coalesce(F.sum("leads"), F.lit(0))
    ).select("tag", "records")


def _with_record_counts(pairs: DataFrame, record_counts: Stored) -> DataFrame:
    """Join each tag's record count onto the pairs as `records_a` and `records_b`."""
    for tag_col in ("a", "b"):
        lookup = record_counts.select(
            F.col("tag").alias(tag_col), F.col("records").alias(f"records_{tag_col}")
        )
        pairs = lookup_join(pairs, lookup, [tag_col], weight=f"records_{tag_col}")
    return pairs


def pair_lifts(records: DataFrame) -> DataFrame:
    """Return each co-occurring pair with its `lift`: the observed count over the count expected by chance."""
    record_counts = _count_records_per_tag(records)
    count_product = F.col("records_a").cast("double") * F.col("records_b")
    return _with_record_counts(cooccurrence_edges(records), record_counts).select(
        F.col("a").alias("hashtag_a"),
        F.col("b").alias("hashtag_b"),
        F.col("weight").alias("together"),
        (
            F.col("weight").cast("double")
            * record_counts.metrics["tagged"]
            / count_product
        ).alias("lift"),
    )


def related(records: DataFrame, length: int = 5) -> DataFrame:
    """Return each tag's top `length` related tags by the Jaccard similarity of their record sets."""
    union_size = F.col("records_a") + F.col("records_b") - F.col("weight")
    pairs = _with_record_counts(
        cooccurrence_edges(records), _count_records_per_tag(records)
    ).withColumn("similarity", F.col("weight") / union_size)
    candidates = symmetrize_pairs(pairs, "weight", "similarity").toDF(
        "hashtag", "related", "together", "similarity"
    )
    return top_k(
        candidates, length, within=["hashtag"], by="similarity", ties="related"
    )


def rules(records: DataFrame, min_records: int = 3, one_in: int = 10_000) -> DataFrame:
    """Mine association rules with one or two antecedent tags from frequent pairs and triples.

    An itemset is frequent if it occurs in at least `min_records` records and at least 1 / `one_in` of
    the tagged records. Every subset of a frequent itemset is frequent (the Apriori property), so infrequent
    tags are pruned before pairs are counted, and triples are only generated from frequent pairs.

    Regardless of input size, the number of frequent itemsets is at most `one_in` times the average number
    of itemsets per record. They are therefore broadcast to the short lists, for which only counts are shuffled.
    Long lists are worth shuffling, to merge duplicates and distribute their many combinations across the cluster.
    """
    record_counts = _count_records_per_tag(records)
    min_support = max(min_records, -(-record_counts.metrics["tagged"] // one_in))
    frequent_tags = materialize(
        record_counts.frame.where(F.col("records") >= min_support)
    )
    tag_count = F.size("hashtags")
    short_records = records.where(tag_count <= _SHORT_LIST_LENGTH)
    long_lists = materialize(
        _filter_tag_lists(
            tag_lists(records.where(tag_count > _SHORT_LIST_LENGTH)), frequent_tags
        )
    ).frame
    candidate_pairs = _generate_local_pairs(
        tag_lists(short_records.where(tag_count > 1)), frequent_tags
    ).unionByName(_pairs(long_lists))
    frequent_pairs = materialize(
        _sum_weights(candidate_pairs, "a", "b").where(F.col("weight") >= min_support)
    )
    candidate_triples = _generate_local_triples(
        tag_lists(short_records.where(tag_count > 2)), frequent_pairs
    ).unionByName(_generate_triples(long_lists, frequent_pairs))
    frequent_triples = _sum_weights(candidate_triples, "head", "a", "b").where(
        F.col("weight") >= min_support
    )

    def build_rule(antecedent_a: str, antecedent_b: str, consequent: str) -> Column:
        return F.struct(
            F.col(antecedent_a).alias("given_a"),
            F.col(antecedent_b).alias("given_b"),
            F.col(consequent).alias("hashtag"),
        )

    support_count = F.col("weight").alias("together")
    pair_rules = frequent_pairs.frame.select(
        F.inline(F.array(build_rule("a", "a", "b"), build_rule("b", "b", "a"))),
        support_count,
    )
    triple_rules = frequent_triples.select(
        F.inline(
            F.array(
                build_rule("head", "a", "b"),
                build_rule("head", "b", "a"),
                build_rule("a", "b", "head"),
            )
        ),
        support_count,
    )
    antecedent_counts = frequent_pairs.frame.union(
        frequent_tags.frame.select("tag", "tag", "records")
    ).toDF("given_a", "given_b", "given")
    return lookup_join(
        pair_rules.union(triple_rules),
        antecedent_counts,
        ["given_a", "given_b"],
        weight="given",
    ).select(
        "given_a",
        "given_b",
        "hashtag",
        "together",
        (F.col("together") / F.col("given")).alias("confidence"),
    )


def _explode_next_tag(tags_df: DataFrame, output_col: str) -> DataFrame:
    """Explode `tags` into `output_col`, leaving only the subsequent tags in each row's `tags`."""
    return (
        tags_df.select("*", F.posexplode("tags").alias("place", output_col))
        .withColumn("tags", F.slice("tags", F.col("place") + 2, F.size("tags")))
        .drop("place")
    )


def _filter_frequent_itemsets(
    df: DataFrame, frequent_itemsets: Stored, *item_cols: str
) -> DataFrame:
    """Keep rows whose `item_cols` may match `frequent_itemsets`, which has tag columns followed by a record count.

    Joining on a hash keeps the lookup table small. False positives are removed later by the exact support count.
    """
    *tag_cols, count_col = frequent_itemsets.frame.columns
    lookup = frequent_itemsets.select(
        F.xxhash64(*tag_cols).alias("set_hash"), F.col(count_col).alias("records")
    )
    hashed_df = df.withColumn("set_hash", F.xxhash64(*item_cols))
    return lookup_join(
        hashed_df, lookup, ["set_hash"], "left_semi", weight="records"
    ).drop("set_hash")


def _generate_local_pairs(tags_df: DataFrame, frequent_tags: Stored) -> DataFrame:
    """Return unaggregated (a, b, weight) rows for every pair of frequent tags in each sorted list."""
    prefixes = _filter_frequent_itemsets(
        _explode_next_tag(tags_df, "a"), frequent_tags, "a"
    )
    return _filter_frequent_itemsets(
        _explode_next_tag(prefixes, "b"), frequent_tags, "b"
    ).drop("tags")


def _generate_local_triples(tags_df: DataFrame, frequent_pairs: Stored) -> DataFrame:
    """Generate the same triples as `_generate_triples` without shuffling the lists."""
    prefixes = _filter_frequent_itemsets(
        _explode_next_tag(_explode_next_tag(tags_df, "head"), "a"),
        frequent_pairs,
        "head",
        "a",
    )
    return _filter_frequent_itemsets(
        _explode_next_tag(prefixes, "b"), frequent_pairs, "head", "b"
    ).drop("tags")


def _tag_list_hash() -> Column:
    return F.unhex(F.sha2(F.to_json("tags"), 256))


def _filter_tag_lists(tags_df: DataFrame, allowed_tags: Stored) -> DataFrame:
    """Filter each list to `allowed_tags` and return the distinct lists of two or more tags, with summed weights."""
    distinct_df = _sum_weights(tags_df.where(F.size("tags") > 1), "tags").withColumn(
        "list_id", _tag_list_hash()
    )
    exploded_df = distinct_df.select(
        "list_id", "weight", F.explode("tags").alias("tag")
    )
    filtered_df = (
        lookup_join(exploded_df, allowed_tags, ["tag"], "left_semi", weight="records")
        .groupBy("list_id", "weight")
        .agg(F.sort_array(F.collect_list("tag")).alias("tags"))
    )
    return _sum_weights(filtered_df.where(F.size("tags") > 1), "tags")


def _generate_triples(tags_df: DataFrame, frequent_pairs: Stored) -> DataFrame:
    """Return unaggregated (head, a, b, weight) rows for triples where (head, a) and (head, b) are frequent pairs."""
    list_pairs = _pairs(
        tags_df.where(F.size("tags") > 2).withColumn("list_id", _tag_list_hash()),
        "list_id",
    )
    tags_by_head = (
        _filter_frequent_itemsets(list_pairs, frequent_pairs, "a", "b")
        .groupBy("list_id", "weight", F.col("a").alias("head"))
        .agg(F.sort_array(F.collect_list("b")).alias("tags"))
    )
    return _pairs(tags_by_head, "head")
