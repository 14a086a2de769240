"""Hashtag spelling normalization and typo correction."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.event_time import DAY_MS
from tagtide.functions.text import compatibility_form, lower_case
from tagtide.operators.forests import replace_with_roots, find_roots
from tagtide.operators.ranking import most_frequent, top_k
from tagtide.operators.skew import (
    repartition_for_expansion,
    with_join_hint,
    is_crowded,
    lookup_join,
)
from tagtide.operators.trends import (
    DEFAULT_TOP_K,
    total_counts,
    window_counts,
    with_window_start,
)
from tagtide.scratch import materialize

# Limit false positives: tags that are shorter, or closer in frequency, are often distinct words one edit apart.
TYPO_MIN_LENGTH, TYPO_MIN_RATIO = 5, 5


def preferred_spellings(records: DataFrame) -> DataFrame:
    """Map each spelling to the most frequent variant that differs only in case, accent encoding or width."""
    spellings = _normalize_spellings(total_counts(records))
    # Most groups have a single spelling and need no entry in the lookup.
    variant_groups = _group_spellings(spellings).where(F.col("members") > 1)
    return lookup_join(
        spellings, variant_groups, ["folded"], "left", weight="members"
    ).select(
        "hashtag",
        "n",
        "folded",
        F.coalesce("group_n", "n").alias("group_n"),
        F.coalesce("preferred", "hashtag").alias("preferred"),
    )


def misspellings(
    records: DataFrame,
    min_length: int = TYPO_MIN_LENGTH,
    min_ratio: int = TYPO_MIN_RATIO,
) -> DataFrame:
    """Find lowercased tags at edit distance 1 from a tag that is at least `min_ratio` times as frequent."""
    return _find_typos(total_counts(records, caseless=True), min_length, min_ratio)


def corrected_trend_lists(
    records: DataFrame, width_ms: int = DAY_MS, length: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rank trends per window, counting all variants and typos of a tag under its preferred spelling.

    Preferred spellings are chosen from counts across all windows, so a trend has the same name in each.
    Per window, `spellings` counts the distinct spellings and `corrected_n` the occurrences of non-preferred ones.
    """
    counts = materialize(window_counts(records, width_ms)).frame
    corrections = _build_corrections(
        counts.groupBy("hashtag").agg(F.sum("n").alias("n"))
    )
    corrected = (
        lookup_join(counts, corrections, ["hashtag"], "left")
        .groupBy("start_ms", F.coalesce("correct", "hashtag").alias("hashtag"))
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("spellings"),
            F.sum(F.when(F.col("correct").isNotNull(), F.col("n")).otherwise(0)).alias(
                "corrected_n"
            ),
        )
    )
    return with_window_start(top_k(corrected, length))


def _build_corrections(counts: DataFrame) -> DataFrame:
    """Build a (hashtag, correct) lookup that maps non-preferred variants and typos to their preferred spelling."""
    spellings = _normalize_spellings(counts)
    groups = materialize(_group_spellings(spellings))
    typos = _find_typos(
        groups.frame.select("folded", "group_n").toDF("hashtag", "n"),
        TYPO_MIN_LENGTH,
        TYPO_MIN_RATIO,
    )
    # Resolve chains of typos transitively.
    typo_roots = find_roots(
        typos.select(F.col("hashtag").alias("node"), F.col("intended").alias("parent"))
    )
    return (
        lookup_join(
            replace_with_roots(spellings, "folded", typo_roots),
            groups,
            ["folded"],
            weight="members",
        )
        .where(F.col("hashtag") != F.col("preferred"))
        .select("hashtag", F.col("preferred").alias("correct"))
    )


def _normalize_spellings(counts: DataFrame) -> DataFrame:
    return materialize(
        counts.withColumn("folded", lower_case(compatibility_form(F.col("hashtag"))))
    ).frame


def _group_spellings(spellings: DataFrame) -> DataFrame:
    return spellings.groupBy("folded").agg(
        F.count("*").alias("members"),
        F.sum("n").alias("group_n"),
        most_frequent("hashtag", "n").alias("preferred"),
    )


def _find_typos(counts: DataFrame, min_length: int, min_ratio: int) -> DataFrame:
    """Find likely typos in (hashtag, n) counts, returning each with its `intended` tag and that tag's `intended_n`.

    Two tags are within edit distance 1 if and only if they match a common pattern: a prefix, one
    optional character and a suffix. Only a pattern's most frequent tag can be the best correction,
    so no pairwise comparison is needed.

    Tags matching a pattern share the half without the optional character, so that half serves as a
    blocking key: tags are shuffled by it, and their many patterns are generated and matched within each
    task. Patterns are shuffled only for halves too skewed for one task, after being aggregated to their
    most frequent tag.
    """
    if min_ratio <= 1:
        raise ValueError("the intended tag must be more common than its misspelling")
    tags = _with_halves(
        materialize(counts.where(F.length("hashtag") >= min_length)).frame
    )
    is_hot = is_crowded(tags, _half_text())
    candidates = _most_frequent_by_half(tags.where(~is_hot), min_ratio).union(
        _most_frequent_by_pattern(tags.where(is_hot), min_ratio)
    )
    # Materialize the few matches so the tasks that sort the patterns do not also run a second sort.
    matches = materialize(
        candidates.where(F.col("leader_n") >= min_ratio * F.col("n"))
    ).frame
    return matches.groupBy("hashtag", "n").agg(
        most_frequent("leader", "leader_n").alias("intended"),
        F.max("leader_n").alias("intended_n"),
    )


def _most_frequent_by_half(tags: DataFrame, min_ratio: int) -> DataFrame:
    """Pair each tag with the most frequent tag for each of its patterns, partitioning by half.

    A tag is skipped unless it shares its half with one whose count differs by a factor of at least `min_ratio`.
    """
    n = F.col("n")
    half_window = Window.partitionBy("half_text")
    pattern_window = Window.partitionBy("half_text", "gap", "rest").orderBy(
        n.desc(), "hashtag"
    )
    candidates = (
        repartition_for_expansion(tags, _half_text())
        .withColumn("half_text", _half_text())
        .withColumns(
            {
                "least_n": F.min(n).over(half_window),
                "most_n": F.max(n).over(half_window),
            }
        )
        .where((F.col("most_n") >= min_ratio * n) | (n >= min_ratio * F.col("least_n")))
    )
    return _with_patterns(candidates).select(
        "hashtag",
        n,
        F.first("hashtag").over(pattern_window).alias("leader"),
        F.first(n).over(pattern_window).alias("leader_n"),
    )


def _most_frequent_by_pattern(tags: DataFrame, min_ratio: int) -> DataFrame:
    """Pair each tag with the most frequent tag for each of its patterns, if that occurs at least `min_ratio` times."""
    top_tags = materialize(
        _with_patterns(tags.where(F.col("n") >= min_ratio))
        .groupBy("gap", "rest")
        .agg(
            most_frequent("hashtag", "n").alias("leader"), F.max("n").alias("leader_n")
        )
    )
    patterns = _with_patterns(repartition_for_expansion(tags, "hashtag"))
    return patterns.join(with_join_hint(top_tags), ["gap", "rest"]).select(
        "hashtag", "n", "leader", "leader_n"
    )


def _half_lengths(rest_length: Column) -> Column:
    """Return a pattern's first-half length and negated second-half length. Each gap leaves exactly one half intact."""
    return F.array(F.ceil(rest_length / 2), -F.floor(rest_length / 2) - 1).cast(
        "array<int>"
    )


def _with_halves(tags: DataFrame) -> DataFrame:
    """Explode each tag into three rows, one per `half` of its patterns with and without the optional character."""
    length = F.length("hashtag")
    return tags.withColumn(
        "half",
        F.explode(F.array_union(_half_lengths(length), _half_lengths(length - 1))),
    )


def _half_text() -> Column:
    tag, half = F.col("hashtag"), F.col("half")
    return F.when(half >= 0, F.left(tag, half)).otherwise(F.right(tag, -half))


def _with_patterns(tags: DataFrame) -> DataFrame:
    """Explode each tag into the patterns that leave its `half` intact.

    `gap` is the position of the optional character, and `rest` is the tag without that character.
    """
    tag = F.col("hashtag")
    half = F.col("half")
    gap = F.col("gap")
    gap_width = F.col("filled")
    rest_length = F.length(tag) - gap_width
    gap_positions = F.when(half >= 0, F.sequence(half, rest_length)).otherwise(
        F.sequence(F.lit(0), rest_length + half)
    )
    return (
        tags.withColumn("filled", F.explode(F.array(F.lit(0), F.lit(1))))
        .where(F.array_contains(_half_lengths(rest_length), half))
        .withColumn("gap", F.explode(gap_positions))
        .withColumn(
            "rest", F.concat(F.left(tag, gap), F.substr(tag, gap + gap_width + 1))
        )
    )
