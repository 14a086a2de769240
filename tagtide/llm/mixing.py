"""Resample a corpus so that its sources contribute words in proportion to given weights.

Each source gets a target word count and a sampling rate: the target divided by its actual word count.
Each document is emitted floor(rate) times, plus once more if a hash of its id falls below the rate's
fractional part. Only built-in functions are used, and no text is shuffled unless the sources table is
too large to broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.frames import unnest_columns, nest_columns
from tagtide.llm.sampling import draw
from tagtide.llm.words import WORD_PATTERN
from tagtide.operators.skew import with_join_hint, lookup_join, with_row_index
from tagtide.scratch import Stored, materialize

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan holding each document's word count and each source's target, rate and seed."""

    _sizes: DataFrame
    _sources: Stored

    def allotments(self) -> DataFrame:
        """Return (doc_id, size, source_size, target, taken, copies, source) per planned row, with sizes in words."""
        copies = _copy_count(F.col("seed"))
        return self._with_rates(self._sizes).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
            "source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Emit each row as many times as the plan samples it. Rows from sources not in the plan are dropped."""
        docs_with_rates = self._with_rates(
            nest_columns(docs, doc_id=F.col("doc_id"), key=_source_key(F.col("source")))
        )
        return unnest_columns(
            docs_with_rates.select(
                "row",
                F.explode(
                    F.array_repeat(F.lit(0), _copy_count(F.col("seed")).cast("int"))
                ),
            )
        )

    def _with_rates(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self._sources, ["key"], weight="documents")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_rate: float = 3.0,
    seeds: Sequence[int] = range(16),
) -> MixPlan:
    """Build a sampling plan for (doc_id, text, source) rows.

    `weights` is either a mapping from source to weight (0 for missing sources) or a sequence assigned
    round-robin to the sources in code point order. The targets sum to `share` of the total word count.
    Each is capped at `max_rate` times its source's size, and the excess is redistributed by weight.

    A few long documents can push a small source's sample far from its target, so each source uses the
    seed in `seeds` whose sample is closest to the target. Pass a single seed for plain sampling.

    Null is a separate source and sorts last. Null or blank texts have size 0 and are sampled normally,
    but sources with no words are excluded. Rows with the same source and id, including null, are all counted
    and sampled together. Empty input gives an empty mix. Results are deterministic regardless of partitioning.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    key = _source_key(F.col("source"))
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count.alias("size"))
    ).frame.withColumn("key", key)
    totals = doc_sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = materialize(_with_weights(totals, weights), words=F.sum("source_size"))

    cap = F.col("source_size") * float(max_rate)
    uncapped_target = F.col("weight") * _words_per_weight(
        sources.frame, cap, share * (sources.metrics["words"] or 0)
    )
    rate = F.when(cap == 0, 0.0).otherwise(
        F.least(uncapped_target / F.col("source_size"), F.lit(float(max_rate)))
    )
    rates = sources.select(
        "key",
        "documents",
        "source_size",
        F.least(uncapped_target, cap).alias("target"),
        rate.alias("rate"),
    )
    return MixPlan(doc_sizes, materialize(_with_best_seed(doc_sizes, rates, seeds)))


def _source_key(source: Column) -> Column:
    """Return a non-null join key that preserves the sort order of sources, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _with_weights(totals: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        weight_by_key = F.map_from_arrays(
            F.array(*(_source_key(F.lit(source)) for source in weights)), F.lit(values)
        )
        return totals.withColumn(
            "weight", F.coalesce(weight_by_key[F.col("key")], F.lit(0.0))
        )
    weight_index = (F.col("position") % len(values)).cast("int")
    return with_row_index(totals, "position", [], "key").withColumn(
        "weight", F.get(F.lit(values), weight_index)
    )


def _words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Find the water-filling level at which the targets min(level * weight, cap) sum to the budget or are all capped."""
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _with_best_seed(
    doc_sizes: DataFrame, rates: Stored, seeds: Sequence[int]
) -> DataFrame:
    seed_errors = (
        F.struct(
            F.abs(F.sum(F.col("size") * _copy_count(seed)) - F.max("target")).alias(
                "miss"
            ),
            seed.alias("seed"),
        )
        for seed in (F.lit(value).cast("long") for value in seeds)
    )
    joined = lookup_join(doc_sizes, rates, ["key"], weight="documents")
    return (
        joined.groupBy("key")
        .agg(F.array_min(F.array(*seed_errors))["seed"].alias("seed"))
        .join(with_join_hint(rates), "key")
    )


def _copy_count(seed: Column) -> Column:
    base_copies = F.floor("rate")
    return base_copies + (
        draw(seed, "key", "doc_id") < F.col("rate") - base_copies
    ).cast("long")
