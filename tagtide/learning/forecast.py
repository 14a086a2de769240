"""Next-hour forecasts of a hashtag's volume and its probability of trending."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.event_time import DAY_MS, HOUR_MS
from tagtide.learning.linear import fit_least_squares, fit_logistic_regression
from tagtide.operators.ranking import top_k
from tagtide.operators.skew import repartition_for_expansion, lookup_join
from tagtide.operators.trends import DEFAULT_TOP_K, window_counts, with_window_start
from tagtide.scratch import materialize

# Inclusive (min, max) lag ranges, in hours before the target hour.
_LAG_WINDOWS = {
    "n": (0, 0),
    "previous_n": (1, 1),
    "second_last": (2, 2),
    "between": (3, 21),
    "yesterday": (22, 24),
    "last_day": (1, 24),
}


def forecast_volumes(
    records: DataFrame,
    split_ms: int,
    until_ms: int,
    clip_factor: float = 3,
    clip_margin: int = 10,
) -> DataFrame:
    """Train on the hours before `split_ms` and forecast hourly counts from `split_ms` to `until_ms`.

    Return one row per hour and tag used in the preceding 24 hours, with the actual count `n` and
    `predicted`. A forecast uses only data from earlier hours. To make the loss robust to outliers, training
    labels are clipped to `clip_factor` times the trailing 24-hour count plus `clip_margin`.
    """
    start = F.col("start_ms")
    hourly = materialize(
        window_counts(records.where(F.col("timestamp_ms") < until_ms), HOUR_MS)
    ).frame
    train_df = _with_lag_counts(hourly.where(start < split_ms)).where(
        start + HOUR_MS <= split_ms
    )
    # Weight inversely to volume because variance grows with it, and clip sudden spikes, which carry no signal.
    model = fit_least_squares(
        train_df,
        _volume_features(),
        label=F.least("n", clip_factor * F.col("last_day") + clip_margin),
        weight=1 / F.col("last_day"),
    )
    test_df = _with_lag_counts(hourly.where(start >= split_ms - DAY_MS)).where(
        (start >= split_ms) & (start < until_ms)
    )
    predicted = F.greatest(model.score(_volume_features()), F.lit(0.0))
    return with_window_start(
        test_df.select(
            start, "hashtag", "n", "previous_n", predicted.alias("predicted")
        )
    )


def _with_lag_counts(hourly: DataFrame) -> DataFrame:
    """Return one row per hour and recently used tag, with its count in each lag window."""
    lag = F.col("age")
    sums = (
        F.sum(F.when(lag.between(*bounds), F.col("n")).otherwise(0)).alias(name)
        for name, bounds in _LAG_WINDOWS.items()
    )
    # Repartition by tag first so the 25 exploded copies of each count are aggregated without a shuffle.
    return (
        repartition_for_expansion(hourly, "hashtag")
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(24))))
        .groupBy((F.col("start_ms") + lag * HOUR_MS).alias("start_ms"), "hashtag")
        .agg(*sums)
        .where(F.col("last_day") > 0)
    )


def _volume_features() -> dict[str, Column]:
    """Build the volume forecast features.

    The previous hour's count is decomposed because baseline usage persists, spikes decay and
    one-off uses do not recur.
    """
    previous_n = F.col("previous_n")
    return {
        "last_hour": previous_n,
        "stray": F.least(previous_n, F.lit(2)),
        "habit": F.least(previous_n, "yesterday"),
        "surge": F.greatest(
            previous_n - F.greatest("second_last", "yesterday"), F.lit(0)
        ),
        "second_last": F.col("second_last"),
        "between": F.col("between"),
        "steady": F.least("between", 8 * F.col("yesterday"), 24 * previous_n),
        "yesterday": F.col("yesterday"),
        "rhythm": F.least("yesterday", "between"),
    }


def predict_list_entries(
    records: DataFrame, split_ms: int, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Predict the probability of being in the next hour's top `k`, for each tag and hour from `split_ms` on.

    The model trains only on hours whose following hour ended by `split_ms`.
    """
    start = F.col("start_ms")
    hourly = materialize(window_counts(records, HOUR_MS)).frame
    labelled = lookup_join(
        hourly, _hourly_top_lists(hourly, k), ["start_ms"], weight="listed_n"
    ).select(
        start,
        "hashtag",
        "n",
        "bar",
        F.array_contains("list", F.col("hashtag")).cast("int").alias("listed"),
        F.array_contains("next_list", F.col("hashtag"))
        .eqNullSafe(True)
        .alias("listed_next"),
        (F.col("hashtag") <= F.col("last_listed")).cast("int").alias("wins_ties"),
    )
    train_df = _with_trailing_stats(labelled.where(start + 2 * HOUR_MS <= split_ms))
    model = fit_logistic_regression(train_df, _entry_features(), F.col("listed_next"))
    probability = 1 / (1 + F.exp(-model.score(_entry_features())))
    test_df = _with_trailing_stats(labelled.where(start >= split_ms - DAY_MS)).where(
        start >= split_ms
    )
    return with_window_start(
        test_df.select(
            start, "hashtag", "n", "listed_next", probability.alias("probability")
        )
    )


def _hourly_top_lists(hourly: DataFrame, k: int) -> DataFrame:
    """Return each hour's top-k list, the next hour's list, and the count (`bar`) and tag at the cutoff rank."""
    is_next_hour = F.col("hours_ahead") == 1
    return (
        top_k(hourly, k)
        .withColumn("hours_ahead", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy((F.col("start_ms") - F.col("hours_ahead") * HOUR_MS).alias("start_ms"))
        .agg(
            F.collect_list(F.when(~is_next_hour, F.col("hashtag"))).alias("list"),
            F.collect_list(F.when(is_next_hour, F.col("hashtag"))).alias("next_list"),
            F.min(F.when(~is_next_hour, F.col("n"))).alias("bar"),
            F.sum(F.when(~is_next_hour, F.col("n"))).alias("listed_n"),
            F.max_by("hashtag", F.when(~is_next_hour, F.col("rank"))).alias(
                "last_listed"
            ),
        )
    )


def _with_trailing_stats(df: DataFrame) -> DataFrame:
    """Add per-tag rolling sums over the 24 hours preceding each row's hour."""

    def trailing_sum(column: str, max_lag_hours: int, min_lag_hours: int = 1) -> Column:
        by_tag = Window.partitionBy("hashtag").orderBy("start_ms")
        window = by_tag.rangeBetween(-max_lag_hours * HOUR_MS, -min_lag_hours * HOUR_MS)
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    return df.withColumns(
        {
            "recent_n": trailing_sum("n", 2),
            "last_day_n": trailing_sum("n", 24),
            "yesterday_n": trailing_sum("n", 24, 22),
            "last_day_listed": trailing_sum("listed", 24),
        }
    )


def _entry_features() -> dict[str, Column]:
    """Build features normalized by the top-k cutoff count so the model generalizes across traffic levels."""
    cutoff = F.col("bar")
    return {
        "listed": F.col("listed"),
        "lead": F.log(F.col("n") / cutoff),
        "recent": F.log1p(F.col("recent_n") / cutoff),
        "last_day": F.log1p(F.col("last_day_n") / cutoff),
        "yesterday": F.log1p(F.col("yesterday_n") / cutoff),
        "last_day_listed": F.log1p("last_day_listed"),
        "low_bar": 1 / cutoff,
        "wins_ties": F.col("wins_ties") / cutoff,
    }
