"""Allow or block URLs using rules, falling back to gradient-boosted trees over lexical and suffix features.

Parsing, features, rules and trees all use built-in expressions, so scoring needs no Python worker, and no shuffle
as long as the suffix counts can be broadcast. Only training collects rows to the driver: a bounded feature sample.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.boosting import GradientBoosting
from tagtide.llm.frames import unnest_columns, nest_columns
from tagtide.llm.model_files import load_arrays, save_arrays
from tagtide.llm.sampling import bounded_sample
from tagtide.operators.skew import lookup_join
from tagtide.scratch import Stored, materialize, measure_frame
from tagtide.sources import files

ALLOW, BLOCK = "allow", "block"

# Keywords in the hostnames of gambling, adult, pharmacy, advertising and piracy sites.
SUSPECT_WORDS = (
    *("bet", "bets", "betting", "casino", "jackpot", "poker", "slots"),
    *("adult", "escort", "porn", "sex", "xxx"),
    *("cialis", "pills", "viagra"),
    *("ads", "adserver", "clicks", "spam", "tracker"),
    *("crack", "keygen", "torrent", "warez"),
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

_LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)'), '[^&;]+')",
    "escapes": "regexp_count(url, '%[0-9A-Fa-f]{2}')",
    "entropy": """aggregate(
        transform(
            array_distinct(regexp_extract_all(url, '(?s).', 0)),
            letter -> 1 - length(replace(url, letter)) / length(url)),
        0D,
        (bits, share) -> bits - share * log2(share))""",
}
# Suffixes that are target- and frequency-encoded from the labelled URLs: top-level domain, domain and file extension.
_SUFFIXES = {
    "top_domain": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": "regexp_extract(path, '[.]([A-Za-z0-9]{1,8})$')",
}
_FEATURES = [
    *_LEXICAL_FEATURES,
    *(f"{kind}_{metric}" for kind in _SUFFIXES for metric in ("blocked", "share")),
]
# Encoding rarer suffixes would leak training labels into the features.
_MIN_SUFFIX_EXAMPLES = 20


@dataclass(frozen=True)
class Rule:
    """Allows or blocks URLs on `host` (given in lowercase) and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )


@dataclass(frozen=True)
class SuffixStatistics:
    """A (suffix, seen, blocked) lookup table of labelled and blocked URL counts for one kind of suffix."""

    counts: Stored
    examples: int
    prior: float

    def attach(self, df: DataFrame, kind: str) -> DataFrame:
        """Add the suffix's block rate, smoothed towards the prior, and its relative frequency among all examples."""
        n_seen, n_blocked = (F.coalesce(name, F.lit(0)) for name in ("seen", "blocked"))
        smoothed_rate = (n_blocked + _MIN_SUFFIX_EXAMPLES * self.prior) / (
            n_seen + _MIN_SUFFIX_EXAMPLES
        )
        return (
            lookup_join(
                df,
                self.counts.select(F.col("suffix").alias(kind), "seen", "blocked"),
                [kind],
                "left",
            )
            .withColumns(
                {
                    f"{kind}_blocked": smoothed_rate,
                    f"{kind}_share": n_seen / max(self.examples, 1),
                }
            )
            .drop("seen", "blocked")
        )


@dataclass(frozen=True)
class UrlModel:
    """Statistics for each kind of suffix, and the tree ensemble as a SQL expression over the features."""

    suffixes: Mapping[str, SuffixStatistics]
    log_odds_sql: str

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the counts to a new `path`.suffixes directory, then commit the model by writing the file `path`."""
        for target in (path, f"{path}.suffixes"):
            if files.exists(spark, target):
                raise FileExistsError(target)
        for kind, statistics in self.suffixes.items():
            statistics.counts.frame.write.parquet(f"{path}.suffixes/{kind}")
        totals = [
            (statistics.examples, statistics.prior)
            for statistics in self.suffixes.values()
        ]
        save_arrays(
            spark,
            path,
            "URL",
            kinds=[*self.suffixes],
            totals=totals,
            trees=self.log_odds_sql,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "UrlModel":
        """Load a saved model. Its trees are executed as SQL, so only load files from trusted sources."""
        arrays = load_arrays(spark, path, "URL")
        if "kinds" not in arrays:
            raise ValueError(
                f"{path} holds a URL model without a table of suffixes; fit and save it again"
            )
        suffix_stats = {}
        for kind, (n_examples, prior) in zip(
            arrays["kinds"].tolist(), arrays["totals"].tolist()
        ):
            counts_df = spark.read.parquet(files.escape_glob(f"{path}.suffixes/{kind}"))
            suffix_stats[kind] = SuffixStatistics(
                measure_frame(counts_df), int(n_examples), prior
            )
        return cls(suffix_stats, str(arrays["trees"]))


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `host`, `path`, and the `rule` and `verdict` of the longest matching rule (both null if none matches).

    The host runs from the first '://' to the next '/', '?' or '#', with A-Z lowercased; the path continues up
    to '?' or '#'. Both are empty if `url` is null or lacks '://'. Ties in rule length go to the rule with the
    longer host, then to the blocking rule.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed_df = nest_columns(
        pages, host=host, path=F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    )
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule:string,verdict:string>")
    )
    for rule in sorted(
        rules,
        key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == BLOCK),
        reverse=True,
    ):
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        best_match = best_match.when(
            is_match, F.struct(name.alias("rule"), verdict.alias("verdict"))
        )
    return unnest_columns(
        parsed_df,
        host=F.col("host"),
        path=F.col("path"),
        rule=best_match["rule"],
        verdict=best_match["verdict"],
    )


def label_by_host_words(
    pages: DataFrame, keywords: Sequence[str] = SUSPECT_WORDS
) -> DataFrame:
    """Generate weak (url, verdict) labels for an unlabelled crawl, blocking URLs with a host token in `keywords`.

    The keywords are not model features. The trees learn the structure of these URLs and generalise to similar ones.
    """
    host_tokens = F.split("host", "[^a-z]+")
    verdict = F.when(
        F.arrays_overlap(host_tokens, F.lit([*keywords]).cast("array<string>")), BLOCK
    ).otherwise(ALLOW)
    return apply_rules(pages.select("url"), []).select("url", verdict.alias("verdict"))


def fit_url_model(
    labels: DataFrame,
    max_examples: int = 20_000,
    boosting: GradientBoosting = GradientBoosting(),
) -> UrlModel:
    """Fit a model on distinct (url, verdict) rows. The trees use a hash-based sample of at most `max_examples`.

    Suffix statistics use all distinct rows. Suffixes with fewer than 20 examples fall back to the prior.
    Rows with a null in either column are ignored. Unless both verdicts are present, every URL scores 0.5.
    """
    valid_df = labels.select(
        "url", (F.col("verdict") == BLOCK).alias("blocked")
    ).dropna()
    examples = materialize(valid_df.distinct(), blocked=F.count_if("blocked"))
    suffix_stats = _suffix_statistics(examples)
    sample_df = _with_features(
        apply_rules(bounded_sample(examples.frame, max_examples), []), suffix_stats
    )
    rows = sorted(sample_df.select("row.blocked", *_SUFFIXES, *_FEATURES).collect())
    examples.discard()
    features = np.reshape(
        [row[-len(_FEATURES) :] for row in rows], (-1, len(_FEATURES))
    )
    return UrlModel(
        suffix_stats,
        boosting.fit(features, np.array([row[0] for row in rows], bool), _FEATURES),
    )


def _suffix_statistics(examples: Stored) -> dict[str, SuffixStatistics]:
    """Compute exact suffix counts over all examples.

    Each kind is sized separately, since usually only the domain table is too large to broadcast.
    """
    suffix_map = F.map_from_arrays(
        F.lit([*_SUFFIXES]), F.array(*map(F.expr, _SUFFIXES.values()))
    )
    counts_df = materialize(
        apply_rules(examples.frame, [])
        .select("blocked", F.explode(suffix_map).alias("kind", "suffix"))
        .groupBy("kind", "suffix")
        .agg(F.count("*").alias("seen"), F.count_if("blocked").alias("blocked"))
        .where(F.col("seen") >= _MIN_SUFFIX_EXAMPLES)
    ).frame
    prior = examples.metrics["blocked"] / max(examples.rows, 1)
    return {
        kind: SuffixStatistics(
            measure_frame(counts_df.where(F.col("kind") == kind).drop("kind")),
            examples.rows,
            prior,
        )
        for kind in _SUFFIXES
    }


def _with_features(
    parsed_df: DataFrame, suffix_stats: Mapping[str, SuffixStatistics]
) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    df = nest_columns(parsed_df, url=url, host=F.col("host"), path=F.col("path"))
    for kind, statistics in suffix_stats.items():
        df = statistics.attach(df.withColumn(kind, F.expr(_SUFFIXES[kind])), kind)
    return df.withColumns(
        {name: F.expr(sql).cast("double") for name, sql in _LEXICAL_FEATURES.items()}
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel,
    block_threshold: float = 0.8,
) -> DataFrame:
    """Run `apply_rules` and add the model's `block_score` in [0, 1], which sets the verdict if no rule matches.

    A null URL is treated as an empty string. Rows are scored independently, and duplicates are preserved.
    """
    score = F.expr(f"1 / (1 + exp(-({model.log_odds_sql})))")
    scored_df = _with_features(apply_rules(pages, rules), model.suffixes).select(
        "row", score.alias("score")
    )
    model_verdict = F.when(F.col("score") > block_threshold, BLOCK).otherwise(ALLOW)
    return unnest_columns(
        scored_df,
        verdict=F.coalesce("row.verdict", model_verdict),
        block_score=F.col("score"),
    )
