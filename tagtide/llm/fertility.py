"""Quality filters based on tokenizer fertility, measured with public vocabularies.

Prose in a given language has a fairly stable number of characters per token. Symbol-heavy, all-caps and
mis-encoded text needs far more tokens for its length or triggers byte fallback, while repetitive text
uses few distinct tokens. Each metric must therefore fall within bounds derived from the corpus for the
document's language, or for its script if the language is unknown or rare.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.arrays import row_indices, row_sums, unpack_lists
from tagtide.llm.encoders import RankFileEncoder, SentencePieceEncoder, load_encoder
from tagtide.llm.frames import WIDE_SLICE_BYTES, map_texts, unnest_columns, nest_columns
from tagtide.llm.segments import Distinct, split_segments
from tagtide.llm.words import WHITESPACE, ByteCounts, Words, count_repeated_lines
from tagtide.operators.skew import lookup_join
from tagtide.scratch import Stored, materialize

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
# Entropy is normalised by the maximum possible for the text, capped at this many bits.
_FULL_ENTROPY_BITS = 8

# UTF-8 lead bytes of the letters in each script.
_SCRIPTS = {
    "none": b"",
    "Latin": string.ascii_letters.encode() + bytes(range(0xC3, 0xCA)),
    "Greek": range(0xCE, 0xD0),
    "Cyrillic": range(0xD0, 0xD5),
    "Armenian": range(0xD5, 0xD7),
    "Hebrew": range(0xD7, 0xD8),
    "Arabic": range(0xD8, 0xDC),
    "Brahmic": range(0xE0, 0xE1),
    "Kana": range(0xE3, 0xE4),
    "Han": range(0xE4, 0xEA),
    "Hangul": range(0xEA, 0xEE),
}

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "script string, chars_per_token double, fallback_share double, token_entropy double"
)

_Vocabulary = SentencePieceEncoder | RankFileEncoder


@dataclass(frozen=True)
class FertilityRules:
    """Thresholds for the base rules and the outlier bounds.

    The bounds are Tukey fences, `fence` interquartile ranges beyond the quartiles of a document's peer group.
    These would be too narrow in a uniform corpus, so the per-metric settings give a minimum margin from the median.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 1.5
    chars_per_token_factors: tuple[float, float] = (0.85, 1.8)
    extra_fallback: float = 0.15
    entropy_factor: float = 0.88
    # Minimum number of documents passing the base rules for a language or script to get its own bounds.
    min_peers: int = 20


def measure_fertility(
    docs: DataFrame, vocab_paths: Sequence[str], keep: Sequence[str] | None = None
) -> DataFrame:
    """Append metrics computed over the full `text` to the columns in `keep` (default: all), without a shuffle.

    n_words, word_chars   number of words delimited by ASCII whitespace, and their total code points
    n_symbols             number of characters in the set #*$%&|<>
    n_dup_lines           number of non-blank lines that duplicate an earlier line
    n_repeat_words        number of words in a trigram that occurs more than once in the text
    script                dominant script by letter count, or 'none'
    chars_per_token       code points per token
    fallback_share        fraction of tokens that are raw bytes or partial characters
    token_entropy         token entropy, normalised by the smaller of log2(tokens) and 8 bits

    The last three are averaged over `vocab_paths`, which must be .model or .tiktoken files. Null text is
    treated as empty, and all its numeric metrics are 0.
    """
    encoders = [load_encoder(docs.sparkSession, path) for path in vocab_paths]
    if not encoders or not all(
        isinstance(encoder, _Vocabulary) for encoder in encoders
    ):
        raise ValueError("give one or more SentencePiece models or tiktoken rank files")
    encoders_bc = docs.sparkSession.sparkContext.broadcast(encoders)
    return map_texts(
        docs,
        lambda texts: _compute_text_metrics(texts, encoders_bc.value),
        _METRICS_SCHEMA,
        keep=keep,
        slice_bytes=WIDE_SLICE_BYTES,
    )


def _compute_text_metrics(
    texts: pa.BinaryArray, encoders: Sequence[_Vocabulary]
) -> list[np.ndarray]:
    byte_counts = ByteCounts(texts)
    words = Words.of(texts)
    segments = Distinct.of(split_segments(texts))
    char_counts = byte_counts.code_points
    token_metrics = [
        _compute_token_metrics(
            encoder.encode_segments(segments), encoder.is_fallback, char_counts
        )
        for encoder in encoders
    ]
    return [
        words.counts,
        char_counts - byte_counts.among(WHITESPACE),
        byte_counts.among(_SYMBOLS),
        count_repeated_lines(texts),
        words.repeated_counts(_REPEAT_WINDOW),
        np.array([*_SCRIPTS], object)[
            np.argmax(
                [byte_counts.among(lead_bytes) for lead_bytes in _SCRIPTS.values()],
                axis=0,
            )
        ],
        *np.mean(token_metrics, axis=0),
    ]


def _compute_token_metrics(
    id_lists: pa.ListArray, is_fallback: np.ndarray, char_counts: np.ndarray
) -> list[np.ndarray]:
    token_ids, offsets = unpack_lists(id_lists)
    token_counts = np.maximum(np.diff(offsets), 1)
    doc_token_keys, frequencies = np.unique(
        row_indices(offsets) * len(is_fallback) + token_ids, return_counts=True
    )
    doc_indices = doc_token_keys // len(is_fallback)
    probabilities = frequencies / token_counts[doc_indices]
    entropy_bits = np.bincount(
        doc_indices, probabilities * np.log2(1 / probabilities), len(token_counts)
    )
    normalised_entropy = entropy_bits / np.clip(
        np.log2(token_counts), 1, _FULL_ENTROPY_BITS
    )
    return [
        char_counts / token_counts,
        row_sums(is_fallback[token_ids], offsets) / token_counts,
        normalised_entropy,
    ]


def evaluate_fertility(
    docs: DataFrame,
    vocab_paths: Sequence[str],
    rules: FertilityRules = FertilityRules(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate (text, lang) rows, returning `lang`, the `measure_fertility` output, `base_failed`, `kept` and `reason`.

    The base rules reject text with too few words or too many repeated words, including null or empty text.
    Quartiles are exact to three decimals and use all rows that pass the base rules, including duplicates.
    If `lang` is missing, null or rare, the peer group is the documents with the same script; if the script is
    also rare, only the base rules apply. Bounds are inclusive. `reason` names the first failed rule and is
    null for kept rows. Empty input produces an empty result.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    metrics_df = measure_fertility(
        docs, vocab_paths, None if keep is None else [*keep, "lang"]
    )
    materialized_df = materialize(
        metrics_df.withColumn("base_failed", base_failed)
    ).frame
    lang = (
        F.col("lang")
        if "lang" in map(str.lower, materialized_df.columns)
        else F.lit(None)
    )
    nested_df = nest_columns(
        materialized_df,
        lang=F.concat(F.lit("lang:"), lang),
        script=F.concat(F.lit("script:"), "script"),
    )
    group_bounds = _compute_tukey_fences(nested_df, rules)
    for join_key in ("lang", "script"):
        bounds_lookup = group_bounds.select(
            F.col("peers").alias(join_key), F.col("band").alias(f"band_of_{join_key}")
        )
        nested_df = lookup_join(nested_df, bounds_lookup, [join_key], "left")
    row = F.col("row")
    bounds = F.coalesce("band_of_lang", "band_of_script")
    reason = (
        F.when(row["base_failed"], "base")
        .when(row["fallback_share"] > bounds["most_fallback"], "fallback_share")
        .when(
            ~row["chars_per_token"].between(
                bounds["fewest_chars"], bounds["most_chars"]
            ),
            "chars_per_token",
        )
        .when(row["token_entropy"] < bounds["least_entropy"], "token_entropy")
    )
    return unnest_columns(nested_df, kept=reason.isNull(), reason=reason)


def _compute_tukey_fences(nested_df: DataFrame, rules: FertilityRules) -> Stored:
    """Return outlier bounds as (peers, band) for each language and script with enough documents passing the base rules."""

    def compute_fences(metric: str) -> tuple[Column, Column, Column]:
        # An exact percentile holds every distinct value in memory, so round to limit cardinality.
        quartiles = F.percentile(
            F.rint(F.col("row")[metric] * 1000) / 1000, [0.25, 0.5, 0.75]
        )
        margin = rules.fence * (quartiles[2] - quartiles[0])
        return quartiles[0] - margin, quartiles[1], quartiles[2] + margin

    lower_chars, median_chars, upper_chars = compute_fences("chars_per_token")
    _, median_fallback, upper_fallback = compute_fences("fallback_share")
    lower_entropy, median_entropy, _ = compute_fences("token_entropy")
    bounds = F.struct(
        F.least(lower_chars, median_chars * rules.chars_per_token_factors[0]).alias(
            "fewest_chars"
        ),
        F.greatest(upper_chars, median_chars * rules.chars_per_token_factors[1]).alias(
            "most_chars"
        ),
        F.greatest(upper_fallback, median_fallback + rules.extra_fallback).alias(
            "most_fallback"
        ),
        F.least(lower_entropy, median_entropy * rules.entropy_factor).alias(
            "least_entropy"
        ),
    )
    valid_df = nested_df.where(~F.col("row.base_failed")).select(
        "row", F.explode(F.array("lang", "script")).alias("peers")
    )
    bounds_df = (
        valid_df.where(F.col("peers").isNotNull())
        .groupBy("peers")
        .agg(F.count("*").alias("n"), bounds.alias("band"))
    )
    return materialize(bounds_df.where(F.col("n") >= rules.min_peers))
