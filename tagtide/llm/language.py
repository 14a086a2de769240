"""Language identification using word frequencies, with backoff to character n-grams for unknown words.

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word
is scored by the mean log frequency of its known 4-grams, backing off to 3-grams, and so on. A language that
lacks the word or n-gram gets a fixed low frequency. The language with the highest total score is predicted.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.arrays import (
    list_offsets,
    concat_ranges,
    row_indices,
    row_sums,
    decode_strings,
    unpack_bytes,
)
from tagtide.llm.frames import WIDE_SLICE_BYTES, as_bytes, map_texts
from tagtide.llm.model_files import load_arrays, save_arrays
from tagtide.llm.sampling import draw
from tagtide.llm.segments import Distinct, DirectMappedCache, split_segments
from tagtide.llm.words import hash_spans
from tagtide.operators.skew import repartition_for_expansion
from tagtide.scratch import materialize

UNDETERMINED = "und"

_LETTER_RUN = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_WHOLE_WORD, _LONGEST_GRAM = 0, 4
# Longer words are represented only by their n-grams, which bounds the size of an entry.
_LONGEST_WORD = 40
_UNSEEN_FREQUENCY = 1e-7
_MAX_LANGUAGES = 1000
_MIN_FREQUENCY = 1e-5


def extract_words(texts: pa.BinaryArray) -> pa.ListArray:
    """Split each text into lowercase runs of letters, including their combining marks."""
    return pa.array(
        [_LETTER_RUN.findall(text.lower()) for text in decode_strings(texts)],
        pa.list_(pa.string()),
    )


@dataclass(frozen=True)
class LanguageModel:
    """Sparse mapping from word and n-gram hashes to per-language log frequencies, relative to the unseen frequency."""

    languages: Sequence[str]
    keys: pd.Index
    bounds: np.ndarray
    speakers: np.ndarray
    gains: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        save_arrays(spark, path, "language", **asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        arrays = load_arrays(spark, path, "language")
        return cls(
            arrays.pop("languages").tolist(), pd.Index(arrays.pop("keys")), **arrays
        )

    def predict(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and its softmax confidence for each text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        segments = Distinct.of(split_segments(texts))
        scores = self._memo.apply(self._segment_scores, segments.values)
        by_segment = scores.flatten().to_numpy().reshape(-1, 1 + len(self.languages))
        indices = segments.indices.to_numpy().astype(np.intp)
        n_words, *sums = (
            row_sums(column[indices], segments.bounds) for column in by_segment.T.copy()
        )
        # Words in a text are not independent, so scale the scores by the square root of the word count.
        logits = np.array(sums) / np.sqrt(np.maximum(n_words, 1))
        confidence = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        predictions = np.array(self.languages, object)[logits.argmax(axis=0)]
        return np.where(n_words > 0, predictions, UNDETERMINED), np.where(
            n_words > 0, confidence, 0.0
        )

    @cached_property
    def _memo(self) -> DirectMappedCache:
        return DirectMappedCache()

    def _segment_scores(self, segments: pa.BinaryArray) -> pa.FixedSizeListArray:
        """Return each segment's word count followed by its score for each language."""
        words = extract_words(segments)
        offsets = list_offsets(words)
        sums = [
            row_sums(column, offsets)
            for column in self.word_scores(as_bytes(words.flatten())).T
        ]
        scores = np.column_stack([np.diff(offsets), *sums]).astype(np.float32)
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), scores.shape[1])

    def word_scores(self, words: pa.BinaryArray) -> np.ndarray:
        """Return a score matrix with one row per word and one column per language."""
        scores = np.zeros((len(words), len(self.languages)))
        unknown = np.arange(len(words))
        for order in (_WHOLE_WORD, *range(_LONGEST_GRAM, 0, -1)):
            word_indices, keys = _ngram_keys(words.take(unknown), order)
            key_indices = self.keys.get_indexer(keys)
            word_indices = word_indices[key_indices >= 0]
            key_indices = key_indices[key_indices >= 0]
            counts = self.bounds[key_indices + 1] - self.bounds[key_indices]
            positions = concat_ranges(self.bounds[key_indices], counts)
            cells = (
                np.repeat(word_indices, counts) * scores.shape[1]
                + self.speakers[positions]
            )
            sums = np.bincount(
                cells, self.gains[positions], len(unknown) * scores.shape[1]
            ).reshape(-1, scores.shape[1])
            match_counts = np.bincount(word_indices, minlength=len(unknown))
            scores[unknown] = sums / np.maximum(match_counts, 1)[:, None]
            unknown = unknown[match_counts == 0]
        return scores


def _ngram_keys(words: pa.BinaryArray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash key of each n-gram. For character n-grams, words are space-padded on both sides."""
    if order == _WHOLE_WORD:
        return np.arange(len(words)), _keys(words, order)
    data, offsets = unpack_bytes(pc.binary_join_element_wise(b"", words, b"", b" "))
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_indices = row_indices(np.searchsorted(char_offsets, offsets))
    first_chars = np.flatnonzero(
        word_indices[: max(len(word_indices) - order + 1, 0)]
        == word_indices[order - 1 :]
    )
    starts = char_offsets[first_chars]
    return word_indices[first_chars], hash_spans(
        data, starts, char_offsets[first_chars + order] - starts
    ) + np.uint64(order)


def _keys(ngrams: pa.BinaryArray, orders: np.ndarray | int) -> np.ndarray:
    data, offsets = unpack_bytes(ngrams)
    return hash_spans(data, offsets[:-1], np.diff(offsets)) + np.asarray(
        orders, np.uint64
    )


def fit_language_model(
    labelled: DataFrame, docs_per_language: int = 1000, max_entries: int = 2_000_000
) -> LanguageModel:
    """Fit a model on deduplicated (text, lang) rows, ignoring rows with a null in either column.

    Each language is trained on a hash-based sample of about `docs_per_language` full texts.
    The model keeps words and n-grams with a relative frequency of at least 1e-5. With many languages, this
    threshold rises to cap the model at `max_entries` entries. Raises ValueError for more than 1,000 languages.
    """
    valid_df = labelled.select(
        "text", F.col("lang").cast("string").alias("lang")
    ).dropna()
    doc_counts = (
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("text").alias("n"))
        .orderBy(F.desc("n"), "lang")
    )
    fractions = {
        lang: docs_per_language / n for lang, n in doc_counts.take(_MAX_LANGUAGES + 1)
    }
    if len(fractions) > _MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {_MAX_LANGUAGES} values")
    fraction_by_lang = F.map_from_arrays(
        F.lit([*fractions]).cast("array<string>"), F.lit([*fractions.values()])
    )
    sample = valid_df.where(
        draw("lang", "text") < fraction_by_lang[F.col("lang")]
    ).distinct()

    threshold = max(_MIN_FREQUENCY, len(fractions) * (1 + _LONGEST_GRAM) / max_entries)
    entries = (
        _ngram_frequencies(sample)
        .where((F.col("frequency") >= threshold) & (F.length("gram") <= _LONGEST_WORD))
        .toArrow()
    )
    keys = _keys(
        as_bytes(entries["gram"].combine_chunks()), entries["order"].to_numpy()
    )
    key_order = np.argsort(keys)
    unique_keys, starts = np.unique(keys[key_order], return_index=True)
    lang_indices = pc.index_in(
        entries["lang"], pa.array([*fractions], pa.string())
    ).to_numpy()
    log_ratios = np.log(entries["frequency"].to_numpy() / _UNSEEN_FREQUENCY)
    return LanguageModel(
        [*fractions],
        pd.Index(unique_keys),
        np.append(starts, len(keys)),
        lang_indices[key_order],
        log_ratios[key_order],
    )


def _ngram_frequencies(sample: DataFrame) -> DataFrame:
    """Return (lang, order, gram, frequency) for all words and n-grams, normalised per language and order."""
    tokenised = map_texts(
        sample,
        lambda texts: [extract_words(texts)],
        "words array<string>",
        keep=["lang"],
    )
    words = (
        tokenised.select("lang", F.explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    order, letters = F.col("order"), F.col("letters")
    last_start = F.when(order == _WHOLE_WORD, 1).otherwise(F.size(letters) - order + 1)
    ngram = F.when(order == _WHOLE_WORD, F.col("word")).otherwise(
        F.array_join(F.slice(letters, "at", order), "")
    )
    counts = materialize(
        repartition_for_expansion(words, "word")
        .withColumn(
            "letters",
            F.regexp_extract_all(
                F.concat(F.lit(" "), "word", F.lit(" ")), F.lit("."), 0
            ),
        )
        .withColumn(
            "order",
            F.explode(
                F.sequence(F.lit(0), F.least(F.size(letters), F.lit(_LONGEST_GRAM)))
            ),
        )
        .withColumn("at", F.explode(F.sequence(F.lit(1), last_start)))
        .groupBy("lang", "order", ngram.alias("gram"))
        .agg(F.sum("count").alias("n"))
    ).frame
    totals = counts.groupBy("lang", "order").agg(F.sum("n").alias("total"))
    frequency = F.col("n") / F.col("total")
    return counts.join(F.broadcast(totals), ["lang", "order"]).select(
        "lang", "order", "gram", frequency.alias("frequency")
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1) to the columns in `keep` (all by default), without a shuffle.

    Null texts and texts without letters get 'und' with score 0, as do all texts if the model had no
    training data. Ties, such as for an unseen script, resolve to the language with the most texts.
    Each row, including duplicates, is scored independently on its full text.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    # Limit memory use: each distinct word in a slice needs one score per language.
    slice_bytes = WIDE_SLICE_BYTES // max(1, len(model.languages) // 16)
    schema = "lang_pred string, score double"
    return map_texts(
        docs,
        lambda texts: broadcast_model.value.predict(texts),
        schema,
        keep=keep,
        slice_bytes=slice_bytes,
    )
