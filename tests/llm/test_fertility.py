"""Test fertility metrics against the reference tokenizer, and acceptance bands on synthetic prose and junk."""

import math
import random
from collections import Counter

import pytest
import sentencepiece

from tagtide.llm.fertility import evaluate_fertility, measure_fertility
from tagtide.llm.plans import fertility_vocabularies
from tagtide.llm.vocabulary import tokenizer_file
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_unchanged,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.llm.test_bpe import read_vocabulary
from tests.support import frame, collect_tuples

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_metrics_match_full_text_tokenization(spark):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 900),
        generate_text(rng, 30, "ru"),
        "ᚠᚢᚦ ᚨᚱ",
        "漢字漢字 a",
    ]
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary("piece_bpe_32k.model")
    )
    docs = documents(spark, [f" {text}" for text in texts])
    rows = (
        measure_fertility(docs, [tokenizer_file("piece_bpe_32k.model")])
        .orderBy("doc_id")
        .collect()
    )
    assert [row.script for row in rows] == [
        "Latin",
        "Cyrillic",
        "none",
        "Han",
    ] and rows[2].fallback_share > 0.8
    for row, ids in zip(rows, tokenizer.encode(texts), strict=True):
        entropy = -sum(
            n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
        )
        assert row.chars_per_token == pytest.approx(len(row.text) / len(ids))
        assert row.fallback_share == pytest.approx(
            sum(map(tokenizer.is_byte, ids)) / len(ids)
        )
        assert row.token_entropy == pytest.approx(entropy / min(math.log2(len(ids)), 8))


def test_bands_are_computed_per_language_and_script(spark, both_join_paths):
    rng = random.Random(2)

    def generate_noise(alphabet: str, word_length: int) -> str:
        return " ".join(
            "".join(rng.choices(alphabet, k=word_length)) for _ in range(150)
        )

    cases = [
        (generate_text(rng, rng.randint(100, 300), lang), lang, None)
        for lang in ["en", "ru"] * 30
    ]
    cases += [
        (generate_noise("qxzjQXZJ019", 8), "en", "chars_per_token"),
        (generate_noise("qxzjQXZJ019", 8), None, "chars_per_token"),
        (generate_noise("ᚠᚢᚦᚨᚱ", 5), "en", "fallback_share"),
        (
            " ".join(f"{word} the the" for word in generate_text(rng, 60).split()),
            "en",
            "token_entropy",
        ),
        (generate_text(rng, 49), "en", "base"),
        (f"{generate_text(rng, 60)} " * 2, "en", "base"),
        (generate_text(rng, 200, "ru"), "rare", None),
        (generate_text(rng, 200, "ru"), None, None),
        (generate_noise("ᚠᚢᚦᚨᚱ", 5), "rare", None),
    ]
    docs = frame(
        spark,
        [(n, text, lang, None) for n, (text, lang, _) in enumerate(cases)],
        DOCUMENTS_SCHEMA,
    ).coalesce(2)
    result_df = evaluate_fertility(
        docs, fertility_vocabularies(), keep=["doc_id"]
    ).select("doc_id", "kept", "reason")
    assert sorted(collect_tuples(result_df)) == [
        (n, reason is None, reason) for n, (_, _, reason) in enumerate(cases)
    ]


def test_edge_case_rows_and_base_rule_boundaries(spark):
    def make_repetitive_text(n_unique: int) -> str:
        return " ".join(["x"] * 25 + [f"w{i}" for i in range(n_unique)])

    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
        make_repetitive_text(25),
        "x " + make_repetitive_text(25),
        make_repetitive_text(24),
    ]
    docs = with_colliding_columns(
        documents(spark, texts, lang=None), "Kept", "script", "n_words", "band"
    )
    rows = assert_colliding_columns_unchanged(
        evaluate_fertility(docs, fertility_vocabularies())
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row[name] for name in BASE_COLUMNS) == brute_force.base_counts(
            row["text"]
        )
        assert (
            row["kept"]
            == (not row["base_failed"])
            == (row["text"] == make_repetitive_text(25))
        )


def test_accepts_empty_table_and_rejects_non_sentencepiece_vocabulary(spark):
    assert (
        evaluate_fertility(documents(spark, []), fertility_vocabularies()).collect()
        == []
    )
    with pytest.raises(ValueError, match="SentencePiece"):
        measure_fertility(documents(spark, []), [tokenizer_file("word_bpe_49k.json")])


def test_falls_back_to_script_when_lang_column_is_missing(spark):
    rng = random.Random(3)
    noise = " ".join("".join(rng.choices("qxzjQXZJ019", k=8)) for _ in range(150))
    docs = documents(
        spark, [noise, *(generate_text(rng, 200) for _ in range(30))]
    ).drop("lang")
    result_df = evaluate_fertility(docs, fertility_vocabularies(), keep=["doc_id"])
    assert collect_tuples(result_df.where("NOT kept").select("doc_id", "reason")) == [
        (0, "chars_per_token")
    ]
