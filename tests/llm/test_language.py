"""Test language identification on held-out synthetic documents, and n-gram backoff against hand-computed scores."""

import math
import random

import pyarrow as pa
import pytest

from tagtide.llm import language
from tagtide.llm.language import LanguageModel, fit_language_model, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_colliding_columns_unchanged,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import frame, get_executed_plan, collect_tuples

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = random.Random(1)
    rows = [(generate_text(rng, 60, lang), lang) for lang in [*SYLLABLES, "en"] * 20]
    edge_cases = [
        (None, "xx"),
        ("no label", None),
        ("", "en"),
        ("a" * 50_000, "en"),
        rows[0],
    ]
    return fit_language_model(
        with_colliding_columns(
            frame(spark, rows + edge_cases, LABELLED_SCHEMA), "draw", "words"
        ),
        docs_per_language=15,
    )


def test_predicts_language_of_held_out_texts(spark, model):
    rng = random.Random(2)
    expected = [*SYLLABLES] * 40
    result_df = identify_languages(
        documents(
            spark, [generate_text(rng, 4, lang).upper() for lang in expected], lang="xx"
        ),
        model,
    )
    assert [
        predicted
        for _, predicted in sorted(
            collect_tuples(result_df.select("doc_id", "lang_pred"))
        )
    ] == expected
    assert "Exchange" not in get_executed_plan(result_df)


def test_scoring_backs_off_from_words_to_shorter_ngrams(spark):
    model = fit_language_model(
        frame(spark, [("abc abc abc xy", "one"), ("xy", "two")], LABELLED_SCHEMA)
    )

    def log_ratio(frequency: float) -> float:
        return math.log(frequency / 1e-7)

    expected = {
        "xy": [log_ratio(1 / 4), log_ratio(1)],
        "abcq": [log_ratio(3 / 7), 0],
        "abq": [log_ratio(3 / 11), 0],
        "aqy": [(log_ratio(3 / 15) + log_ratio(1 / 15)) / 2, log_ratio(1 / 3) / 2],
        "qbq": [
            (2 * log_ratio(8 / 19) + log_ratio(3 / 19)) / 3,
            2 * log_ratio(2 / 4) / 3,
        ],
    }
    scores = model.word_scores(pa.array([*expected], pa.binary()))
    assert model.languages == ["one", "two"] and scores.tolist() == [
        *map(pytest.approx, expected.values())
    ]


def test_prediction_uses_full_text(model):
    rng = random.Random(3)
    (predicted,), _ = model.predict(
        pa.array(
            [f"{generate_text(rng, 5000)} {generate_text(rng, 9000, 'ru')}"],
            pa.binary(),
        )
    )
    assert predicted == "ru"


def test_handles_edge_case_rows(spark, model):
    docs = with_colliding_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "12 \u0301 ?!", "one"]), "SCORE"
    )
    rows = assert_colliding_columns_unchanged(identify_languages(docs, model))
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 1 / 3 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)
    assert identify_languages(documents(spark, []), model).collect() == []


def test_tie_break_prefers_language_with_more_training_texts(spark):
    model = fit_language_model(
        frame(spark, [("x", "a"), ("x", "b"), ("x x", "b")], LABELLED_SCHEMA)
    )
    assert [values.tolist() for values in model.predict(pa.array([b"x"]))] == [
        ["b"],
        [0.5],
    ]


def test_empty_model_predicts_undetermined(spark):
    model = fit_language_model(frame(spark, [], LABELLED_SCHEMA))
    assert collect_tuples(
        identify_languages(documents(spark, ["text"]), model, keep=[])
    ) == [("und", 0.0)]


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "_MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(frame(spark, [("x", "a"), ("x", "b")], LABELLED_SCHEMA))
