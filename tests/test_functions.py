"""Tests for the event time and text column expressions."""

import unicodedata
from datetime import date, datetime

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagtide.functions import event_time, text
from tagtide.functions.event_time import DAY_MS, MAX_EVENT_TIME_MS, HOUR_MS, epoch_ms
from tests.support import MONDAY, frame, collect_tuples, ms_to_utc


def evaluate(spark, function, values: list, data_type: str) -> list:
    df = frame(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in collect_tuples(df.select(function(F.col("value"))))]


def test_conversions_ignore_session_timezone_even_in_dst_gap(spark):
    timestamps = [
        0,
        -1,
        epoch_ms("2024-03-10 02:30"),
        epoch_ms("2024-11-03 01:30"),
        MAX_EVENT_TIME_MS - 1,
    ]
    assert evaluate(spark, event_time.to_utc, timestamps, "bigint") == [
        ms_to_utc(ms) for ms in timestamps
    ]
    assert (
        evaluate(
            spark,
            event_time.to_ms,
            [ms_to_utc(ms) for ms in timestamps],
            "timestamp_ntz",
        )
        == timestamps
    )


def test_milliseconds_are_floored(spark):
    timestamps = [
        datetime(1970, 1, 1, 0, 0, 0, 1999),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    assert evaluate(spark, event_time.to_ms, timestamps, "timestamp_ntz") == [1, -1]


def test_out_of_range_and_null_timestamps_are_undated(spark):
    timestamps = [
        0,
        DAY_MS - 1,
        DAY_MS,
        MAX_EVENT_TIME_MS - 1,
        MAX_EVENT_TIME_MS,
        -1,
        2**63 - 1,
        None,
    ]
    expected_days = ["1970-01-01", "1970-01-01", "1970-01-02", "2286-11-20"] + [
        "undated"
    ] * 4
    assert evaluate(spark, event_time.day_name, timestamps, "bigint") == expected_days


def test_weeks_begin_on_monday(spark):
    periods_df = frame(spark, [(MONDAY - 1,), (0,)], "ms bigint").select(
        event_time.explode_periods(F.col("ms"))
    )
    before_monday = [
        ("hour", MONDAY - HOUR_MS),
        ("day", MONDAY - DAY_MS),
        ("week", MONDAY - 7 * DAY_MS),
    ]
    assert collect_tuples(periods_df) == [
        *before_monday,
        ("hour", 0),
        ("day", 0),
        ("week", -3 * DAY_MS),
    ]
    assert ms_to_utc(MONDAY).date() == date(2024, 3, 4)


def test_post_timestamp_requires_one_to_thirteen_ascii_digits(spark):
    texts = [
        "0",
        "0000000000012",
        "9" * 13,
        "1" + "0" * 13,
        "12\n",
        " 12",
        "+12",
        "١٢",
        "",
        None,
    ]
    assert (
        evaluate(spark, event_time.ms_from_digits, texts, "string")
        == [0, 12, 10**13 - 1] + [None] * 7
    )


@pytest.mark.parametrize(
    "moment", ["2024-01-15 10:30", "2024-01-15T10:30:00Z", "2024-01-15T11:30+01:00"]
)
def test_epoch_ms_parses_iso_timestamps(moment):
    assert epoch_ms(moment) == 1705314600000


def test_tag_array_null_filtering_and_deduplication(spark):
    tag_lists = [["b", None, "a", "b"], ["𠁔", "ｚ"], [None], None]
    assert evaluate(spark, text.present, tag_lists, "array<string>") == [
        ["b", "a", "b"],
        ["𠁔", "ｚ"],
        [],
        [],
    ]
    assert evaluate(spark, text.tag_set, tag_lists, "array<string>") == [
        ["a", "b"],
        ["ｚ", "𠁔"],
        [],
        [],
    ]


def test_lower_case_ignores_turkish_jvm_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        words = ["ÉTÉ I", "İ", "ΟΔΟΣ", "ẞ", "𐐀"]
        assert evaluate(spark, text.lower_case, words, "string") == [
            word.lower() for word in words
        ]
    finally:
        locale.setDefault(original_locale)


def test_compatibility_form_applies_nfkc_normalization(spark):
    words = ["ＡＢ", "é", "ﬁ", "ｶﾞ", "²", " a ", ""]
    expected = [unicodedata.normalize("NFKC", word) for word in words]
    assert evaluate(spark, text.compatibility_form, words, "string") == expected


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("###aÉ𠁔1٢_́🎉! \n\x0b ", max_size=12), min_size=100, max_size=100)
)
def test_tag_and_word_extraction_matches_reference(spark, texts):
    def extract_tags(post_text: str) -> list[str]:
        candidates = regex.findall(
            r"(?<![\p{L}\p{M}\p{Nd}_])#([\p{L}\p{M}\p{Nd}_]+)", post_text
        )
        return sorted(
            {tag for tag in candidates if any(character.isalpha() for character in tag)}
        )

    def extract_words(post_text: str) -> list[str]:
        tokens = regex.split(r"[ \t\n\x0b\f\r]", post_text)
        return list(dict.fromkeys(token.lower() for token in tokens if token.isalpha()))

    assert evaluate(spark, text.text_tags, texts, "string") == [
        extract_tags(post_text) for post_text in texts
    ]
    assert evaluate(spark, text.plain_words, texts, "string") == [
        extract_words(post_text) for post_text in texts
    ]


def test_long_text_is_parsed_without_truncation(spark):
    long_text = "a" * 200_000 + "1 " + "#b" * 50_000 + " last #end"
    assert evaluate(spark, text.text_tags, [long_text], "string") == [["b", "end"]]
    assert evaluate(spark, text.plain_words, [long_text], "string") == [["last"]]
    assert (
        evaluate(spark, text.terms_without_tags, [long_text], "string")[0][-1] == "last"
    )


def test_terms_exclude_tokens_containing_hash_sign(spark):
    texts = [
        "Sun, (#rain) a#b #x\n#y https://links.example/p sun wind!",
        "a #b c",
        None,
    ]
    assert evaluate(spark, text.terms_without_tags, texts, "string") == [
        ["sun", "wind"],
        ["c"],
        [],
    ]
