"""Extraction and normalization of hashtags and words in posts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_LANGUAGE = "und"

_TAG_CHARACTERS = r"\p{L}\p{M}\p{Nd}_"
# Consume the character before '#' instead of using a lookbehind: Java's lookbehind sees only half of
# the surrogate pair for a letter beyond U+FFFF.
_HASHTAG_PATTERN = (
    rf"(?:\A|[^{_TAG_CHARACTERS}])#([\p{{M}}\p{{Nd}}_]*+\p{{L}}[{_TAG_CHARACTERS}]*+)"
)
_PLAIN_WORD_PATTERN = r"(?:\A|\s)(\p{L}++)(?=\s|\z)"
_TOKEN_WITH_HASH_PATTERN = r"(?:\A|\s)[^\s#]*+#\S*+"
_URL_PATTERN = r"https?://\S*+"
# Excluded tokens are matched outside the capture group, so a single pass both skips them and extracts terms.
_TERM_PATTERN = (
    rf"{_TOKEN_WITH_HASH_PATTERN}|{_URL_PATTERN}|(\p{{L}}[\p{{L}}\p{{M}}\p{{Nd}}]*+)"
)


def empty_tags() -> Column:
    """Return an empty string array."""
    return F.array().cast("array<string>")


def present(tags: Column) -> Column:
    """Drop null elements, preserving order and duplicates. A null array becomes empty."""
    return F.coalesce(F.array_compact(tags), empty_tags())


def has_tag(tags: Column) -> Column:
    """Return whether an array has a non-null element; never null. Unlike `exists`, this supports codegen."""
    return F.array_max(tags).isNotNull()


def tag_set(tags: Column) -> Column:
    """Return the distinct non-null elements, sorted by code point. A null array becomes empty."""
    distinct_tags = F.array_except(tags, F.array(F.lit(None).cast("string")))
    return F.coalesce(F.sort_array(distinct_tags), empty_tags())


def append_null(values: Column) -> Column:
    """Append a null to an array. After exploding and counting, the null group gives the input row count."""
    return F.array_append(values, F.lit(None).cast("string"))


def extract_entity_hashtags() -> Column:
    """Return the raw hashtag texts from a decoded post's `entities`, including nulls."""
    return F.col("entities.hashtags.text")


def language_or_unknown(lang: Column) -> Column:
    """Return the language code unchanged, or 'und' if it is null or empty."""
    return F.coalesce(F.nullif(lang, F.lit("")), F.lit(UNKNOWN_LANGUAGE))


def lower_case(text: Column) -> Column:
    """Lowercase using the Unicode default case mapping. Plain `lower` depends on each executor's JVM locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def compatibility_form(text: Column) -> Column:
    """Normalize to Unicode NFKC using the ICU library that ships with Spark."""
    return F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(True)
    )


def text_tags(text: Column) -> Column:
    """Extract distinct hashtags: '#' at the start of a word, then tag characters including at least one letter."""
    return tag_set(F.regexp_extract_all(text, F.lit(_HASHTAG_PATTERN), 1))


def plain_words(text: Column) -> Column:
    """Extract distinct lowercased tokens that are delimited by ASCII whitespace and contain only letters."""
    words = F.regexp_extract_all(text, F.lit(_PLAIN_WORD_PATTERN), 1)
    return F.coalesce(F.array_distinct(F.transform(words, lower_case)), empty_tags())


def terms_without_tags(text: Column) -> Column:
    """Extract distinct lowercased words, excluding URLs and any token that contains '#'."""
    terms = F.regexp_extract_all(lower_case(text), F.lit(_TERM_PATTERN), 1)
    return F.coalesce(F.array_except(terms, F.array(F.lit(""))), empty_tags())
