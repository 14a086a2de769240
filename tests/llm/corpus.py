"""Test data for the corpus operators. All texts, including the junk and malformed ones, are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "en": ["th", "er", "ing", "an", "st", "ou", "wh", "ly", "ed", "sh"],
    "de": ["sch", "ung", "ei", "ber", "keit", "zu", "pf", "ä", "ge", "lich"],
    "ru": ["на", "про", "ст", "ов", "ли", "ка", "ре", "ть", "же", "до"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "it's  they'RE\n\n'll 12345 #a*b$ <|endoftext|>x<|startoftext|><|endoftext|> <|ENDOFTEXT|>",
    "e\u0301 é İstanbul ΟΔΟΣ ǅ ẞ ﬁ Å \u0301 𝔘 👩‍👩‍👧 日本語のテキスト 한국어 ٣ ²",
    "wide\u00a0 \u2003 space\u3000 \nhere\x85 \x1c \x1f \x00 nul\x00 ... \u2028 \n end  ",
    "line\nline\n\n \n \nline \nline\r\nline\r\n",
    "a b c a b c a b",
    "a" * 70_000,
    "ab" * 300 + "é" * 300 + "!" * 300,
    " ".join(f"w{i % 9973}" for i in range(40_000)),
]

# Names that collide with the operators' internal columns or require quoting.
COLLIDING_COLUMNS = (
    "row",
    "key",
    "size",
    "rate",
    "seed",
    "n",
    "count",
    "rank",
    "peers",
    "col",
    "_0",
    "_1",
    "_salt",
    "a.b `c`",
)


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def junk(rng: random.Random, n_words: int, lang: str = "en") -> str:
    words = generate_text(rng, n_words, lang).split()
    with_symbols, all_caps = [word + rng.choice("#$%&") * 3 for word in words], [
        f"{word.upper()}!!" for word in words
    ]
    return " ".join(rng.choice([with_symbols, all_caps, words[:3] * (n_words // 3)]))


def mutate_text(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: list[str | None], lang: str | None = "en"
) -> DataFrame:
    return frame(
        spark,
        [(doc_id, text, lang, "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    ).coalesce(2)


def with_colliding_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add literal columns holding their own names, plus a map column that cannot be hashed or sorted."""
    literal_columns = (
        F.lit(name).alias(name) for name in (*COLLIDING_COLUMNS, *extra_names)
    )
    return df.select(
        "*", *literal_columns, F.create_map(F.lit("k"), F.lit(1)).alias("meta")
    )


def assert_colliding_columns_unchanged(df: DataFrame) -> list[dict]:
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    rows = df.toArrow().to_pylist()
    assert rows and all(
        row[name] == name and row["meta"] == [("k", 1)]
        for row in rows
        for name in COLLIDING_COLUMNS
    )
    return rows
