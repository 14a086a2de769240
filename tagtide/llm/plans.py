"""Predefined pipelines that run the corpus operators with production settings on a directory of tables.

Each is a function `(spark, data_dir) -> DataFrame`. The directory contains `NAME.parquet` for each name in `TABLES`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.bpe import BpeCodec
from tagtide.llm.encoders import load_encoder
from tagtide.llm.fertility import evaluate_fertility
from tagtide.llm.fingerprints import find_minhash_components
from tagtide.llm.language import fit_language_model, identify_languages
from tagtide.llm.mixing import plan_mix
from tagtide.llm.near_duplicates import near_duplicate_classes
from tagtide.llm.quality_ranking import QualityModel, fit_from_labels, rank_quality
from tagtide.llm.token_store import TokenStore
from tagtide.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    judge_urls,
    label_by_host_words,
)
from tagtide.llm.vocabulary import tokenizer_file
from tagtide.llm.warc import WarcCollection
from tagtide.llm.warc_pages import read_pages, write_pages
from tagtide.scratch import create_scratch_folder
from tagtide.sources.captures import capture_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint",
    "pages": "page_id bigint, url string, html string",
}

SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
QUALITY_PASS_MARK = 0.3
END_OF_DOCUMENT = 2

# File names in the public tokenizer vocabulary directory.
TRAINING_VOCABULARY = "word_bpe_49k.json"
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(capture_path(data_dir, name))


def held_out() -> Column:
    """Return a predicate selecting the 20% of documents held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return fit_from_labels(read_table(spark, data_dir, "documents"), labels)


def fertility_vocabularies(tokenizer_dir: str | None = None) -> list[str]:
    return [tokenizer_file(name, tokenizer_dir) for name in FERTILITY_VOCABULARIES]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights 5, 2 and 1 assigned round-robin."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, max_rate=MAX_REPEATS
    ).allotments()


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests for comparison with another tokenizer."""
    docs = read_table(spark, data_dir, "documents")
    codec = BpeCodec.compile(docs, tokenizer_file(TRAINING_VOCABULARY, tokenizer_dir))
    return codec.encode(docs, keep=["doc_id"], packed=True, decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a ranking model trained on the labels; `predicted` is 1 for those that pass."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_model(spark, data_dir)
    return rank_quality(
        docs, model, pass_mark=QUALITY_PASS_MARK, keep=["doc_id"]
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        F.col("kept").cast("int").alias("predicted"),
        "strength",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.where(~held_out())), keep=["doc_id"]
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a tree model trained on labels from suspicious hostnames."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = judge_urls(pages, URL_RULES, fit_url_model(label_by_host_words(pages)))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% or higher Jaccard similarity on three-word shingles, marking each minimum id as kept."""
    return near_duplicate_classes(
        read_table(spark, data_dir, "documents"), shingle_words=3, percent=85
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, make the files splittable, and read each record back through the index."""
    scratch_dir = create_scratch_folder(spark)
    write_pages(read_table(spark, data_dir, "pages"), f"{scratch_dir}/whole")
    collection = WarcCollection(spark, f"{scratch_dir}/normalised").normalise(
        f"{scratch_dir}/whole"
    )
    return read_pages(collection.records()).drop("url", "html")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by MinHash fingerprints of five-word shingles, verifying at least 80% Jaccard similarity."""
    return find_minhash_components(read_table(spark, data_dir, "documents"))


def token_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Store all documents' token ids in compressed planes, then read them back and return a summary per document."""
    encoder = load_encoder(spark, tokenizer_file(TRAINING_VOCABULARY, tokenizer_dir))
    store = TokenStore(spark, f"{create_scratch_folder(spark)}/tokens")
    store.write(read_table(spark, data_dir, "documents"), encoder, END_OF_DOCUMENT)
    return store.read(packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def evaluate_corpus_fertility(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Evaluate every document on the base rules and tokenizer fertility under public vocabularies, returning all metrics."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_fertility(
        docs, fertility_vocabularies(tokenizer_dir), keep=["doc_id"]
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("reason", "script", "chars_per_token", "fallback_share", "token_entropy"),
    )
