"""Prepare a text corpus for training. Each command reads INPUT and writes the new folder OUTPUT."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tagtide.llm import plans
from tagtide.llm.bpe import BpeCodec
from tagtide.llm.encoders import load_encoder
from tagtide.llm.fertility import evaluate_fertility
from tagtide.llm.fingerprints import fingerprint, find_minhash_components
from tagtide.llm.language import LanguageModel, fit_language_model, identify_languages
from tagtide.llm.mixing import plan_mix
from tagtide.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tagtide.llm.quality_ranking import (
    QualityModel,
    fit_from_labels,
    fit_from_pairs,
    rank_quality,
)
from tagtide.llm.token_planes import PLANE_COUNTS
from tagtide.llm.token_store import TokenStore
from tagtide.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    fit_url_model,
    judge_urls,
    label_by_host_words,
)
from tagtide.llm.vocabulary import tokenizer_file
from tagtide.llm.warc import WarcCollection
from tagtide.session import build_session

# A command returns the DataFrame to write, or None if it writes its own output.
Command = Callable[[SparkSession, Namespace], DataFrame | None]
Model = TypeVar("Model", LanguageModel, QualityModel, UrlModel)


def build_parser() -> ArgumentParser:
    root_parser = ArgumentParser(prog="python -m tagtide.llm", description=__doc__)
    subparsers = root_parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )

    def add_command(name: str, handler: Command) -> ArgumentParser:
        parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(run=handler)
        parser.add_argument("input", metavar="INPUT")
        parser.add_argument("output", metavar="OUTPUT")
        return parser

    def add_classifier(
        name: str, handler: Command, required: bool = False, **training_inputs: str
    ) -> ArgumentParser:
        parser = add_command(name, handler)
        model_source = parser.add_mutually_exclusive_group(required=required)
        for option, description in training_inputs.items():
            model_source.add_argument(
                f"--{option}", help=f"learn from a table of {description}"
            )
        model_source.add_argument(
            "--model", help="use a saved model instead of learning one"
        )
        parser.add_argument("--save-model", help="write the model to this new file")
        return parser

    add_command("normalise-warc", _normalise_warc)

    parser = add_classifier(
        "judge-urls",
        _classify_urls,
        labels="(url, verdict) (default: suspect words in hosts)",
    )
    for verdict in (ALLOW, BLOCK):
        parser.add_argument(
            f"--{verdict}",
            nargs="+",
            default=[],
            metavar="HOST/PATH",
            help=f"rules that {verdict}",
        )

    add_classifier(
        "identify", _identify_languages, labelled="(text, lang) (default: INPUT)"
    )

    parser = add_classifier(
        "rank",
        _rank_quality,
        required=True,
        labels="(doc_id, quality), where 1 is good",
        pairs="two texts, (preferred, other)",
    )
    parser.add_argument(
        "--reject-share",
        type=float,
        help="the quantile to reject (default: chosen by the labels)",
    )

    add_command("fertility", _evaluate_fertility).add_argument(
        "--vocabularies", nargs="+", help=".model or .tiktoken files"
    )

    for parser in (
        add_command("dedup", _dedup),
        add_command("fingerprint", _fingerprint),
    ):
        parser.add_argument(
            "--shingle-words", type=int, default=5, help="(default: %(default)s)"
        )
        parser.add_argument(
            "--percent",
            type=int,
            default=80,
            help="least Jaccard similarity (default: %(default)s)",
        )
        parser.add_argument(
            "--groups", action="store_true", help="write each document's group instead"
        )

    parser = add_command("mix", _mix)
    parser.add_argument(
        "--weights",
        nargs="+",
        type=_parse_weight,
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    parser.add_argument(
        "--share",
        type=float,
        default=1.0,
        help="words out per word in (default: %(default)s)",
    )
    parser.add_argument(
        "--max-rate",
        type=float,
        default=plans.MAX_REPEATS,
        help="(default: %(default)s)",
    )

    encode = add_command("encode", _encode)
    decode = add_command("decode", _decode)
    store = add_command("store-tokens", _store_tokens)
    for parser in (encode, decode, store):
        parser.add_argument(
            "--tokenizer",
            help=f"vocabulary file (default: TOKENIZER_DIR/{plans.TRAINING_VOCABULARY})",
        )
    store.add_argument("--end-id", type=int, help="append this id to every document")
    store.add_argument(
        "--planes", choices=PLANE_COUNTS, default="byte", help="(default: %(default)s)"
    )

    for parser in (
        add_command("read-warc", _read_warc),
        add_command("read-tokens", _read_tokens),
    ):
        parser.add_argument(
            "--where", default="true", help="SQL condition on the index (default: all)"
        )
    return root_parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    result_df = options.run(build_session(f"tagtide.llm {options.command}"), options)
    if result_df is not None:
        result_df.write.parquet(options.output)


def _parse_weight(text: str) -> tuple[str, float]:
    source, _, weight = text.rpartition("=")
    return source, float(weight)


def _parse_rule(verdict: str, text: str) -> Rule:
    host, _, path = text.partition("/")
    return Rule(verdict, host.lower(), f"/{path}")


def _resolve_tokenizer_path(options: Namespace) -> str:
    return options.tokenizer or tokenizer_file(plans.TRAINING_VOCABULARY)


def _load_or_fit_model(
    spark: SparkSession,
    options: Namespace,
    model_cls: type[Model],
    fit: Callable[[], Model],
) -> Model:
    model = model_cls.load(spark, options.model) if options.model else fit()
    if options.save_model:
        model.save(spark, options.save_model)
    return model


def _normalise_warc(spark: SparkSession, options: Namespace) -> None:
    """Rewrite gzipped WARC archives with one member per record, and index them."""
    WarcCollection(spark, options.output).normalise(options.input)


def _read_warc(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fetch records from normalised archives by their index."""
    return WarcCollection(spark, options.input).records(options.where)


def _classify_urls(spark: SparkSession, options: Namespace) -> DataFrame:
    """Allow or block the `url` of each row."""
    pages_df = spark.read.parquet(options.input)
    labelled_df = (
        spark.read.parquet(options.labels)
        if options.labels
        else label_by_host_words(pages_df)
    )
    rules = [
        _parse_rule(verdict, text)
        for verdict in (ALLOW, BLOCK)
        for text in getattr(options, verdict)
    ]
    return judge_urls(
        pages_df,
        rules,
        _load_or_fit_model(
            spark, options, UrlModel, lambda: fit_url_model(labelled_df)
        ),
    )


def _identify_languages(spark: SparkSession, options: Namespace) -> DataFrame:
    """Predict the language of each `text`."""
    labelled_df = spark.read.parquet(options.labelled or options.input)
    model = _load_or_fit_model(
        spark, options, LanguageModel, lambda: fit_language_model(labelled_df)
    )
    return identify_languages(spark.read.parquet(options.input), model)


def _rank_quality(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score each `text` for quality, and mark those to keep."""
    docs = spark.read.parquet(options.input)

    def fit() -> QualityModel:
        training_df = spark.read.parquet(options.labels or options.pairs)
        return (
            fit_from_labels(docs, training_df)
            if options.labels
            else fit_from_pairs(training_df)
        )

    return rank_quality(
        docs,
        _load_or_fit_model(spark, options, QualityModel, fit),
        options.reject_share,
    )


def _evaluate_fertility(spark: SparkSession, options: Namespace) -> DataFrame:
    """Measure how each `text` tokenises, and mark those that are usual for their `lang`."""
    return evaluate_fertility(
        spark.read.parquet(options.input),
        options.vocabularies or plans.fertility_vocabularies(),
    )


def _dedup(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep the least `doc_id` of each group of near duplicates."""
    operator = near_duplicate_classes if options.groups else drop_near_duplicates
    return operator(
        spark.read.parquet(options.input), options.shingle_words, options.percent
    )


def _fingerprint(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add the MinHash fingerprint of each `text`."""
    docs = spark.read.parquet(options.input)
    if options.groups:
        return find_minhash_components(docs, options.shingle_words, options.percent)
    return fingerprint(docs, shingle_words=options.shingle_words)


def _mix(spark: SparkSession, options: Namespace) -> DataFrame:
    """Repeat or leave out documents until each `source` has its weight."""
    docs = spark.read.parquet(options.input)
    return plan_mix(docs, dict(options.weights), options.share, options.max_rate).apply(
        docs
    )


def _encode(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add the BPE token ids of each `text`."""
    docs = spark.read.parquet(options.input)
    return BpeCodec.compile(docs, _resolve_tokenizer_path(options)).encode(docs)


def _decode(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add the text that each row's `token_ids` stand for."""
    # Decoding needs no lexicon, so compile the codec from an empty DataFrame.
    codec = BpeCodec.compile(
        spark.createDataFrame([], "text string"), _resolve_tokenizer_path(options)
    )
    return codec.decode(spark.read.parquet(options.input))


def _store_tokens(spark: SparkSession, options: Namespace) -> None:
    """Write compressed shards of the column `token_ids` or, if there is none, of the encoded `text`."""
    docs = spark.read.parquet(options.input)
    encoder = (
        None
        if "token_ids" in docs.columns
        else load_encoder(spark, _resolve_tokenizer_path(options))
    )
    TokenStore(spark, options.output).write(
        docs, encoder, options.end_id, options.planes
    )


def _read_tokens(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fetch the `token_ids` of documents from compressed shards."""
    return TokenStore(spark, options.input).read(options.where)
