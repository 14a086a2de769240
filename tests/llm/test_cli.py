"""Test the corpus CLI on synthetic documents, with each command reading the previous command's output."""

import gzip
import random
import shlex

import pytest

from tagtide.llm.cli import main
from tagtide.llm.language import LanguageModel, fit_language_model
from tagtide.llm.quality_ranking import QualityModel
from tagtide.llm.token_store import TokenStore
from tagtide.llm.vocabulary import tokenizer_file
from tagtide.llm.warc import WarcCollection
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, junk, generate_text
from tests.support import assert_rows_equal, frame, collect_tuples


def run(command: str) -> None:
    main(shlex.split(command))


def test_commands_can_be_chained(spark, tmp_path):
    rng = random.Random(1)
    good = generate_text(rng, 80)
    bad = junk(rng, 30, "ru")
    rows = [
        (1, good, "en", "a", "x://a.example/"),
        (2, good, "en", "a", None),
        (3, bad, "ru", "b", "x://b.example/a"),
    ]
    frame(spark, rows, f"{DOCUMENTS_SCHEMA}, url string").coalesce(1).write.parquet(
        f"{tmp_path}/0"
    )
    frame(spark, [(1, 1), (3, 0)], "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels"
    )
    steps = [
        "judge-urls {} --block B.example/a",
        "identify {}",
        f"rank {{}} --labels {tmp_path}/labels",
        "fertility {}",
        "fingerprint {}",
        "dedup {}",
        "mix {} --weights a=1 b=1 --share 9 --max-rate 2",
        "encode {}",
        "store-tokens {} --end-id 0 --planes bit",
    ]
    for index, step in enumerate(steps):
        run(step.format(f"{tmp_path}/{index} {tmp_path}/{index + 1}"))
    encoded_df = spark.read.parquet(f"{tmp_path}/8")
    expected = [(1, "allow", "en", True), (3, "block", "ru", False)] * 2
    assert_rows_equal(
        encoded_df.select("doc_id", "verdict", "lang_pred", "kept"), expected
    )
    stored_df = TokenStore(spark, f"{tmp_path}/9").read().select("doc_id", "token_ids")
    assert_rows_equal(
        stored_df,
        [
            (doc_id, [*ids, 0])
            for doc_id, ids in collect_tuples(encoded_df.select("doc_id", "token_ids"))
        ],
    )


def test_normalises_and_reads_warc_archive(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 1\r\n\r\nx\r\n\r\n" * 2)
    )
    run(f"normalise-warc {tmp_path}/a.warc.gz {tmp_path}/out")
    assert_rows_equal(
        WarcCollection(spark, f"{tmp_path}/out").records().select("payload"),
        [(b"x",)] * 2,
    )
    run(f"read-warc {tmp_path}/out {tmp_path}/later --where 'offset > 0'")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/later").select("payload"), [(b"x",)]
    )


def test_stored_tokens_decode_to_original_text(spark, tmp_path):
    texts = ["Left out.", "Grüße,  Welt!\n", None]
    documents(spark, texts).write.parquet(f"{tmp_path}/docs")
    tokenizer_option = f"--tokenizer {tokenizer_file('byte_bpe_50k.json')}"
    run(f"store-tokens {tmp_path}/docs {tmp_path}/store {tokenizer_option}")
    run(f"read-tokens {tmp_path}/store {tmp_path}/ids --where 'doc_id > 0'")
    run(f"decode {tmp_path}/ids {tmp_path}/texts {tokenizer_option}")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/texts").select("doc_id", "decoded_text"),
        [(1, texts[1]), (2, "")],
    )


@pytest.mark.parametrize(
    "command", ["judge-urls --labels", "identify --labelled", "rank --labels"]
)
def test_reloaded_model_reproduces_predictions(spark, tmp_path, command):
    rng, (subcommand, labels_flag) = random.Random(2), command.split()
    rows = [
        (n, generate_text(rng, 60), "en", "a", f"x://a.example/{n}", "allow", 1)
        for n in range(30)
    ]
    rows += [
        (n, junk(rng, 60, "ru"), "ru", "b", f"x://b.invalid/{n}", "block", 0)
        for n in range(30, 60)
    ]
    labelled_df = frame(
        spark, rows, f"{DOCUMENTS_SCHEMA}, url string, verdict string, quality int"
    ).coalesce(1)
    labelled_df.write.parquet(f"{tmp_path}/labelled")
    labelled_df.select("doc_id", "text", "url").write.parquet(f"{tmp_path}/in")
    run(
        f"{subcommand} {tmp_path}/in {tmp_path}/first {labels_flag} {tmp_path}/labelled --save-model {tmp_path}/model"
    )
    run(f"{subcommand} {tmp_path}/in {tmp_path}/again --model {tmp_path}/model")
    expected = collect_tuples(spark.read.parquet(f"{tmp_path}/first"))
    assert len({row[-2] for row in expected}) > 1
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/again"), expected)


def test_model_file_cannot_be_overwritten_or_loaded_as_wrong_type(spark, tmp_path):
    path = f"{tmp_path}/model"
    empty_model = fit_language_model(documents(spark, []))
    empty_model.save(spark, path)
    assert LanguageModel.load(spark, path).languages == []
    with pytest.raises(FileExistsError):
        empty_model.save(spark, path)
    with pytest.raises(ValueError, match="no quality model"):
        QualityModel.load(spark, path)
