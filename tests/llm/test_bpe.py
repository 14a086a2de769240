"""Test the lexicon, BPE merges and codec against the tokenizers library, using synthetic texts."""

import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagtide.llm.bpe import BpeCodec, frequent_segments
from tagtide.llm.encoders import (
    RankFileEncoder,
    SentencePieceEncoder,
    TokenizersEncoder,
)
from tagtide.llm.frames import as_bytes
from tagtide.llm.lexicon import Lexicon, compile_lexicon
from tagtide.llm.segments import Distinct, split_segments
from tagtide.llm.vocabulary import BpeMerger, WordSplitter, tokenizer_file
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_unchanged,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import frame, collect_tuples

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def read_vocabulary(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def reference_token_ids(
    tokenizer_json: bytes, texts: list[str | None]
) -> list[list[int]]:
    encoded = Tokenizer.from_buffer(tokenizer_json).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encoded]


def generate_unicode_texts() -> list[str]:
    """Generate texts with every Latin-1 character in several contexts, plus random Unicode strings."""
    rng = random.Random(2)
    pool = [
        chr(codepoint)
        for codepoint in rng.sample(range(0x100, 0x20000), 3000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    pool += list("  \n\n\r\t'sdtmaeE1.\u00a0\u2003\u3000\x85\u0301") * 200
    latin1_texts = [
        f"a{char}b {char}{char} '{char} 1{char}! {char}"
        for char in map(chr, range(256))
    ]
    return latin1_texts + ["".join(rng.choices(pool, k=30)) for _ in range(1000)]


def open_lexicon(directory: Path, entries: dict) -> Lexicon:
    (directory / "lexicon").write_bytes(compile_lexicon(entries))
    return Lexicon(str(directory / "lexicon"))


@pytest.mark.parametrize("size", [0, 1, 300])
def test_lexicon_lookup_finds_only_compiled_words(tmp_path, size):
    rng = random.Random(size)
    words = list(
        {
            bytes(rng.choices(b"ab\x00\xff", k=rng.randrange(7))): None
            for _ in range(2000)
        }
    )
    entries = {word: rng.choices(range(3), k=rng.randrange(4)) for word in words[:size]}
    rng.shuffle(words)
    found_mask, ids = open_lexicon(tmp_path, entries).lookup(pa.array(words))
    assert found_mask.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries[word] for word in words if word in entries]


def test_lexicon_shares_arcs_for_common_suffixes(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"ing": 7, b"ed": 8}
    entries = {
        stem + suffix: [stem_id, suffix_id]
        for stem, stem_id in stems.items()
        for suffix, suffix_id in suffixes.items()
    }
    assert open_lexicon(tmp_path, entries).arcs == len(
        "wtb" + "alk" + "ing" + "ed" + "$"
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_split_and_merge_match_reference_tokenizer(name):
    texts = generate_unicode_texts()
    definition = json.loads(read_vocabulary(name))
    segments = Distinct.of(split_segments(as_bytes(pa.array(texts))))
    words = Distinct.of(WordSplitter(definition)(segments.values))
    ids = segments.expand(words.expand(BpeMerger(definition)(words.values)))
    assert ids.to_pylist() == reference_token_ids(read_vocabulary(name), texts)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_codec_matches_reference_on_seen_unseen_and_edge_case_words(spark, name):
    rng = random.Random(3)
    seen_texts = [generate_text(rng, 400, lang) for lang in ("en", "en", "en", "ru")]
    texts = [
        *seen_texts,
        generate_text(rng, 400, "de"),
        generate_text(rng, 400, "ru"),
        *EDGE_CASE_TEXTS,
        seen_texts[0],
    ]
    codec = BpeCodec.compile(
        documents(spark, seen_texts), tokenizer_file(name), lexicon_size=100
    )
    encoded_df = codec.encode(
        with_colliding_columns(documents(spark, texts), "N_Tokens")
    )
    rows = sorted(
        assert_colliding_columns_unchanged(codec.decode(encoded_df)),
        key=lambda row: row["doc_id"],
    )
    expected = reference_token_ids(read_vocabulary(name), texts)
    assert [(row["token_ids"], row["n_tokens"]) for row in rows] == [
        (ids, len(ids)) for ids in expected
    ]
    decoded = Tokenizer.from_buffer(read_vocabulary(name)).decode_batch(
        expected, skip_special_tokens=False
    )
    assert [row["decoded_text"] for row in rows] == decoded
    if name.startswith("byte"):
        assert decoded == [text or "" for text in texts]

    single_pass_df = codec.encode(
        documents(spark, texts), keep=["doc_id"], packed=True, decoded=True
    ).drop("n_tokens")
    assert [row[1:] for row in sorted(collect_tuples(single_pass_df))] == list(
        zip(map(brute_force.packed, expected), decoded)
    )


@pytest.mark.parametrize("partitions", [1, 6])
def test_frequent_segments_sums_counts_across_partitions(spark, partitions):
    texts = ["thin burst burst burst", *["thin"] * 4, "thin once"]
    docs = documents(spark, texts).repartitionById(
        partitions, F.col("doc_id").cast("int")
    )
    assert frequent_segments(docs, 10).to_pylist() == [b"thin", b" burst", b" once"]


def test_codec_compiled_from_empty_table_encodes_and_skips_invalid_ids(spark):
    codec = BpeCodec.compile(documents(spark, []), tokenizer_file(VOCABULARIES[0]))
    assert codec.encode(documents(spark, [])).collect() == []
    assert collect_tuples(
        codec.encode(documents(spark, ["Hello"]), keep=[], decoded=True)
    ) == [([3306], 1, "hello</w>")]
    edge_case_df = frame(
        spark, [(None,), ([],), ([3306, None, -1, 10**6, 0],)], "token_ids array<int>"
    )
    assert [text for _, text in collect_tuples(codec.decode(edge_case_df))] == [
        "",
        "",
        "hello</w> !",
    ]


def test_unsupported_tokenizer_is_rejected_or_falls_back_to_full_text_encoding(
    spark, tmp_path
):
    definition = json.loads(read_vocabulary("byte_bpe_50k.json"))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_bytes(content := json.dumps(definition).encode())
    with pytest.raises(ValueError, match="no plain"):
        BpeCodec.compile(documents(spark, []), str(tmp_path / "other.json"))
    assert TokenizersEncoder(content)(
        pa.array([b"one\ntwo"])
    ).to_pylist() == reference_token_ids(content, ["one\ntwo"])


def test_segmented_encoding_matches_full_text_encoding():
    texts = generate_unicode_texts()
    batch = as_bytes(pa.array(texts))
    for name in VOCABULARIES:
        assert TokenizersEncoder(read_vocabulary(name))(
            batch
        ).to_pylist() == reference_token_ids(read_vocabulary(name), texts)
    rank_file_ids = RankFileEncoder(read_vocabulary("byte_bpe_50k.tiktoken"))(batch)
    assert rank_file_ids.to_pylist() == reference_token_ids(
        read_vocabulary("byte_bpe_50k.json"), texts
    )
    model = read_vocabulary("piece_bpe_32k.model")
    space_prefixed = as_bytes(pa.array([f" {text}" for text in texts]))
    expected = sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    assert SentencePieceEncoder(model)(space_prefixed).to_pylist() == expected
