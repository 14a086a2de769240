"""Test the predefined plans and the corpus pipeline on the sample tables."""

import zlib
from collections import Counter
from dataclasses import astuple
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tagtide.llm import plans
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_unchanged,
    documents,
    with_colliding_columns,
)
from tests.llm.test_bpe import read_vocabulary, reference_token_ids
from tests.support import assert_rows_equal, captured, collect_tuples


@pytest.fixture(scope="module")
def docs(data_dir) -> dict[int, dict]:
    return dict(sorted((row["doc_id"], row) for row in captured(data_dir, "documents")))


@pytest.fixture(scope="module")
def token_ids(docs) -> dict[int, list[int]]:
    return dict(
        zip(
            docs,
            reference_token_ids(
                read_vocabulary(plans.TRAINING_VOCABULARY),
                [doc["text"] for doc in docs.values()],
            ),
        )
    )


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_source_mix(spark, data_dir, docs):
    sizes, sampled_sizes = Counter(), Counter()
    rows = plans.source_mix(spark, data_dir).collect()
    for row in rows:
        assert (
            row.size == len(brute_force.words(docs[row.doc_id]["text"]))
            and row.taken <= 3 * row.size
        )
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = brute_force.mix_targets(
        sizes, dict(zip(sorted(sizes), (5, 2, 1) * len(sizes))), 3
    )
    assert len(rows) == len(docs) and {
        row.source: row.target for row in rows
    } == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, rel=0.1)


def test_bpe_round_trip(spark, data_dir, token_ids):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(plans.TRAINING_VOCABULARY))
    decoded = tokenizer.decode_batch([*token_ids.values()], skip_special_tokens=False)
    expected = [
        (
            doc_id,
            len(ids),
            brute_force.sha256_hex(brute_force.packed(ids)),
            brute_force.sha256_hex(text.encode()),
        )
        for (doc_id, ids), text in zip(token_ids.items(), decoded, strict=True)
    ]
    assert_rows_equal(plans.bpe_round_trip(spark, data_dir), expected)


def test_token_shards(spark, data_dir, token_ids):
    offsets = accumulate((len(ids) + 1 for ids in token_ids.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids) + 1, zlib.crc32(brute_force.packed([*ids, 2])))
        for (doc_id, ids), offset in zip(token_ids.items(), offsets)
    ]
    assert_rows_equal(plans.token_shards(spark, data_dir), expected)


def test_quality_scores(spark, data_dir, docs):
    labels = {row["doc_id"]: row["quality"] for row in captured(data_dir, "labels")}
    rows = plans.quality_scores(spark, data_dir).collect()
    assert sorted((row.doc_id, row.held_out) for row in rows) == [
        (doc_id, is_held_out(doc_id)) for doc_id in docs
    ]
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    r.predicted == label
                    for r in rows
                    if r.held_out and labels.get(r.doc_id) == label
                ]
            )
            >= 0.9
        )


def test_language_id(spark, data_dir, docs):
    rows = plans.language_id(spark, data_dir).collect()
    assert sorted((row.doc_id, row.held_out) for row in rows) == [
        (doc_id, is_held_out(doc_id)) for doc_id in docs
    ]
    assert (
        np.mean(
            [row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_url_verdicts(spark, data_dir):
    results_by_page = {
        row[0]: row[1:5] for row in collect_tuples(plans.url_verdicts(spark, data_dir))
    }
    for page in captured(data_dir, "pages"):
        *parsed, verdict = brute_force.apply_url_rules(
            page["url"], [*map(astuple, plans.URL_RULES)]
        )
        assert results_by_page[page["page_id"]] in [
            (*parsed, verdict or fallback) for fallback in ("allow", "block")
        ]
    assert (
        np.mean(
            [
                verdict == "allow"
                for _, _, rule, verdict in results_by_page.values()
                if rule is None
            ]
        )
        > 0.9
    )


def test_warc_round_trip(spark, data_dir):
    pages = {page["page_id"]: page["html"] for page in captured(data_dir, "pages")}
    assert_rows_equal(
        plans.warc_round_trip(spark, data_dir), brute_force.archived_pages(pages)
    )


@pytest.mark.parametrize(
    ("name", "width", "percent"),
    [("near_duplicates", 3, 85), ("fingerprint_groups", 5, 80)],
)
def test_near_duplicate_components_match_brute_force(
    spark, data_dir, docs, name, width, percent
):
    expected = brute_force.similarity_components(
        {doc_id: doc["text"] for doc_id, doc in docs.items()}, width, percent
    )
    assert_rows_equal(getattr(plans, name)(spark, data_dir), expected)


def test_evaluate_corpus_fertility(spark, data_dir, docs):
    labels = {row["doc_id"]: row["quality"] for row in captured(data_dir, "labels")}
    rows = plans.evaluate_corpus_fertility(spark, data_dir).collect()
    assert sorted(row[:7] for row in rows) == [
        (n, *brute_force.base_counts(doc["text"])) for n, doc in docs.items()
    ]
    assert (
        np.mean(
            [
                row.kept
                for row in rows
                if labels.get(row.doc_id) == 1 and not row.base_failed
            ]
        )
        >= 0.99
    )
    assert (
        np.mean(
            [
                row.kept
                for row in rows
                if labels.get(row.doc_id) == 0 and not row.base_failed
            ]
        )
        <= 0.5
    )


def test_pipeline_applies_all_stages_and_skips_them_on_rerun(
    spark, data_dir, docs, token_ids, tmp_path
):
    encoded = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}/*/*.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        row == docs[row["doc_id"]]
        for df in stage_dfs
        for row in df.toArrow().to_pylist()
    )
    ranked_ids, filtered_ids, deduped_ids, mixed_ids = (
        [doc_id for (doc_id,) in collect_tuples(df.select("doc_id"))]
        for df in stage_dfs
    )
    assert docs.keys() > set(ranked_ids) > set(filtered_ids) > set(deduped_ids) > set(
        mixed_ids
    ) and max(Counter(mixed_ids).values()) in (2, 3)
    components = brute_force.similarity_components(
        {doc_id: docs[doc_id]["text"] for doc_id in filtered_ids}, 5, 80
    )
    assert sorted(deduped_ids) == sorted(
        doc_id for doc_id, _, _, kept in components if kept
    )
    assert sorted((row.doc_id, row.token_ids) for row in encoded) == [
        (n, token_ids[n]) for n in sorted(mixed_ids)
    ]

    output_paths = sorted(tmp_path.rglob("*"))
    assert corpus_pipeline.run(spark, data_dir, str(tmp_path)).count() == len(mixed_ids)
    with pytest.raises(ValueError, match="use a new folder"):
        corpus_pipeline.run(spark, f"{data_dir}-other", str(tmp_path))
    assert sorted(tmp_path.rglob("*")) == output_paths


def test_all_stages_handle_edge_case_rows_and_preserve_columns(spark, data_dir, docs):
    texts = [*EDGE_CASE_TEXTS, *(doc["text"] for doc in list(docs.values())[:10])]
    base_df = documents(spark, texts)
    nulls_df = base_df.selectExpr(
        "NULL AS doc_id", "text", "NULL AS lang", "NULL AS source"
    )
    input_df = with_colliding_columns(
        base_df.union(base_df).union(nulls_df), "kept", "score", "n_words", "n_tokens"
    ).coalesce(2)
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, input_df, data_dir)
        assert_colliding_columns_unchanged(result_df)
        assert result_df.dtypes == input_df.dtypes or name == "bpe_encoding"


def test_all_stages_handle_empty_table(spark, tiny_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), tiny_dir).collect() == []
