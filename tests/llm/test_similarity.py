"""Test both sketches against exact Jaccard similarity, and clustering against an all-pairs search, on synthetic text."""

import random

import numpy as np
import pytest

from tagtide.llm import linking
from tagtide.llm.arrays import counts_to_offsets, splitmix64
from tagtide.llm.fingerprints import MinHash, fingerprint, find_minhash_components
from tagtide.llm.near_duplicates import (
    DENSIFIED_FLAG,
    HyperMinHash,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tagtide.llm.similarity import Similarity
from tagtide.llm.words import ShingleSets
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_unchanged,
    documents,
    mutate_text,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, frame, settings

SKETCHERS = [HyperMinHash(), MinHash()]


def make_shingle_sets(*ranges: range) -> ShingleSets:
    hashes = [np.sort(splitmix64(np.array(numbers))) for numbers in ranges]
    return ShingleSets(
        np.concatenate(hashes),
        counts_to_offsets([len(set_hashes) for set_hashes in hashes]),
    )


def generate_near_duplicates() -> list[str]:
    """Generate near-threshold duplicates, a long edit chain, exact duplicates, and distinct texts sharing a passage."""
    rng = random.Random(1)
    variants = [generate_text(rng, 150)]
    chain = [generate_text(rng, 100)]
    passage = generate_text(rng, 80)
    for _ in range(150):
        variants.append(mutate_text(rng, rng.choice(variants[:20]), rng.randint(1, 6)))
    for _ in range(30):
        chain.append(mutate_text(rng, chain[-1], 2))
    short_texts = [" ".join(passage.split()[:length]) for length in range(16)]
    texts = [
        *variants,
        *chain,
        *short_texts,
        *[variants[9].upper()] * 20,
        *(f"{passage} {generate_text(rng, 25)}" for _ in range(40)),
    ]
    return rng.sample(texts, len(texts))


@pytest.fixture
def small_rooms(spark, monkeypatch):
    """Lower the size limits so that a 100-document bucket is oversized and groups span several Arrow batches."""
    monkeypatch.setattr(linking, "ROOM_DOCUMENTS", 16)
    monkeypatch.setattr(linking, "TILE_DOCUMENTS", 10)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}):
        yield


@pytest.fixture
def tiles(monkeypatch) -> list[int]:
    """Record how many rows each search assigns to comparison tiles, the only step with non-linear cost."""
    counts = []
    original_open_tiles = linking._open_tiles

    def spy_open_tiles(*dfs):
        counts.append(original_open_tiles(*dfs).count())
        return original_open_tiles(*dfs)

    monkeypatch.setattr(linking, "_open_tiles", spy_open_tiles)
    return counts


def test_register_encodes_bucket_min_hash_as_compact_float():
    sets = make_shingle_sets(range(300))
    (registers,) = HyperMinHash().sketch(sets)
    expected = {}
    for bits in (f"{value:064b}" for value in sets[0].tolist()):
        leading_zeros = bits[8:].index("1")
        expected.setdefault(
            int(bits[:8], 2),
            leading_zeros << 10 | int(bits[9 + leading_zeros : 19 + leading_zeros], 2),
        )
    assert {
        bucket: register
        for bucket, register in enumerate(registers)
        if register < DENSIFIED_FLAG
    } == expected
    assert {
        register - DENSIFIED_FLAG
        for register in registers
        if register >= DENSIFIED_FLAG
    } <= set(expected.values())


def test_estimate_corrects_for_random_collisions():
    sets = make_shingle_sets(
        *(range(start, start + 2000) for start in range(0, 4_000_000, 2000))
    )
    sketches = HyperMinHash().sketch(sets)
    estimates, _ = HyperMinHash().estimate(
        sketches[0], 2000, sketches[1:], sets.sizes[1:]
    )
    assert abs(estimates.mean()) < (sketches[1:] == sketches[0]).mean() / 4


def test_minhash_signature_is_minimum_per_permutation():
    minhash = MinHash(slots=4, seed=9)
    sets = make_shingle_sets(range(2500))
    permutations = zip(
        *(coefficients.tolist() for coefficients in minhash.coefficients)
    )
    expected = [
        min((a * x + b) % 2**64 for x in sets[0].tolist()) >> 32
        for a, b in permutations
    ]
    assert minhash.sketch(sets).tolist() == [expected]


@pytest.mark.parametrize(
    "sketcher", SKETCHERS, ids=lambda sketcher: type(sketcher).__name__
)
@pytest.mark.parametrize("union", [20, 200, 4000])
def test_pairs_at_threshold_have_accurate_estimates_and_share_lsh_band(sketcher, union):
    band_width = Similarity(sketcher, percent=85).band_slots
    errors = []
    for start in range(0, 200 * union, union):
        sets = make_shingle_sets(
            range(start, start + union * 18 // 20),
            range(start + union // 20, start + union),
        )
        left, right = sketcher.sketch(sets)
        assert (
            (left == right)[: len(left) // band_width * band_width]
            .reshape(-1, band_width)
            .all(axis=1)
            .any()
        )
        errors.extend(
            sketcher.estimate(left, sets.sizes[0], right[None], sets.sizes[1:])[0]
            - 0.85
        )
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.04


def test_components_match_brute_force(spark):
    texts = generate_near_duplicates()
    expected = brute_force.similarity_components(dict(enumerate(texts)), 3, 85)
    assert_rows_equal(
        near_duplicate_classes(documents(spark, texts), shingle_words=3, percent=85),
        expected,
    )


def test_components_match_brute_force_on_large_corpus_code_paths(
    spark, small_rooms, as_if_large
):
    texts = generate_near_duplicates()
    expected = brute_force.similarity_components(dict(enumerate(texts)), 5, 80)
    assert_rows_equal(near_duplicate_classes(documents(spark, texts)), expected)


def test_small_graph_uses_distributed_connected_components(spark, monkeypatch):
    calls = []
    original_component_roots = linking.component_roots
    monkeypatch.setattr(
        linking,
        "component_roots",
        lambda links: calls.append(links) or original_component_roots(links),
    )
    rng = random.Random(5)
    original = generate_text(rng, 200)
    components_df = near_duplicate_classes(
        documents(spark, [mutate_text(rng, original, 1) for _ in range(4)])
    )
    assert_rows_equal(components_df.groupBy("component_id").count(), [(0, 4)])
    assert calls


def test_minhash_components_match_brute_force(spark, small_rooms):
    texts = [*generate_near_duplicates(), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    expected = brute_force.similarity_components(dict(enumerate(texts)), 5, 80)
    assert_rows_equal(
        find_minhash_components(
            with_colliding_columns(documents(spark, texts), "sketch", "digest")
        ),
        expected,
    )


def test_dense_cluster_is_connected_without_all_pairs_comparison(
    spark, small_rooms, tiles
):
    rng = random.Random(2)
    original = generate_text(rng, 200)
    components_df = near_duplicate_classes(
        documents(spark, [mutate_text(rng, original, 1) for _ in range(400)])
    )
    assert_rows_equal(components_df.groupBy("component_id").count(), [(0, 400)])
    assert tiles == [0]


def test_templated_pages_are_distinguished_without_all_pairs_comparison(
    spark, small_rooms, tiles
):
    rng = random.Random(4)
    template = generate_text(rng, 154)
    pages = [f"{template} {generate_text(rng, 44)}" for _ in range(400)]
    texts = [*pages, *(mutate_text(rng, page, 1) for page in pages[:5])]
    duplicates_df = (
        near_duplicate_classes(documents(spark, texts))
        .where("NOT kept")
        .select("doc_id", "component_id")
    )
    assert_rows_equal(duplicates_df, [(400 + i, i) for i in range(5)])
    assert tiles[0] < 2 * len(texts)


def test_deduplication_handles_edge_case_rows_and_exact_threshold(spark):
    def make_numbered_words(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(count))

    retained_rows = [
        (-(2**63), make_numbered_words("a", 24)),
        (2, make_numbered_words("b", 24)),
        (3, make_numbered_words("b", 19)),
        (4, "two words"),
        (5, "É"),
    ]
    retained_rows += [
        (6, "é"),
        (7, None),
        (8, ""),
        (9, ""),
        (None, "two words"),
        (None, "two words"),
        (10, "the greater"),
    ]
    dropped_rows = [
        (2**63 - 1, make_numbered_words("a", 20)),
        (11, "TWO\n words"),
        (10, "a lesser"),
        (10, None),
        retained_rows[1],
    ]
    docs_df = with_colliding_columns(
        frame(
            spark,
            [(*row, None, None) for row in dropped_rows + retained_rows],
            DOCUMENTS_SCHEMA,
        ),
        "kept",
        "component_id",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = assert_colliding_columns_unchanged(deduplicated_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(((row["doc_id"], row["text"]) for row in rows), key=repr) == sorted(
        retained_rows, key=repr
    )


def test_empty_input_has_no_components_or_fingerprints(spark):
    assert (
        near_duplicate_classes(documents(spark, [])).collect()
        == fingerprint(documents(spark, [])).collect()
        == []
    )


def test_fingerprint_similarity_approximates_jaccard(spark):
    rng = random.Random(3)
    original = generate_text(rng, 3000)
    pairs = [
        (original, mutate_text(rng, original, num_edits))
        for num_edits in (0, 30, 150, 600, 3000)
    ]
    pairs += [(text, text) for text in EDGE_CASE_TEXTS] + [
        (None, " "),
        (None, "one"),
        ("A  b", "a\nB"),
    ]
    pairs_df = with_colliding_columns(
        frame(spark, pairs, "text string, other string"), "Fingerprint"
    )
    for row in assert_colliding_columns_unchanged(
        fingerprint(pairs_df, against=["other"])
    ):
        left, right = (brute_force.shingles(row[name], 5) for name in ("text", "other"))
        assert len(row["fingerprint"]) == 512
        if left == right:
            assert (
                row["fingerprint"] == row["other_fingerprint"]
                and row["other_likeness"] == 1
            )
        else:
            assert row["other_likeness"] == pytest.approx(
                brute_force.jaccard(left, right), abs=0.12
            )


def test_tie_break_on_same_id_and_text_is_order_independent(spark):
    rows = [
        (1, "one and the same text", "en", source) for source in ("web", "books", None)
    ]
    forward, backward = (
        drop_near_duplicates(
            frame(spark, ordered_rows, DOCUMENTS_SCHEMA).coalesce(1)
        ).collect()
        for ordered_rows in (rows, rows[::-1])
    )
    assert len(forward) == 1 and forward == backward
