"""Test URL rules against a Python reference, and the boosted trees on held-out URLs. All URLs are synthetic."""

import math
import random
from collections import Counter
from dataclasses import astuple

import numpy as np
import pytest

from tagtide.llm.boosting import GradientBoosting
from tagtide.llm.plans import URL_RULES
from tagtide.llm.url_filter import (
    Rule,
    UrlModel,
    apply_rules,
    fit_url_model,
    judge_urls,
    label_by_host_words,
)
from tests.llm import brute_force
from tests.llm.corpus import assert_colliding_columns_unchanged, with_colliding_columns
from tests.support import frame, get_executed_plan, collect_tuples

LABELLED_SCHEMA = "url string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com/",
    "http://a.com",
    "http://notcom/",
    "HTTP://WWW.Example.COM/en/x?q=/#f",
    "http://m.www.example.com/en/",
    "http://awww.example.com/en/",
    "http://example.com/EN/",
    "http://example.com:80/en/",
    "http://user@É.net/fr/\nline",
    "http://a.net?/es/",
    "http://a.net#/es/",
    "x?y=://b.net/es/://c.com/",
    "http://a.net/es/" + "long/" * 20_000,
]


def make_urls_df(spark, urls: list[str | None]):
    return frame(spark, [(url,) for url in urls], "url string").coalesce(1)


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, str]]:
    """Generate (url, verdict) rows. Blocked URLs have a random hex host, many query parameters, or the .invalid TLD."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        name, page = (
            "".join(rng.choices("aeinrst", k=rng.randint(4, 9))) for _ in range(2)
        )
        blocked_urls = [
            f"http://{rng.getrandbits(64):x}.example/{page}",
            f"http://{name}.example/{page}?" + "&".join(f"{key}=a" for key in page),
            f"http://{name}.invalid/{page}",
        ]
        allowed_url = (
            f"http://{name}.example/{page}{rng.choice(['', '/', '.html', '?page=2'])}"
        )
        rows.append(
            (rng.choice(blocked_urls), "block")
            if rng.random() < 0.3
            else (allowed_url, "allow")
        )
    return rows


@pytest.fixture(scope="module")
def model(spark) -> UrlModel:
    rows = [
        *generate_labelled_urls(1, 900),
        (None, "block"),
        ("http://a.example/", None),
    ]
    return fit_url_model(
        with_colliding_columns(frame(spark, rows, LABELLED_SCHEMA), "blocked", "host"),
        max_examples=700,
    )


def test_model_classifies_held_out_urls_accurately(spark, model):
    rows = generate_labelled_urls(2, 400)
    predictions_df = judge_urls(
        make_urls_df(spark, [url for url, _ in rows]), [], model
    )
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(
                    collect_tuples(predictions_df.select("url", "verdict")), rows
                )
            ]
        )
        >= 0.98
    )


def test_rules_override_model_and_edge_case_urls_are_classified(spark, model):
    pages_df = with_colliding_columns(
        make_urls_df(spark, EDGE_CASE_URLS * 2), "Host", "verdict", "entropy", "score"
    )
    rows = assert_colliding_columns_unchanged(judge_urls(pages_df, URL_RULES, model))
    assert [row["url"] for row in rows] == EDGE_CASE_URLS * 2
    for row in rows:
        host, path, rule, rule_verdict = brute_force.apply_url_rules(
            row["url"], [*map(astuple, URL_RULES)]
        )
        model_verdict = "block" if row["block_score"] > 0.8 else "allow"
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (
            host,
            path,
            rule,
            rule_verdict or model_verdict,
        )


def test_classification_plan_has_no_python_udf_or_shuffle(spark, model):
    plan = get_executed_plan(
        judge_urls(spark.range(1).selectExpr("string(id) AS url"), URL_RULES, model)
    )
    assert not any(node in plan for node in ("Python", "Arrow"))
    assert (
        plan.count("Exchange") == plan.count("BroadcastExchange") == len(model.suffixes)
    )


def test_rule_precedence_and_verdict_validation(spark):
    rules = [
        Rule("block", "c", "/ab"),
        Rule("allow", "b.c", "/"),
        Rule("allow", "d"),
        Rule("block", "d"),
    ]
    result_df = apply_rules(make_urls_df(spark, ["x://b.c/ab", "x://d/"]), rules)
    assert collect_tuples(result_df.select("rule", "verdict")) == [
        ("b.c/", "allow"),
        ("d/", "block"),
    ]
    with pytest.raises(ValueError, match="verdict"):
        Rule("deny", "d")


def test_features_match_hand_computed_values(spark):
    url = "http://a-1.b.example/x/y%20z.html?p=1&q=22#r=3&s"
    entropy = -sum(
        n / len(url) * math.log2(n / len(url)) for n in Counter(url).values()
    )
    expected = {
        "path_depth": 2,
        "host_depth": 3,
        "parameters": 2,
        "digit_ratio": 7 / len(url),
        "entropy": entropy,
    }
    for feature, value in expected.items():
        score = judge_urls(
            make_urls_df(spark, [url]), [], UrlModel({}, feature)
        ).first()["block_score"]
        assert math.log(score / (1 - score)) == pytest.approx(value)


def test_gradient_boosting_learns_feature_interaction(spark):
    features = np.random.default_rng(0).random((2000, 2))
    labels = (features[:, 0] > 0.3) != (features[:, 1] > 0.6)
    log_odds = GradientBoosting().fit(features[:1500], labels[:1500], ["x", "y"])
    predictions_df = frame(
        spark, features[1500:].tolist(), "x double, y double"
    ).selectExpr(f"{log_odds} > 0")
    assert np.mean(np.ravel(collect_tuples(predictions_df)) == labels[1500:]) > 0.95


def test_host_labelling_matches_only_whole_host_tokens(spark):
    labelled_df = label_by_host_words(
        make_urls_df(spark, ["x://Casino-24.example", "x://roads.example/ads", None])
    )
    assert [verdict for _, verdict in collect_tuples(labelled_df)] == [
        "block",
        "allow",
        "allow",
    ]


@pytest.mark.parametrize(
    "rows", [[], [("x://a", "block")]], ids=["no labels", "one label"]
)
def test_model_trained_without_both_classes_does_not_block(spark, rows):
    model = fit_url_model(frame(spark, rows, LABELLED_SCHEMA))
    assert collect_tuples(
        judge_urls(make_urls_df(spark, ["x://a"]), [], model).select(
            "verdict", "block_score"
        )
    ) == [("allow", 0.5)]
    assert judge_urls(make_urls_df(spark, []), URL_RULES, model).collect() == []


def test_suffix_counts_use_all_distinct_urls_regardless_of_sampling(spark):
    rows = [
        (f"x://shop.example/{n}.html", "block" if n < 100 else "allow")
        for n in range(400)
    ]
    rows += [(f"x://{n}.invalid/", "block") for n in range(25)] * 3
    labelled_df = frame(spark, rows, LABELLED_SCHEMA)
    suffixes = fit_url_model(labelled_df, max_examples=10).suffixes
    assert sorted(collect_tuples(suffixes["top_domain"].counts.frame)) == [
        ("example", 400, 100),
        ("invalid", 25, 25),
    ]
    assert collect_tuples(suffixes["domain"].counts.frame) == [
        ("shop.example", 400, 100)
    ]
    assert (suffixes["domain"].examples, suffixes["domain"].prior) == (425, 125 / 425)


def test_saved_model_retains_statistics_for_low_frequency_domains(
    spark, both_join_paths, tmp_path
):
    labelled_df = spark.range(1100 * 20).selectExpr(
        "format_string('x://d%04d.example/%02d', id % 1100, id div 1100) AS url",
        "if(id % 2 = 0, 'block', 'allow') AS verdict",
    )
    fit_url_model(labelled_df, max_examples=500).save(spark, f"{tmp_path}/model")
    model = UrlModel.load(spark, f"{tmp_path}/model")
    predictions_df = judge_urls(labelled_df.select("url"), [], model)
    assert sorted(collect_tuples(predictions_df.select("url", "verdict"))) == sorted(
        collect_tuples(labelled_df)
    )
    with pytest.raises(FileExistsError):
        model.save(spark, f"{tmp_path}/model")
