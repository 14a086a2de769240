"""End-to-end CLI tests, from a text file feed to stored results. The malformed line is synthetic."""

import json
import shlex
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tagtide import plans, schemas
from tagtide.cli import analyses, build_parser, main
from tagtide.functions.event_time import DAY_MS, HOUR_MS
from tests.support import (
    MONDAY,
    make_arrow_table,
    assert_rows_equal,
    post,
    make_post_line,
    collect_tuples,
    ms_to_utc,
    write_captures,
)

TUESDAY = MONDAY + DAY_MS
FEED = [
    make_post_line(["a", "b", "a"]),
    make_post_line(["b"], MONDAY + HOUR_MS),
    make_post_line(["c"], TUESDAY),
    make_post_line(["fr"], lang="fr"),
    '{"delete": {}}',
    '{"cut',
]
EXPECTED_DAILY_RANKINGS = [
    (ms_to_utc(MONDAY), "a", 2, 1),
    (ms_to_utc(MONDAY), "b", 2, 2),
    (ms_to_utc(TUESDAY), "c", 1, 1),
]


def tagtide(command: str) -> None:
    main([*shlex.split(command), "--log-level", "OFF"])


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run(command: str):
        output_path = tmp_path_factory.mktemp("output") / "rows"
        tagtide(f"{command} --output {output_path}")
        return spark.read.parquet(str(output_path))

    return run


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory) -> Path:
    """Run the producer and consumer on the feed and return their working directory."""
    root = tmp_path_factory.mktemp("site")
    (root / "feed.jsonl").write_text("\n".join(FEED))
    common_args = f"--topic-path {root}/topic --once --checkpoints {root}/checkpoints"
    tagtide(
        f"produce --feed {root}/feed.jsonl --feed-format text {common_args}/producer"
    )
    tagtide(
        f"consume --start earliest --archive-root {root} --store {root}/store {common_args}/consumer"
    )
    return root


@pytest.mark.parametrize("scope", ["", "--refresh", "--recompute 0"])
def test_computes_trends_from_consumed_feed(site, tmp_path, result_of, scope):
    tagtide(
        f"trends --archive {site}/hashtags --trend-table {tmp_path} --window 1d {scope}"
    )
    assert_rows_equal(
        result_of(f"show trends --path {tmp_path}"), EXPECTED_DAILY_RANKINGS
    )


def test_chain_command_prints_counters(site, tmp_path, result_of, capsys):
    tagtide(f"chain --feed {site}/feed.jsonl --feed-format text --folder {tmp_path}")
    counters = json.loads(capsys.readouterr().out)
    assert [
        counters[name]
        for name in ("lines", "sent", "other_language", "control", "rejected")
    ] == [6, 3, 1, 1, 1]
    assert_rows_equal(
        result_of(f"show trends --path {tmp_path}/trends"), EXPECTED_DAILY_RANKINGS
    )


def test_consume_recomputes_trends_without_streaming(site, tmp_path, result_of, capsys):
    for _ in range(2):
        tagtide(
            f"consume --archive-root {site} --recompute 2024-03-05 --trend-table {tmp_path}/trends"
        )
    tagtide(f"publish-trends --trend-table {tmp_path}/trends --store {tmp_path}")
    assert_rows_equal(
        result_of(f"show trend-documents --path {tmp_path}"),
        [("2024-03-05T00:00:00Z", TUESDAY, ["c"], [1])],
    )
    tagtide(f"list-unused --table {tmp_path}/trends")
    (superseded_dir,) = capsys.readouterr().out.splitlines()
    assert (
        Path(superseded_dir).parent == tmp_path / "trends" / "data"
        and Path(superseded_dir).is_dir()
    )


def test_legacy_layout_migration_preserves_trends(site, tmp_path, result_of):
    tagtide(f"export-avro --archive {site}/hashtags --old-archive {tmp_path}/old")
    target_args = f"--archive {tmp_path}/new --quarantine {tmp_path}/corrupt --trend-table {tmp_path}/updated --window 1d"
    tagtide(f"migrate-avro --old-archive {tmp_path}/old {target_args}")
    assert_rows_equal(
        result_of(f"show trends --path {tmp_path}/updated"), EXPECTED_DAILY_RANKINGS
    )
    for name, layout_flag in (("old", "--old-layout"), ("new", "")):
        tagtide(
            f"trends --archive {tmp_path}/{name} {layout_flag} --trend-table {tmp_path}/{name}_trends --window 1d"
        )
        assert_rows_equal(
            result_of(f"show trends --path {tmp_path}/{name}_trends"),
            EXPECTED_DAILY_RANKINGS,
        )


def test_tracked_counts_are_served(site, tmp_path, result_of):
    tagtide(
        f"track daily-counts --topic-path {site}/topic --path {tmp_path}/n --once --checkpoints {tmp_path}/run"
    )
    tagtide(f"compact-counts --path {tmp_path}/n --before-batch 9")
    assert_rows_equal(
        result_of(f"serve --path {tmp_path}/n --length 1"),
        [EXPECTED_DAILY_RANKINGS[0], EXPECTED_DAILY_RANKINGS[2]],
    )


def test_totals_include_seeded_counts(site, tmp_path, result_of):
    write_captures(tmp_path, archive_records=[(ms_to_utc(0), 0, ["a", "c"])])
    tagtide(
        f"seed-totals --archive {tmp_path}/archive_records.parquet --path {tmp_path}/n --cutover 2024-01-01"
    )
    tagtide(
        f"track totals --topic-path {site}/topic --path {tmp_path}/n --once --checkpoints {tmp_path}/run"
    )
    assert_rows_equal(
        result_of(f"show totals --path {tmp_path}/n").select("hashtag", "n"),
        [("a", 3), ("b", 2), ("c", 2)],
    )


def test_post_streams_deduplicate_and_apply_deletes(tmp_path, result_of):
    write_captures(
        tmp_path,
        posts=[post(1, ["a"]), post(1, ["a"]), post(2, ["b"])],
        delete_notices=[(2, None, None)],
    )
    common_args = (
        f"--posts {tmp_path}/posts.parquet --once --checkpoints {tmp_path}/run"
    )
    tagtide(f"dedup-posts {common_args} --path {tmp_path}/unique")
    tagtide(
        f"apply-deletes {common_args} --notices {tmp_path}/delete_notices.parquet --path {tmp_path}/live"
    )
    assert_rows_equal(
        result_of(f"show unique-posts --path {tmp_path}/unique").select("post_id"),
        [(1,), (2,)],
    )
    assert_rows_equal(
        result_of(f"show live-posts --path {tmp_path}/live").select("post_id"), [(1,)]
    )


def test_trained_suggester_tags_streamed_posts(tmp_path, result_of):
    write_captures(tmp_path, posts=[post(1, ["a"]), post(2, None)])
    common_args = f"--posts {tmp_path}/posts.parquet --model {tmp_path}/model"
    tagtide(f"train-suggester {common_args}")
    tagtide(
        f"suggest-tags {common_args} --path {tmp_path}/tags --once --checkpoints {tmp_path}/run"
    )
    assert_rows_equal(
        result_of(f"show suggested-tags --path {tmp_path}/tags"), [(2, 0, ["a"])]
    )


def test_maintenance_commands_preserve_results(site, tmp_path, result_of):
    archive_arg = f"--archive {site}/hashtags"
    tagtide(f"compact-archive {archive_arg}")
    tagtide(f"repair-store {archive_arg} --store {site}/store")
    tagtide(f"merge-counts {archive_arg} --path {tmp_path}/n")
    assert_rows_equal(
        result_of(f"show merged-counts --path {tmp_path}/n"),
        [row[:3] for row in EXPECTED_DAILY_RANKINGS],
    )
    assert_rows_equal(
        result_of(f"analyze counts {archive_arg} --since 2024-03-04T01:00"),
        [("b", 1, 1), ("c", 1, 1)],
    )
    lag_df = result_of(
        f"lag --topic-path {site}/topic {archive_arg} --store {site}/store"
    )
    assert set(collect_tuples(lag_df.select("sink", "waiting"))) == {
        ("archive", 0),
        ("store", 0),
    }


def test_repaired_records_expire_by_corrected_date(tmp_path, result_of, capsys):
    (tmp_path / "archive").mkdir()
    rows = [
        (ms_to_utc(MONDAY), None, ["a"]),
        (ms_to_utc(TUESDAY), TUESDAY // 1000, ["b"]),
    ]
    pq.write_table(
        make_arrow_table(rows, schemas.ARCHIVE_RECORDS),
        tmp_path / "archive" / "first.parquet",
    )
    tagtide(f"repair-times --archive {tmp_path}/archive")
    tagtide(f"expire-archive --archive {tmp_path}/archive --cutoff 2024-03-05")
    assert "archive/first.parquet" in capsys.readouterr().out
    history_df = result_of(f"history --archive {tmp_path}/archive")
    assert_rows_equal(
        history_df, [("2024-03-04", "a", 1, 0), ("2024-03-05", "b", 0, 1)]
    )


def test_plans_are_listed_described_and_run_with_parameters(
    tmp_path, result_of, capsys
):
    tagtide("report")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        plans.catalog()
    )
    tagtide("report trend_velocity")
    assert "previous_n" in capsys.readouterr().out

    write_captures(
        tmp_path, archive_records=[(ms_to_utc(0), MONDAY + HOUR_MS, ["b", "a"])]
    )
    rankings_df = result_of(
        f"report trending_topk --data-dir {tmp_path} --set width_ms=1d --set length=1"
    )
    assert_rows_equal(rankings_df, [(ms_to_utc(MONDAY), "a", 1, 1)])


@pytest.mark.parametrize("name", analyses.ARCHIVE_ANALYSES)
def test_every_analysis_accepts_consumer_archive(site, result_of, name):
    assert result_of(f"analyze {name} --archive {site}/hashtags").columns


def test_defaults():
    produce_args = build_parser().parse_args(["produce", "--feed", "feed"])
    assert (produce_args.language, produce_args.topic, produce_args.logs) == (
        "en",
        "tweets",
        False,
    )
    consume_args = build_parser().parse_args(["consume", "--archive-root", "root"])
    assert (
        consume_args.start,
        consume_args.topic,
        consume_args.recompute,
        consume_args.log_level,
    ) == ("latest", "tweets", None, "WARN")


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("consume --archive-root root --topic-path topic", "--checkpoints"),
        ("consume --archive-root root --checkpoints run", "--brokers or --topic-path"),
        ("consume --archive-root root --recompute 0", "--trend-table"),
        (
            "trends --archive old --old-layout --trend-table trends --refresh",
            "migrate-avro",
        ),
        ("trends --archive archive --trend-table trends --window 1", "no duration"),
        ("report serve_trends --data-dir data --set size=1", "it has: length"),
        ("report serve_trends --data-dir data --set length=three", "takes a number"),
    ],
)
def test_invalid_options_exit_with_usage_error(spark, capsys, command, complaint):
    with pytest.raises(SystemExit, match="2"):
        tagtide(command)
    assert complaint in capsys.readouterr().err
