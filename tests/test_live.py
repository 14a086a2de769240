"""Tests for the streaming trackers across micro-batches, including recovery from simulated crashes."""

import random
from collections import Counter
from types import SimpleNamespace

import pytest

from tagtide import schemas
from tagtide.functions.event_time import DAY_MS, HOUR_MS, MINUTE_MS
from tagtide.learning.suggestion import TagSuggester
from tagtide.plans.live import stream_heavy_hitters
from tagtide.plans.sql import TWEETS, unnest_tags
from tagtide.sources.table import Version
from tagtide.sources.topic import FileTopic
from tagtide.streaming.counts import AllTimeTotals, DailyCounts, HeavyHitters
from tagtide.streaming.posts import LivePosts, DeduplicatedPosts
from tagtide.streaming.runner import FinalizingSink, SinkFailed, StreamRun
from tagtide.streaming.suggestions import SuggestedTags
from tagtide.streaming.windows import ClosedWindows, Sessions, SlidingLists, SpikeAlerts
from tests.support import (
    MONDAY,
    MicroBatchSource,
    FakeTopic,
    assert_rows_equal,
    crash_once_after,
    frame,
    message,
    post,
    run_sql,
    settings,
    collect_tuples,
    ms_to_utc,
)


@pytest.fixture
def log(spark, tmp_path) -> FakeTopic:
    return FakeTopic(spark, tmp_path / "topic")


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(f"{tmp_path}/checkpoints")


@pytest.fixture
def path(tmp_path) -> str:
    return f"{tmp_path}/result"


@pytest.fixture
def run_with_replay(run, monkeypatch):
    """Return a function that crashes a tracker after its next commit and restarts it, so Spark replays the batch."""

    def execute(tracker, *sources: MicroBatchSource) -> None:
        crash_once_after(monkeypatch, Version, "commit")
        with pytest.raises(SinkFailed):
            run.execute(tracker.sinks(*(source.stream() for source in sources)))
        run.execute(tracker.sinks(*(source.stream() for source in sources)))

    return execute


def at(hours: int, minutes: int = 0) -> int:
    return MONDAY + hours * HOUR_MS + minutes * MINUTE_MS


def test_daily_counts_handle_unbounded_lateness_and_replay(
    spark, log, run, path, run_with_replay
):
    counts = DailyCounts(spark, path)
    log.send_on_time((at(0), ["a", "a", "b"]), (at(96), ["a"]))
    run.execute(counts.sinks(log.stream()))
    assert_rows_equal(
        counts.trends(1),
        [(ms_to_utc(at(0)), "a", 2, 1), (ms_to_utc(at(96)), "a", 1, 1)],
    )

    log.send(
        (at(99), message(at(1), ["b", "b", None])), (at(99), message(None, ["undated"]))
    )
    run_with_replay(counts, log)
    assert_rows_equal(
        counts.read(),
        [
            (ms_to_utc(at(0)), "a", 2),
            (ms_to_utc(at(0)), "b", 3),
            (ms_to_utc(at(96)), "a", 1),
        ],
    )
    assert_rows_equal(
        DailyCounts(spark, path).trends(1),
        [(ms_to_utc(at(0)), "b", 3, 1), (ms_to_utc(at(96)), "a", 1, 1)],
    )
    assert_rows_equal(
        counts.log.table.read().where("batch_id = 1").select("hashtag", "n"), [("b", 3)]
    )


def test_trends_prune_partitions_to_requested_days(spark, log, run, path):
    counts = DailyCounts(spark, path)
    log.send_on_time((at(0), ["a"]), (at(24), ["b"]), (at(48), ["c"]), (at(25), ["b"]))
    run.execute(counts.sinks(log.topic.in_batches(spark, 2).subscribe(spark)))
    tuesday_df = counts.trends(1, since_ms=at(30), until_ms=at(48))
    assert_rows_equal(tuesday_df, [(ms_to_utc(at(24)), "b", 2, 1)])
    assert ["day=2024-03-05" in name for name in tuesday_df.inputFiles()] == [
        True,
        True,
    ]


def test_compaction_drops_superseded_counts_of_old_batches_only(spark, log, run, path):
    counts = DailyCounts(spark, path)
    for tags in (["a", "b"], ["a"], ["a", "b"]):
        log.send_on_time((at(0), tags))
    run.execute(counts.sinks(log.stream()))
    latest_counts = collect_tuples(counts.read())
    recent_segment_dirs = counts.log.table.current().folders_of("segment", ["2"])

    counts.log.compact(before_batch=2)
    compacted = counts.log.table.current()
    changelog_df = compacted.read().select("batch_id", "hashtag", "n")
    assert_rows_equal(
        changelog_df, [(0, "b", 1), (1, "a", 2), (2, "a", 3), (2, "b", 2)]
    )
    assert_rows_equal(counts.read(), latest_counts)
    assert compacted.folders_of("segment", ["2"]) == recent_segment_dirs
    counts.log.compact(before_batch=2)
    assert counts.log.table.current() == compacted


def test_totals_are_seeded_once_and_switch_to_stream_at_cutover(
    spark, log, path, run_with_replay
):
    archive_rows = [
        (ms_to_utc(at(1) - 1), at(0), ["a", "old"]),
        (ms_to_utc(at(0)), -1, ["odd"]),
        (ms_to_utc(at(1)), at(0), ["a"]),
    ]
    totals = AllTimeTotals(spark, path)
    totals.seed(frame(spark, archive_rows, schemas.ARCHIVE_RECORDS), cutover_ms=at(1))
    log.send_on_time((at(1) - 1, ["a"]), (at(1), ["a", "new"]))
    log.send((at(2), message(None, ["a"])))
    run_with_replay(totals, log)
    totals.seed(frame(spark, archive_rows, schemas.ARCHIVE_RECORDS), cutover_ms=at(9))
    expected = [
        ("a", 1, 2, 3, at(1)),
        ("old", 1, 0, 1, at(0)),
        ("odd", 1, 0, 1, None),
        ("new", 0, 1, 1, at(1)),
    ]
    assert_rows_equal(totals.read(), expected)


def assert_heavy_hitter_bounds(
    estimated: list[tuple], exact: Counter, error: float, never: float, always: float
) -> None:
    total = exact.total()
    assert {tag for tag, n in exact.items() if n >= always * total} <= {
        tag for tag, _, _ in estimated
    }
    for tag, estimate, reported_total in estimated:
        assert (
            reported_total == total
            and exact[tag] >= never * total
            and 0 <= exact[tag] - estimate <= error * total
        )


def test_heavy_hitters_within_error_bounds_at_low_capacity(
    spark, log, run, path, run_with_replay
):
    rng, exact = random.Random(3), Counter()
    heavy_hitters = HeavyHitters(spark, path, capacity=20, min_share=0.05)
    for batch in range(4):
        # "steady" is never a batch's most frequent tag, and the rare tags exceed the summary's capacity in every batch.
        tags = (
            ["steady"] * 40
            + [f"burst{batch}"] * 150
            + [f"rare{rng.randrange(60)}" for _ in range(200)]
        )
        exact.update(tags)
        log.send_on_time((at(0), tags))
        if batch == 1:
            run_with_replay(heavy_hitters, log)
    run.execute(heavy_hitters.sinks(log.stream()))
    assert heavy_hitters.table.read().where("hashtag IS NOT NULL").count() <= 20
    assert_heavy_hitter_bounds(
        collect_tuples(heavy_hitters.read()), exact, error=0.05, never=0.05, always=0.1
    )


def test_heavy_hitters_within_error_bounds_on_captured_topic(spark, data_dir):
    exact = Counter(
        dict(
            collect_tuples(
                run_sql(
                    f"SELECT hashtag, count(*) FROM {unnest_tags(TWEETS)} GROUP BY ALL",
                    data_dir,
                )
            )
        )
    )
    assert_heavy_hitter_bounds(
        collect_tuples(stream_heavy_hitters(spark, data_dir)),
        exact,
        0.001,
        never=0.002,
        always=0.003,
    )


def test_hourly_window_is_emitted_once_on_close(spark, log, run, path):
    windows = ClosedWindows(spark, path)
    future_message = message(at(24 * 365), ["future"])
    late_message = message(at(0, 59) - 1, ["late"])
    log.send(
        (at(0), message(at(0), ["a"])),
        (at(0), future_message),
        (at(0), message(None, ["undated"])),
    )
    log.send((at(1, 29), message(at(1, 59), ["b"])))
    log.send((at(1, 29), late_message))
    log.send((at(1, 29), message(at(0, 59), ["a"])))
    run.execute(windows.sinks(log.stream()))
    assert windows.read().collect() == []

    log.send_on_time((at(2), []))
    run.execute(windows.sinks(log.stream()))
    assert_rows_equal(windows.read(), [(ms_to_utc(at(0)), "a", 2)])
    assert_rows_equal(
        windows.read_set_aside().select("msg_value"),
        [(future_message,), (message(None, ["undated"]),), (late_message,)],
    )
    assert_rows_equal(windows.read_open().select("hashtag"), [("b",)])


def test_message_for_closed_window_is_quarantined_once(
    spark, log, run, path, run_with_replay
):
    windows = ClosedWindows(spark, path)
    log.send_on_time((at(0), ["a"]), (at(2), ["b"]))
    run.execute(windows.sinks(log.stream()))
    log.send(
        (at(0), message(at(0), ["a"])), (at(1), message(at(1), ["b"])), partition=1
    )
    run_with_replay(windows, log)
    assert_rows_equal(windows.read(), [(ms_to_utc(at(0)), "a", 1)])
    assert_rows_equal(
        windows.read_set_aside().select("msg_partition", "msg_offset", "reason"),
        [(1, 0, "closed")],
    )
    assert_rows_equal(windows.read_open(), [(at(1), "b", 1), (at(2), "b", 1)])


@pytest.mark.parametrize("kind", [ClosedWindows, SpikeAlerts, SlidingLists, Sessions])
def test_results_are_independent_of_batch_size(spark, tmp_path, log, kind):
    rng, results = random.Random(4), []
    for partition in range(3):
        timestamps = sorted(at(20, rng.randrange(8 * 60)) for _ in range(40))
        log.send(
            *(
                (ms, message(ms, [rng.choice("abcde")] * rng.choice([1, 6])))
                for ms in timestamps
            ),
            partition=partition,
        )
    for files_per_batch in (1, None):
        tracker = kind(spark, f"{tmp_path}/{files_per_batch}")
        messages_df = FileTopic(
            log.topic.path, files_per_batch=files_per_batch
        ).subscribe(spark)
        StreamRun(f"{tracker.path}/checkpoints").execute(tracker.sinks(messages_df))
        assert tracker.read_set_aside().isEmpty()
        results.append(sorted(collect_tuples(tracker.read())))
    assert results[0] == results[1] != []


def test_continuous_job_finalizes_each_time_it_catches_up(tmp_path, log):
    events = []

    def finalize() -> None:
        events.append("settled")
        if len(events) > 3:
            raise InterruptedError
        log.send_on_time((at(0), ["a"]))

    log.send_on_time((at(0), ["a"]))
    log.send_on_time((at(0), ["a"]))
    writer = log.stream().writeStream.foreachBatch(
        lambda batch_df, batch_id: events.append(batch_id)
    )
    with pytest.raises(InterruptedError):
        StreamRun(f"{tmp_path}/checkpoints", interval_seconds=0.1).execute(
            {"sink": FinalizingSink(writer, finalize)}
        )
    assert events == [0, 1, "settled", 2, "settled"]


def test_spike_alerts_use_previous_hour_as_baseline(spark, log, run, path):
    alerts = SpikeAlerts(spark, path)
    log.send_on_time((at(0), ["tripled"] * 2 + ["less"] * 2 + ["paused"] * 2))
    log.send_on_time(
        (at(1), ["tripled"] * 6 + ["less"] * 5),
        (at(3) - 1, ["paused"] * 3),
        (at(3), None),
    )
    run.execute(alerts.sinks(log.stream()))
    assert_rows_equal(alerts.read(), [(ms_to_utc(at(1)), "tripled", 6, 2)])

    log.send_on_time((at(4), ["open"] * 9))
    run.execute(alerts.sinks(log.stream()))
    assert_rows_equal(
        alerts.read(),
        [(ms_to_utc(at(1)), "tripled", 6, 2), (ms_to_utc(at(2)), "paused", 3, 0)],
    )


def test_tag_reenters_sliding_top_k_with_full_count(
    spark, log, run, path, run_with_replay
):
    rankings = SlidingLists(
        spark, path, width_ms=HOUR_MS, slide_ms=30 * MINUTE_MS, length=1
    )
    log.send_on_time((at(0, 10), ["a", "a"]))
    log.send_on_time((at(0, 20), ["b", "b", "b"]))
    run_with_replay(rankings, log)
    assert_rows_equal(
        rankings.read(),
        [(ms_to_utc(at(0, -30)), "b", 3, 1), (ms_to_utc(at(0)), "b", 3, 1)],
    )

    log.send_on_time((at(0, 30), ["a"]))
    run.execute(rankings.sinks(log.stream()))
    assert_rows_equal(
        rankings.read(),
        [
            (ms_to_utc(at(0, -30)), "b", 3, 1),
            (ms_to_utc(at(0)), "a", 3, 1),
            (ms_to_utc(at(0, 30)), "a", 1, 1),
        ],
    )


def test_out_of_order_message_merges_two_sessions(
    spark, log, run, path, run_with_replay
):
    sessions = Sessions(spark, path)
    log.send_on_time((at(0) - 1, ["apart"]), (at(0), ["a"]))
    log.send_on_time((at(0, 30), ["apart"]), (at(1), ["a", "a"]))
    log.send((at(1), message(at(1, 30), ["ahead"])))
    run.execute(sessions.sinks(log.stream()))
    other_sessions = [
        (tag, ms, ms, 1)
        for tag, ms in (
            ("apart", at(0) - 1),
            ("apart", at(0, 30)),
            ("ahead", at(1, 30)),
        )
    ]
    assert_rows_equal(
        sessions.read(),
        [("a", at(0), at(0), 1), ("a", at(1), at(1), 2), *other_sessions],
    )
    assert_rows_equal(
        sessions.log.read().where("state = 'closed'").select("hashtag"), [("apart",)]
    )

    log.send((at(1), message(at(0, 30), ["a"])))
    run_with_replay(sessions, log)
    assert_rows_equal(sessions.read(), [("a", at(0), at(1), 4), *other_sessions])


def test_deduplicates_posts_across_restarts(spark, tmp_path, run, path):
    posts = MicroBatchSource(spark, tmp_path / "posts", schemas.POSTS)
    deduplicated = DeduplicatedPosts(spark, path)
    first_post = post(1, ["a", None, "a"], at(0))
    undated_post = post(2, ["a"], "n/a")
    posts.deliver(first_post, first_post, undated_post, post(3, [None]))
    run.execute(deduplicated.sinks(posts.stream()))
    posts.deliver(post(4, ["a"], at(0) + 400 * DAY_MS), undated_post, first_post)
    run.execute(deduplicated.sinks(posts.stream()))
    assert_rows_equal(
        deduplicated.read(),
        [(1, at(0), ["a", "a"]), (2, None, ["a"]), (4, at(0) + 400 * DAY_MS, ["a"])],
    )


@pytest.mark.parametrize("chosen", [None, "HDFSBackedStateStoreProvider"])
def test_state_store_defaults_to_rocksdb_unless_overridden(
    spark, tmp_path, run, path, chosen
):
    key = "spark.sql.streaming.stateStore.providerClass"
    package = "org.apache.spark.sql.execution.streaming.state"
    posts = MicroBatchSource(spark, tmp_path / "posts", schemas.POSTS)
    overrides = {key: f"{package}.{chosen}"} if chosen else {}
    posts.deliver(post(1, ["a"]))
    with settings(spark, overrides):
        run.execute(DeduplicatedPosts(spark, path).sinks(posts.stream()))
        assert spark.conf.get(key, None) == overrides.get(key)
    assert (chosen or "RocksDBStateStoreProvider") in (
        tmp_path / "checkpoints/unique_posts/offsets/0"
    ).read_text()


def test_delete_notice_removes_post_regardless_of_arrival_order(
    spark, tmp_path, run, path, run_with_replay
):
    posts = MicroBatchSource(spark, tmp_path / "posts", schemas.POSTS)
    notices = MicroBatchSource(spark, tmp_path / "notices", schemas.DELETE_NOTICES)
    live_posts = LivePosts(spark, path)
    retained_post = post(1, ["a", "a"], "n/a")
    deleted_after_arrival = post(2, ["b"])
    deleted_before_arrival = post(3, ["c"])
    posts.deliver(retained_post, deleted_after_arrival, post(4, None))
    notices.deliver((3, None, None), (99, 1, "0"))
    run.execute(live_posts.sinks(posts.stream(), notices.stream()))
    assert_rows_equal(live_posts.read().select("post_id"), [(1,), (2,)])

    notices.deliver((2, 7, None), (2, None, None))
    run_with_replay(live_posts, posts, notices)
    live_posts.log.compact(before_batch=2)
    assert_rows_equal(
        live_posts.log.table.read().where("post IS NOT NULL").select("post_id"), [(1,)]
    )
    posts.deliver(retained_post, deleted_after_arrival, deleted_before_arrival)
    run.execute(live_posts.sinks(posts.stream(), notices.stream()))
    assert_rows_equal(live_posts.read(), [(1, 1, "n/a", ["a", "a"])])


def test_suggestions_use_retrained_model(
    spark, tmp_path, run, path, run_with_replay, both_join_paths
):
    posts = MicroBatchSource(spark, tmp_path / "posts", schemas.POSTS)
    suggestions = SuggestedTags(spark, path)
    tracker = SimpleNamespace(
        sinks=lambda stream: suggestions.sinks(stream, f"{tmp_path}/model")
    )

    def train(rain_tag: str) -> None:
        examples = [([rain_tag], ["rain"])] * 2 + [(["warm"], ["sun"])] * 3
        model = TagSuggester.fit(
            frame(spark, examples, "hashtags array<string>, words array<string>")
        )
        model.save(f"{tmp_path}/model")

    first_post = post(1, None, 5, post_text="Rain!")
    posts.deliver(
        first_post,
        first_post,
        post(2, [None], 6),
        post(3, ["own"], 7, post_text="rain"),
        post(4, [], "n/a"),
    )
    with pytest.raises(SinkFailed, match="no model"):
        run.execute(tracker.sinks(posts.stream()))
    train("wet")
    run_with_replay(tracker, posts)
    train("flood")
    posts.deliver(first_post, post(5, [], 8, post_text="rain"))
    run.execute(tracker.sinks(posts.stream()))
    assert_rows_equal(
        suggestions.read(),
        [(1, 5, ["wet", "warm"]), (2, 6, ["warm", "wet"]), (5, 8, ["flood", "warm"])],
    )
