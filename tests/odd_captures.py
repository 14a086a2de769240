"""Small capture tables of edge-case rows. All data, including the malformed text, is synthetic."""

import json
import random
from pathlib import Path

from tagtide.functions.event_time import DAY_MS, HOUR_MS, MINUTE_MS, epoch_ms
from tests.support import message, post, make_post_line, ms_to_utc, write_captures

START_MS = epoch_ms("2024-01-14 18:00")
# Code point order puts the full-width letter before the one beyond U+FFFF; UTF-16 order would not.
TAGS = ["hot"] * 8 + [
    "Hot",
    "HOT",
    "",
    " ",
    "été",
    "été",
    "ΟΔΟΣ",
    "οδος",
    "ｚ",
    "𠁔",
    'a,"b',
    "#x",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    10**13 - 1,
    10**13,
    2**63 - 1,
    -(2**63),
    epoch_ms("2024-03-10 02:30"),
]
WORDS = [
    "sun",
    "Sun",
    "rain",
    "ΟΔΟΣ",
    "no1",
    "#hot",
    "x#y",
    "#12",
    "𠁔#no",
    "##two",
    "#été!",
    "\n",
    "\x0b",
    " ",
]

MALFORMED_LINES = [
    None,
    "",
    "  ",
    "null",
    "12",
    '"text"',
    '[{"id": 1}]',
    '{"id": 1, "entities": {"hashtags": [{"text": "cut',
    '{"id": 1} trailing',
    "{'id': 1}",
    "{}",
    '{"limit": {"track": 3}}',
    '{"limit": {"track": "9"}, "warning": {"percent_full": 60}}',
    '{"disconnect": null}',
    '{"delete": null, "lang": "en", "entities": {"hashtags": [{"text": "gone"}]}}',
    '{"delete": {"status": {"id": "7"}}}',
    '{"id": 3, "entities": {}}',
    '{"id": 3, "entities": []}',
    '{"id": 3, "entities": {"hashtags": null}}',
    '{"id": "4", "entities": {"hashtags": {"text": "a"}}, "lang": "en"}',
    '{"id": 4.5, "entities": {"hashtags": [{"indices": [1, 2]}, null]}, "lang": "en"}',
    '{"id": 9223372036854775808, "entities": {"hashtags": ["bare", 7, {"text": "kept"}]}, "lang": "en"}',
    '{"id": 6, "scopes": {"delete": true}, "entities": {"hashtags": [{"text": "n"}]}, "timestamp_ms": 5}',
    ' {"ID": 6, "Lang": "en", "text": 12, "entities": {"hashtags": [{"Text": "n"}]}}\r',
]
MALFORMED_MESSAGES = [
    None,
    b"",
    b"ping",
    b"null",
    b"\xff\x80\x00",
    b'{"timestamp": "1", "hashtags": ["\xff"]}',
    b'{"timestamp": "1", "hashtags": ["a"',
    b'{"timestamp": "1", "hashtags": ["a"]}}',
    b'[{"timestamp": "1", "hashtags": ["a"]}]',
    b'["a", "b c", "", "\\u00e9"]',
    b'["cut',
    b"[]",
    b"{}",
    b'{"hashtags": {"k": [1]}, "timestamp": " +12.7 "}',
    b'{"timestamp": 12.7, "hashtags": [1, null, {"k": 2}, true]}',
    b'{"timestamp": "99999999999999999999", "hashtags": ["a"]}',
    b'{"timestamp": "just now", "hashtags": "a"}',
    b'{"Timestamp": "1", "hashtags": [null]}',
]


def write_edge_case_captures(folder: Path) -> str:
    rng = random.Random(7)

    def sample_tags() -> list | None:
        return (
            None
            if rng.random() < 0.05
            else rng.choices(TAGS, k=rng.choice([0, 1, 1, 2, 3, 5]))
        )

    def sample_timestamp_ms() -> int:
        return (
            START_MS + rng.randrange(200) * 15 * MINUTE_MS + rng.choice([-1, 0, 0, 1])
        )

    def sample_event_time_ms() -> int | None:
        return (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.15
            else sample_timestamp_ms()
        )

    events = [(sample_event_time_ms(), sample_tags()) for _ in range(300)]
    events += [(sample_timestamp_ms(), [f"long{i}" for i in range(70)])] * 3 + [
        (None, None)
    ] * 5
    archive_records = [
        (
            ms_to_utc(sample_timestamp_ms() + rng.choice([0, HOUR_MS, 5 * DAY_MS])),
            *event,
        )
        for event in events + events[:20]
    ]
    store_documents = [
        (f"{rng.getrandbits(96):024x}", *event)
        for event in rng.choices([*events, (1, ["own"])], k=400)
    ]

    lines = [
        make_post_line(
            sample_tags() or [],
            sample_event_time_ms(),
            rng.choice(["en", "en", "EN", None]),
            id=2**60 + rng.randrange(90),
        )
        for _ in range(120)
    ]
    lines += [
        json.dumps({"delete": {"status": {"id": 2**60 + rng.randrange(120)}}})
        for _ in range(30)
    ]
    feed_lines = [
        (line_id, ms_to_utc(sample_timestamp_ms()), line)
        for line_id, line in enumerate(lines + lines[:9] + MALFORMED_LINES)
    ]

    topic_messages = []
    offsets = {0: 0, 1: 2**16 - 40, 2: 2**40 - 40}
    for value in [...] * 300 + MALFORMED_MESSAGES:
        send_time_ms = sample_timestamp_ms()
        partition = rng.randrange(3)
        clock_skew_ms = rng.choice(
            [0, 1, -30 * MINUTE_MS, 30 * MINUTE_MS, 30 * MINUTE_MS + 1, -DAY_MS]
        )
        well_formed_message = message(
            (
                sample_event_time_ms()
                if rng.random() < 0.1
                else send_time_ms + clock_skew_ms
            ),
            sample_tags(),
        )
        offsets[partition] += rng.choice([1, 1, 1, 1, 2, 9])
        topic_name = "tweets_fr" if value is ... and rng.random() < 0.1 else "tweets"
        topic_messages.append(
            (
                partition,
                offsets[partition],
                ms_to_utc(send_time_ms),
                well_formed_message if value is ... else value,
                topic_name,
            )
        )
    reports = [
        (row[2], "success", row[4], row[0], row[1] + (rng.random() < 0.1), None)
        for row in topic_messages
    ]
    errors = [None, "", " : x", " Full ", "success", "Timeout: a: b", "\tTimeout:"]
    reports += [
        (ms_to_utc(START_MS), outcome, None, None, None, error)
        for error in errors
        for outcome in ("error", "Success")
    ]

    def sample_parent_post_id() -> int | None:
        return rng.choice([None, rng.randrange(170)])

    posts = [
        post(
            post_id,
            sample_tags(),
            rng.choice([sample_event_time_ms()] * 9 + ["", "n/a", "12\n", "١٢"]),
            author_id=rng.choice([1, 1, 2, 3, 4]),
            lang=rng.choice(["en", "en", "EN", "", None, "und", "a/b}", "日本"]),
            post_text=rng.choice([None] + [" ".join(rng.choices(WORDS, k=6))] * 9),
            repost_of=sample_parent_post_id(),
            reply_to=post_id if post_id == 5 else sample_parent_post_id(),
        )
        for post_id in range(150)
    ]
    posts.append({"post_id": 150, "author_id": 9, "timestamp_ms": str(START_MS)})
    return write_captures(
        folder,
        archive_records=archive_records,
        store_documents=store_documents,
        feed_lines=feed_lines,
        topic_messages=topic_messages,
        delivery_reports=reports
        + reports[:9]
        + [(ms_to_utc(-1), "success", "tweets", None, 3, None)],
        posts=posts + posts[:12],
        delete_notices=[(rng.randrange(170), None, None) for _ in range(40)],
    )
