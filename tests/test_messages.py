"""Edge-case tests for parsing feed lines and topic messages. Malformed inputs are synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tagtide.operators.messages import decode, decode_legacy_messages, encode
from tests.support import frame, records, collect_tuples

LINES = {
    '{"entities":{"hashtags":[{"text":"Été"},{"text":"été"},{"text":"Été"}]}}': (
        "ok",
        None,
        ["Été", "été", "Été"],
    ),
    '{"old":{"delete":1},"entities":{"hashtags":[{"text":"\\ud840\\udc54"}]}}\r': (
        "ok",
        None,
        ["𠁔"],
    ),
    '{"entities":{"hashtags":[7,{"text":""},{}]}}': ("ok", None, [None, "", None]),
    '{"entities":{"hashtags":[]}}': ("empty", None, []),
    '{"entities":{"hashtags":[{"indices":[1,2]},{"text":null}]}}': (
        "empty",
        None,
        [None, None],
    ),
    '{"delete":null}': ("control", None, None),
    '{"\\u0064elete":{}}': ("control", None, None),
    '{"delete":{"a":1,"a":1},"lang":"en","entities":{"hashtags":[{"text":"a"}]}}': (
        "control",
        None,
        ["a"],
    ),
    '{"entities":{"hashtags":[{"indices":[1],"indices":[2],"text":"a"}]}}': (
        "ok",
        None,
        ["a"],
    ),
    '{"entities":{"hashtags":["{\\"text\\":\\"a\\"}",{"k":1,"k":1,"text":"b"},[]]}}': (
        "ok",
        None,
        [None, "b", None],
    ),
    '{"entities":{"hashtags":[{"text":1.50},{"text":"1.50"},{"text":null}]}}': (
        "ok",
        None,
        ["1.50", "1.50", None],
    ),
    '{"Delete":{}}': ("reject", "no_hashtag_list", None),
    '{"limit":{"track":3}}': ("reject", "no_hashtag_list", None),
    '{"entities":{"hashtags":"[]"}}': ("reject", "no_hashtag_list", None),
    '{"delete":null': ("reject", "not_object", None),
    '{"entities":{"hashtags":[]}}{}': ("reject", "not_object", None),
    '{"entities":{"hashtags":[]}},{}': ("reject", "not_object", None),
    '{"entities":{"hashtags":[]}}]': ("reject", "not_object", None),
    '{"entities":{"hashtags":[]}}]}': ("reject", "not_object", None),
    '{"entities":{"hashtags":[]},}': ("reject", "not_object", None),
    '{"id":NaN,"entities":{"hashtags":[]}}': ("reject", "not_object", None),
    '[{"entities":{"hashtags":[]}}]': ("reject", "not_object", None),
    "null": ("reject", "not_object", None),
    " ": ("reject", "not_object", None),
    None: ("reject", "not_object", None),
}

MESSAGES = {
    b'{"timestamp":"1609459200000","hashtags":["a","B","a"],"x":1}': (
        1609459200000,
        ["a", "B", "a"],
        None,
    ),
    b'{"timestamp":1609459200000,"hashtags":["a"]}': (1609459200000, ["a"], None),
    b'{"hashtags":["a"]}': (None, ["a"], None),
    b'{"timestamp":null,"hashtags":[null,""]}': (None, [None, ""], None),
    b'{"timestamp":"\\t+012.7 ","hashtags":[1.0,{"k": 2,"a":[ ]},true]}': (
        12,
        ["1.0", '{"k":2,"a":[]}', "true"],
        None,
    ),
    b'{"hashtags":[12345678901234567890.5,1e3]}': (
        None,
        ["12345678901234567890.5", "1e3"],
        None,
    ),
    b'{"hashtags":["\\" 1.50,",{"k":[-0.10,7]},1E999]}': (
        None,
        ['" 1.50,', '{"k":[-0.10,7]}', "1E999"],
        None,
    ),
    b'{"timestamp":1e3,"hashtags":["a"]}': (None, ["a"], "bad_timestamp"),
    b'{"hashtags":[1.5,01.5]}': (None, None, "not_object"),
    b'{"hashtags":[1.5],2.5:1}': (None, None, "not_object"),
    b'{"timestamp":"-9223372036854775808","hashtags":["a"]}': (
        -(2**63),
        ["a"],
        "bad_timestamp",
    ),
    b'{"timestamp":"9223372036854775808","hashtags":["a"]}': (
        None,
        ["a"],
        "bad_timestamp",
    ),
    b'{"timestamp":9223372036854775808,"hashtags":["a"]}': (
        None,
        ["a"],
        "bad_timestamp",
    ),
    b'{"timestamp":12.0,"hashtags":["a"]}': (None, ["a"], "bad_timestamp"),
    b'{"timestamp":"1e3","hashtags":["a"]}': (None, ["a"], "bad_timestamp"),
    b'{"timestamp":"\\u0661","hashtags":["a"]}': (None, ["a"], "bad_timestamp"),
    b'{"timestamp":true,"hashtags":["a"]}': (None, ["a"], "bad_timestamp"),
    b'{"timestamp":["1"],"hashtags":["a"]}': (None, ["a"], "bad_timestamp"),
    b'{"hashtags":"[\\"a\\"]","timestamp":"5"}': (5, None, "no_hashtags"),
    b'{"hashtags":{"timestamp":"6"},"timestamp":"5"}': (5, None, "no_hashtags"),
    b'{"timestamp":"x","hashtags":[]}': (None, [], "no_hashtags"),
    b'{"timestamp":"5","hashtags":[null]}': (5, [None], "no_hashtags"),
    b'{"timestamp":"5","hashtags":["a",tru]}': (None, None, "not_object"),
    b'{"timestamp":"5","hashtags":["a"]': (None, None, "not_object"),
    b'{"timestamp":"5","hashtags":["\xff"]}': (None, None, "not_object"),
    b'[{"timestamp":"5","hashtags":["a"]}]': (None, None, "not_object"),
    b" ": (None, None, "not_object"),
    b"": (None, None, "empty"),
    None: (None, None, "empty"),
}


def test_decode_returns_a_record_for_every_message(spark):
    decoded_df = decode(
        frame(spark, [(value,) for value in MESSAGES], "msg_value binary")
    )
    assert {row[0]: row[1:] for row in collect_tuples(decoded_df)} == MESSAGES


def test_legacy_messages_are_split_without_json_parsing(spark):
    values = [
        b'["a b", "B,c", ""]',
        b'["\\u00e9", "cut',
        b"[]",
        b'[{"a":1}]',
        b' ["a"]',
        b'["\xff"]',
        None,
    ]
    decoded_df = decode_legacy_messages(
        frame(spark, [(value,) for value in values], "msg_value binary")
    )
    assert [row[1] for row in collect_tuples(decoded_df)] == [
        ["ab", "B", "c"],
        ["\\u00e9", "cut"],
        [],
    ]


RECORD_STRATEGY = st.tuples(
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.lists(st.none() | st.text(), min_size=1),
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(RECORD_STRATEGY, min_size=30, max_size=30))
def test_encode_decode_round_trip(spark, rows):
    decoded_df = decode(encode(records(spark, rows), "tweets"))
    assert collect_tuples(decoded_df.select("timestamp_ms", "hashtags")) == rows
