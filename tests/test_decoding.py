"""Tests for decoding feed lines and dashboard updates. All malformed lines are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from tagtide.functions.json_fields import parse_json_array
from tagtide.operators.decoding import classify_messages, select_posts
from tagtide.plans import feed
from tagtide.session import ALLOW_DUPLICATE_JSON_KEYS_CONF
from tests.building import at, make_messages_df
from tests.comparing import rows


def _classify_lines(spark, lines):
    classified_df = classify_messages(make_messages_df(spark, lines)).select(
        "msg_id", "status", "notice"
    )
    return [(status, notice) for _, status, notice in rows(classified_df)]


def _reference_status(line):
    def reject_constant(constant):
        raise ValueError(constant)

    if not line.strip(" \t\r\n"):
        return "blank", None
    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return "malformed", None
    if not isinstance(value, dict):
        return "no_text", None
    if "text" in value:
        return "ok" if isinstance(value["text"], str) else "bad_text", None
    return "no_text", next(
        (key for key in ("delete", "limit", "warning") if key in value), None
    )


def _make_corrupted_lines(valid_lines):
    rng, lines = random.Random(1), []
    for _ in range(5000):
        line = rng.choice(valid_lines)
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(line))
            inserted = rng.choice(["", *'{}[],:"\\ 0e-x\n'])
            line = (
                line[:position] + inserted + line[position + rng.choice([0, 1, 99]) :]
            )
        lines.append(line)
    return lines


def test_classifies_message_statuses(spark):
    expected = {
        '{"text":""}': ("ok", None),
        ' {"text":5,"text":"last"}\r\n': ("ok", None),
        '{"t\\u0065xt":"escaped key","limit":1}': ("ok", None),
        '{"text":"first","text":null}': ("bad_text", None),
        '{"text":{"text":"inner"}}': ("bad_text", None),
        '{"Text":"case","warning":null,"limit":{}}': ("no_text", "limit"),
        '[{"text":"in a list"}]': ("no_text", None),
        "null": ("no_text", None),
        " \t": ("blank", None),
        "\N{NO-BREAK SPACE}": ("malformed", None),
        '{"text":"a"}{"text":"b"}': ("malformed", None),
        '{"text":"a"},1]': ("malformed", None),
        '{"text":"a","n":NaN}': ("malformed", None),
        '{"text":"a",}': ("malformed", None),
        '{"text":"raw\ttab"}': ("malformed", None),
        "{'text':'a'}": ("malformed", None),
    }
    assert _classify_lines(spark, list(expected)) == list(expected.values())


def test_decoder_rejects_misconfigured_session_but_query_configures_it(spark, odd_dir):
    external_session = spark.newSession()
    external_session.conf.set(ALLOW_DUPLICATE_JSON_KEYS_CONF, "false")
    with pytest.raises(ValueError, match=ALLOW_DUPLICATE_JSON_KEYS_CONF):
        classify_messages(make_messages_df(external_session, []))
    assert not feed.classify_messages(external_session, odd_dir).isEmpty()


def test_corrupted_line_statuses_match_strict_parser(spark):
    valid_lines = [
        '{"id":10,"text":"a \\"b\\" \\u00e9","user":{"id":-2},"at":[1.5e3,true,null]}',
        '{"delete":{"status":{"id":1}},"warning":0}',
        '[1,"two"]',
    ]
    lines = _make_corrupted_lines(valid_lines)
    assert _classify_lines(spark, lines) == [_reference_status(line) for line in lines]


@pytest.mark.parametrize(("item_type", "kind"), [("STRING", str), ("BIGINT", int)])
def test_corrupted_array_parsing_matches_strict_parser(spark, item_type, kind):
    def parse_reference_array(text):
        try:
            items = json.loads(text)
        except ValueError:
            return None
        if type(items) is not list or any(type(item) is not kind for item in items):
            return None
        return (
            items
            if kind is str or all(-(2**63) <= item < 2**63 for item in items)
            else None
        )

    valid_lines = [
        '["#a", "b\\"\\u00e9",""]',
        "[3,-9223372036854775808, 0]",
        " [ ] ",
        "[null]",
    ]
    texts = [
        *_make_corrupted_lines(valid_lines),
        json.dumps([kind(n) for n in range(100_000)]),
    ]
    decoded_df = make_messages_df(spark, texts).select(
        "msg_id", parse_json_array(col("raw_line"), item_type)
    )
    assert [items for _, items in rows(decoded_df)] == [
        parse_reference_array(text) for text in texts
    ]


def test_fields_with_mismatched_types_are_null(spark):
    lines = [
        '{"id":9223372036854775807,"ts":"2024-03-04T01:00:00.123Z","lang":"en",'
        '"text":"\\ud83d\\ude00",'
        '"user":{"id":1,"id":2},"coordinates":{"coordinates":[-74,4.07e1]}}',
        '{"id":"1","ts":1709510400,"lang":5,"text":"b","user":{"id":2.0},'
        '"coordinates":{"coordinates":["-74",95.5]}}',
        '{"id":9223372036854775808,"ts":"2024-02-30T00:00:00.000Z","text":"c","user":[1],'
        '"quoted_status":{"id":3,"lang":"en"}}',
    ]
    posts_df = select_posts(classify_messages(make_messages_df(spark, lines)))
    assert rows(
        posts_df.select("msg_id", "id", "ts", "lang", "lon", "lat", "text", "user_id")
    ) == [
        (1, 2**63 - 1, at(hours=1, milliseconds=123), "en", -74.0, 40.7, "😀", 2),
        (2, None, None, None, None, 95.5, "b", None),
        (3, None, None, None, None, None, "c", None),
    ]
