"""Tests for configurable streaming jobs, using synthetic input and hand-computed results."""

import json
import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

from tagtide.operators.boards import HASHTAGS, REPEATED_LINES
from tagtide.operators.filters import PRESETS
from tagtide.plans import live
from tagtide.sinks.publishers import RecordingSender, http_sink
from tagtide.streaming.backfill import start_backfilled_board
from tagtide.streaming.boards import start_live_sql, start_scored_board
from tagtide.streaming.runner import StreamingJob
from tagtide.streaming.shortlist import TopKCandidates
from tests.building import (
    LandingDirectory,
    at,
    make_df,
    make_message_rows,
    make_posts_df,
    write_tables,
)
from tests.comparing import rows


def post(text, **fields) -> str:
    return json.dumps({"lang": "en", "text": text, **fields})


def make_relay_rows(lines, port=9009, seconds=0) -> list[dict]:
    common_fields = {"port": port, "received_at": at(seconds=seconds)}
    return [
        {"line_id": n, "line": line, **common_fields} for n, line in enumerate(lines)
    ]


def test_scored_board_records_scorer_failures(spark, options, tmp_path):
    at_limit, too_long = "😡 #edge ".ljust(280, "é"), "😡 #over ".ljust(281, "é")
    texts = ["🌧😡👍 #a\n#a", "😡🙂 #even", at_limit, too_long, too_long, "x" * 281]
    landing = LandingDirectory(spark, tmp_path, "feed_messages")
    sender = RecordingSender()
    landing.add(make_message_rows([*map(post, texts), post(too_long, lang="es"), "{"]))
    job = start_scored_board(
        landing.stream(),
        options,
        PRESETS["english"],
        live.emoji_balance,
        publishers=[http_sink("dry-run", sender=sender)],
    )

    def read_output_rows(table, *columns):
        return rows(spark.read.parquet(job.path_of(table)).select(*columns))

    assert rows(job.result()) == [("#a", 2, 3), ("#edge", 1, 3)]
    assert read_output_rows("audit", "msg_id", "polarity") == [(1, -0.25), (3, -0.5)]
    error = "ValueError('cannot rate a text of 281 code points')"
    assert read_output_rows("failures", "msg_id", "scorer_message") == [
        (4, error),
        (5, error),
        (6, error),
    ]
    assert read_output_rows("rejects", "msg_id", "reason") == [(8, "malformed")]
    assert sender.payloads == [{"label": '["#a","#edge"]', "data": "[2,1]"}]


def test_live_sql_counts_empty_lines_and_applies_ranking_limits(
    spark, options, tmp_path
):
    landing = LandingDirectory(spark, tmp_path, "relay_lines")
    landing.add(make_relay_rows(["", "", "", "b", "b", "a", "a", "c"]))
    ranking = replace(REPEATED_LINES, size=1, more_than=1)
    job = start_live_sql(
        landing.stream(), options, live.leaders_with_shares(ranking), ranking
    )
    assert rows(job.result()) == [(1, "a", 2, 0.25)]


def test_live_sql_preserves_counts_when_query_fails_on_a_batch(
    spark, options, tmp_path, caplog
):
    landing = LandingDirectory(spark, tmp_path, "relay_lines")
    results = []
    sql = "SELECT hashtag_count, 1 / (hashtag_count - 2) AS ratio FROM hashtags"
    for _ in range(3):
        landing.add(make_relay_rows(["#a"]))
        job = start_live_sql(landing.stream(), options, sql)
        results += rows(job.result())
    assert results == [(1, -1.0), (1, -1.0), (3, 1.0)]
    assert "DIVIDE_BY_ZERO" in caplog.text
    assert not list(Path(job.path_of("answer")).glob("_staging/**/*.parquet"))


def test_reset_clears_one_chart_and_preserves_totals(spark, tmp_path):
    # The lines at second 5 fall exactly on the midpoint, so they arrive in the second batch.
    lines = [
        *make_relay_rows(["#b #a #b"], seconds=0),
        *make_relay_rows(["x", "x", "x", "y", "y", "", "", ""], port=9008, seconds=4),
        *make_relay_rows(["y", "y"], port=9008, seconds=5),
        *make_relay_rows(["z"], port=9008, seconds=10),
    ]
    assert rows(
        live.live_chart_reset(spark, write_tables(tmp_path, {"relay_lines": lines}))
    ) == [
        ("hashtags", "end", ["#b", "#a"], [2, 1]),
        ("hashtags", "first", ["#b", "#a"], [2, 1]),
        ("hashtags", "reset", [], []),
        ("hashtags", "start", [], []),
        ("tweet", "end", ["y", "x"], [4, 3]),
        ("tweet", "first", ["x"], [3]),
        ("tweet", "reset", ["x"], [3]),
        ("tweet", "start", [], []),
    ]


def test_backfilled_board_deduplicates_posts(spark, options, tmp_path):
    archived_posts = [
        {"id": 1, "received_at": at(days=2), "text": "#later"},
        {"id": 1, "received_at": at(days=1), "text": "#a #a"},
        {"id": 2, "received_at": at(days=1), "text": None},
    ]
    landing = LandingDirectory(spark, tmp_path, "feed_messages")
    job = start_backfilled_board(
        landing.stream(), options, make_df(spark, "posts", archived_posts)
    )
    board_table = job.snapshot_table("board", "hashtag STRING, hashtag_count BIGINT")
    assert rows(job.result()) == [("#a", 2, 0, 2)]
    assert rows(board_table.read_pieces([0])) == [("#a", 2)]

    first_batch = [
        post("#edit", id=1),
        post("#edit", id=2),
        post("#a #b", id=3),
        post("#again", id=3),
    ]
    second_batch = [
        post("#again", id=3),
        post("#b\n#b #b", id=4, lang="ja"),
        post("#x", id="5"),
        "[]",
    ]
    for first_id, lines in ((1, first_batch), (5, second_batch)):
        landing.add(make_message_rows(lines, first_id)[::-1])
        job = start_backfilled_board(
            landing.stream(), options, make_posts_df(spark, ["#unread"])
        )
    assert rows(job.result()) == [("#a", 2, 1, 3), ("#b", 0, 4, 4)]
    assert rows(board_table.read()) == [("#a", 3), ("#b", 4)]
    rejects_df = spark.read.parquet(job.path_of("rejects"))
    assert rows(rejects_df.select("msg_id", "reason")) == [(7, "no_id"), (8, "no_text")]


def test_top_k_candidates_give_exact_board_with_few_full_scans(spark, options):
    def make_counts_df(counts):
        return spark.createDataFrame(
            counts.items(), "hashtag STRING, hashtag_count BIGINT"
        )

    def read_totals():
        full_scan_versions.append(version)
        return make_counts_df(totals)

    candidates = TopKCandidates(
        StreamingJob(spark, "listing", options), replace(HASHTAGS, size=2), length=4
    )
    noise = Counter(f"#{random.Random(n).randrange(30)}" for n in range(20))
    # In the last batch, a tag outside the candidate set ties for second and wins the tie-break.
    batches = [
        {"#x": 90, "#y": 50, "#p": 9, "#q": 8, "#r": 8},
        noise,
        {"#p": 1},
        {"#r": 42},
    ]
    totals, full_scan_versions = Counter(), []
    for version, increments in enumerate(batches):
        totals.update(increments)
        expected_top_k = sorted(totals.items(), key=lambda item: (-item[1], item[0]))[
            :2
        ]
        assert rows(
            candidates.advance(make_counts_df(increments), read_totals, version)
        ) == sorted(expected_top_k)
    assert full_scan_versions == [0, 3]
