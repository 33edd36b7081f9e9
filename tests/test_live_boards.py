"""End-to-end tests for streaming board jobs: side outputs, publishing, run modes and restarts."""

import os
import time
import urllib.parse
from contextlib import nullcontext
from dataclasses import replace
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from tagtide.operators.boards import HASHTAGS, STANDARD_BOARDS
from tagtide.operators.counting import count_by
from tagtide.operators.filters import PRESETS
from tagtide.operators.payloads import chart_payload
from tagtide.plans.inputs import read_lexicon
from tagtide.session import default_settings
from tagtide.sinks.latest import LatestBoard
from tagtide.sinks.publishers import RecordingSender, console_sink, http_sink, post_form
from tagtide.sources.feeds import read_lines, read_messages
from tagtide.streaming.boards import start_feed_board, start_line_board
from tagtide.streaming.feed import ingest_batch, start_ingest, start_line_relay
from tagtide.streaming.runner import StreamingJob
from tests.building import LandingDirectory, make_message_rows
from tests.comparing import rows

# Synthetic feed with invalid lines at the end.
FEED = [
    '{"id":1,"lang":"en","text":"good day #Spark #data"}',
    '{"id":2,"lang":"en","text":"very bad  #spark #data #data"}',
    '{"id":3,"lang":"en","text":"not good C#\\n#data,","coordinates":{"coordinates":[-74.0,40.7]}}',
    '{"id":4,"lang":"es","text":"hola #data","coordinates":{"coordinates":[2.17,41.39]}}',
    "",
    '{"limit":{"track":5}}',
    '{"id":10,"text":"cut',
    '{"id":12,"lang":"en","text":5}',
]


@pytest.fixture
def feed(spark, tmp_path):
    landing = LandingDirectory(spark, tmp_path, "feed_messages")
    landing.add(make_message_rows(FEED))
    return landing


@pytest.fixture
def relay(spark, tmp_path):
    return LandingDirectory(spark, tmp_path, "relay_lines")


def test_feed_job_publishes_board_and_writes_audit_and_rejects(
    spark, feed, options, odd_dir, capsys
):
    sender = RecordingSender()
    job = start_feed_board(
        feed.stream(),
        options,
        STANDARD_BOARDS["negative"],
        read_lexicon(spark, odd_dir),
        [console_sink, http_sink("nowhere", sender=sender)],
    )
    assert rows(job.result()) == [("#data", 2), ("#data,", 1), ("#spark", 1), ("C#", 1)]
    assert sender.payloads == [
        {"label": '["#data","#data,","#spark","C#"]', "data": "[2,1,1,1]"}
    ]
    stdout = capsys.readouterr().out
    assert stdout.startswith("Board at 2") and "#spark" in stdout
    audit_df = spark.read.parquet(job.path_of("audit"))
    assert rows(audit_df.select("msg_id", "polarity")) == [
        (1, 0.6),
        (2, -0.9),
        (3, -0.3),
    ]
    rejects_df = spark.read.parquet(job.path_of("rejects"))
    assert rows(rejects_df.select("msg_id", "reason", "raw_line")) == list(
        zip(range(5, 9), ["blank", "no_text", "malformed", "bad_text"], FEED[4:])
    )


def test_negative_board_requires_scorer(feed, options):
    with pytest.raises(ValueError, match="scorer"):
        start_feed_board(feed.stream(), options, STANDARD_BOARDS["negative"])


def test_live_job_processes_new_messages(feed, options):
    sender = RecordingSender()

    def wait_for(expected_counts):
        deadline = time.monotonic() + 120
        while not sender.payloads or sender.payloads[-1]["data"] != expected_counts:
            assert time.monotonic() < deadline and all(
                query.isActive for query in job.queries
            )
            time.sleep(0.1)

    live_options = replace(options, mode="live")
    publishers = [http_sink("nowhere", sender=sender)]
    job = start_feed_board(
        feed.stream(), live_options, STANDARD_BOARDS["language"], publishers=publishers
    )
    try:
        wait_for("[3,1,1,1,1]")
        feed.add(make_message_rows(FEED, first_id=20))
        wait_for("[6,2,2,2,2]")
    finally:
        job.stop()


def test_query_failure_stops_all_queries(feed, options):
    def failing_publisher(board_df, batch_time):
        raise OSError("disk is full")

    live_options = replace(options, mode="live")
    job = start_feed_board(
        feed.stream(),
        live_options,
        STANDARD_BOARDS["language"],
        publishers=[failing_publisher],
    )
    with pytest.raises(StreamingQueryException, match="disk is full"):
        job.wait()
    assert not any(query.isActive for query in job.queries)


def test_board_updates_per_batch_across_restarts_and_sink_outage(
    relay, options, caplog
):
    sender = RecordingSender()

    def run_job():
        publishers = [http_sink("nowhere", sender=sender)]
        return start_line_board(
            relay.stream(), options, replace(HASHTAGS, size=2), publishers
        )

    for line, sender.outages in [
        ("no tags", 0),
        ("#a #a #b", 1),
        ("#b #b #c", 0),
        ("#c #c #c", 0),
    ]:
        relay.add([{"line": line}])
        run_job()
    assert rows(run_job().result()) == [("#b", 3), ("#c", 4)]
    assert [tuple(payload.values()) for payload in sender.payloads] == [
        ("[]", "[]"),
        ('["#b","#a"]', "[3,2]"),
        ('["#c","#b"]', "[4,3]"),
    ]
    assert "did not reach nowhere" in caplog.text


def test_cleared_chart_is_empty_until_next_batch(spark, relay, options):
    latest_board = LatestBoard(spark, f"{options.output}/board", HASHTAGS)
    assert rows(latest_board.chart()) == [([], [])]
    relay.add([{"line": "#a #a"}])
    start_line_board(relay.stream(), options)
    latest_board.clear()
    latest_board.clear()
    assert rows(latest_board.chart()) == [([], [])]
    relay.add([{"line": "#b"}])
    start_line_board(relay.stream(), options)
    assert rows(latest_board.chart()) == [(["#a", "#b"], [2, 1])]


def test_rejects_mismatched_checkpoint_output_or_job_name(
    spark, relay, options, tmp_path
):
    relay.add([{"line": "#a"}])
    job_name = start_line_board(relay.stream(), options).name
    for other_name, other_options in [
        (job_name, replace(options, checkpoint=str(tmp_path / "fresh"))),
        (job_name, replace(options, output=str(tmp_path / "fresh"))),
        ("another_job", options),
    ]:
        with pytest.raises(ValueError, match="same job"):
            StreamingJob(spark, other_name, other_options)


def test_logged_handler_error_preserves_counts(spark, relay, options, caplog):
    handled_rows = []

    def handle_batch(batch_df, batch_id):
        if batch_id == 0:
            raise OSError("display is down")
        handled_rows.extend(rows(batch_df))

    for _ in range(2):
        relay.add([{"line": "same"}])
        counts_df = count_by(relay.stream(), "line")
        StreamingJob(spark, "tolerant", options).run_batches(
            "count", counts_df, handle_batch, on_error="log"
        )
    assert handled_rows == [("same", 2)]
    assert "display is down" in caplog.text


def test_counts_file_with_old_modification_time(relay, options):
    for _ in range(2):
        relay.add([{"line": "#a"}])
        start_line_board(relay.stream(), options)
    relay.add([{"line": "#old"}])
    a_month_ago = time.time() - 30 * 86400
    os.utime(relay.folder / "2.parquet", (a_month_ago, a_month_ago))
    assert rows(start_line_board(relay.stream(), options).result()) == [
        ("#a", 2),
        ("#old", 1),
    ]


def test_feed_board_does_not_read_previous_batches(feed, options):
    job = start_feed_board(feed.stream(), options, STANDARD_BOARDS["language"])
    # Simulate a long batch history. The files are deliberately invalid, so any read would fail.
    for batch_id in range(1000, 3000):
        partition_dir = Path(
            job.path_of(f"audit/period={batch_id // 1000}/batch={batch_id}")
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "part-0.parquet").write_text("not Parquet")
    feed.add(make_message_rows(FEED, first_id=20))
    job = start_feed_board(feed.stream(), options, STANDARD_BOARDS["language"])
    assert dict(rows(job.result()))["#data"] == 6
    sources = [
        source.description
        for query in job.queries
        for source in query.lastProgress.sources
    ]
    assert len(sources) == 2 and all(str(feed.folder) in source for source in sources)


def test_replayed_batch_keeps_original_timestamp(relay, options):
    batch_times = []

    def fail_once(board_df, batch_time):
        batch_times.append(batch_time)
        assert len(batch_times) > 1, "planned crash"

    relay.add([{"line": "#a"}])
    with pytest.raises(StreamingQueryException, match="planned crash"):
        start_line_board(relay.stream(), options, publishers=[fail_once])
    start_line_board(relay.stream(), options, publishers=[fail_once])
    assert batch_times == [batch_times[0]] * 2


@pytest.mark.parametrize(("patience", "batches_done"), [(60, 1), (0, 0)])
def test_stopping_job_mid_batch_does_not_raise(
    spark, relay, options, patience, batches_done
):
    batch_started = Event()

    def slow_handler(batch_df, batch_id):
        batch_started.set()
        batch_df.selectExpr("java_method('java.lang.Thread', 'sleep', 1500L)").collect()

    relay.add([{"line": "#a"}])
    job = StreamingJob(spark, "slow", replace(options, mode="live"))
    job.run_batches("work", relay.stream(), slow_handler)
    assert batch_started.wait(60)
    job.stop(patience)
    job.wait()
    assert job.batches_done("work") == batches_done


def test_line_board_consumes_relay_output(spark, feed, options, tmp_path):
    relay_job = start_line_relay(feed.stream(), options, PRESETS["wide"])
    lines_df = read_lines(spark, relay_job.path_of("lines"))
    board_df = start_line_board(
        lines_df, replace(options, output=str(tmp_path / "board"))
    ).result()
    assert dict(rows(board_df)) == {
        "#data": 3,
        "#Spark": 1,
        "#data,": 1,
        "#spark": 1,
        "C#": 1,
    }


def test_batch_ingest_of_raw_json_lines_is_idempotent(spark, tmp_path):
    (tmp_path / "feed.jsonl").write_text("\n".join(FEED))
    messages_df = read_messages(spark, str(tmp_path / "feed.jsonl"), False, "text")
    for _ in range(2):
        posts_df = ingest_batch(messages_df, str(tmp_path / "output"))
    assert rows(posts_df.select("id")) == [(1,), (2,), (3,), (4,)]
    assert spark.read.parquet(str(tmp_path / "output" / "rejects")).count() == 4


def test_raw_lines_get_deterministic_increasing_ids(spark, tmp_path, options):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name in "ab":
        (landing_dir / name).write_text(
            "".join(f'{{"id":{n},"text":"{name}"}}\n' for n in range(300))
        )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with default_settings(spark, small_partition_conf):
        streamed_df = start_ingest(
            read_messages(spark, str(landing_dir), True, "text"), options
        ).result()
        messages_df = read_messages(spark, str(landing_dir), False, "text")
        batch_df = ingest_batch(messages_df, str(tmp_path / "loaded"))
    assert rows(streamed_df) == rows(batch_df)
    ids = [msg_id for *_, msg_id in rows(streamed_df.select("text", "id", "msg_id"))]
    assert len(set(ids)) == 600 and ids == sorted(ids[:300]) + sorted(ids[300:])


def test_chart_payload_uses_minimal_json_escaping(spark):
    board_df = spark.createDataFrame(
        [("#é/😀 ", 2), ('#"a"\\\t\x01', 2), ("#b", 2**40)]
    )
    assert rows(chart_payload(board_df)) == [
        ('["#b","#\\"a\\"\\\\\\t\\u0001","#é/😀 "]', "[1099511627776,2,2]")
    ]


def test_default_sender_posts_urlencoded_form(monkeypatch):
    calls = []
    monkeypatch.setattr(
        "urllib.request.urlopen", lambda *args: nullcontext(calls.append(args))
    )
    fields = {"label": '["#é&"]', "data": "[1]"}
    post_form("http://dashboard.example/updateData", fields, 0.5)
    [(url, body, timeout)] = calls
    assert (url, timeout) == ("http://dashboard.example/updateData", 0.5)
    assert dict(urllib.parse.parse_qsl(body.decode())) == fields
