"""End-to-end tests for CLI commands, from input directories to output tables."""

import socket
import time

import pytest

from tagtide import cli
from tagtide.sources import sockets
from tagtide.sources.feeds import read_lines
from tagtide.sources.tables import table_path
from tagtide.streaming.boards import start_line_board
from tagtide.streaming.runner import StreamingJob, StreamingJobOptions
from tests.building import START, write_tables
from tests.comparing import rows


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    """Provide a function that runs a CLI command and returns a reader for its output tables."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*arguments, streaming=False, mode="drain"):
        streaming_args = (
            ["--checkpoint", tmp_path / "checkpoint", "--mode", mode]
            if streaming
            else []
        )
        cli.main(
            [
                str(arg)
                for arg in [
                    *arguments,
                    "--output",
                    tmp_path / "output",
                    *streaming_args,
                ]
            ]
        )
        return lambda table="": spark.read.parquet(str(tmp_path / "output" / table))

    return run_command


def test_feed_board_applies_custom_subscription(run, tmp_path):
    feed_path = tmp_path / "feed.jsonl"
    feed_path.write_text(
        '{"lang":"es","text":"#dentro","coordinates":{"coordinates":[-3.7,40.4]}}\n'
        '{"lang":"es","text":"Lluvia fuerte #tiempo"}\n'
        '{"lang":"es","text":"#fuera"}\n'
        '{"lang":"en","text":"lluvia fuerte #english"}\n'
    )
    subscription_args = [
        "--languages",
        "es",
        "--box",
        -4,
        40,
        -3,
        41,
        "--track",
        "fuerte lluvia",
    ]
    source_args = ["--input", feed_path, "--format", "text"]
    read_output = run(
        "feed-board", "trending", *source_args, *subscription_args, streaming=True
    )
    assert rows(read_output("board").drop("version")) == [
        ("#dentro", 1),
        ("#tiempo", 1),
    ]


def test_line_board_reads_plain_text(run, tmp_path):
    lines_path = tmp_path / "lines.txt"
    lines_path.write_text("thrice\n\ntwice\n" * 2 + "thrice\n\n")
    source_args = ["--input", lines_path, "--format", "text", "--port", 9008]
    read_output = run("line-board", "repeats", *source_args, streaming=True)
    assert rows(read_output("board").drop("version")) == [("thrice", 3)]


def test_custom_size_board_can_be_charted_and_cleared(run, tmp_path, capsys):
    lines_path = tmp_path / "lines.txt"
    lines_path.write_text("".join(f"{n:04}\n" for n in range(1200)) * 2)
    board_args = [
        "--input",
        lines_path,
        "--format",
        "text",
        "--size",
        1100,
        "--more-than",
        1,
    ]
    run("line-board", "repeats", *board_args, streaming=True)
    stdout = capsys.readouterr().out
    assert "|1099 " in stdout and "|1100 " not in stdout
    run("chart", "repeats")
    assert capsys.readouterr().out.startswith('{"sLabel":["0000","0001",')
    run("chart", "repeats", "--clear")
    run("chart", "repeats")
    assert capsys.readouterr().out == '{"sLabel":[],"sData":[]}\n' * 2


def test_custom_sql_queries_running_totals(run, tmp_path):
    lines_dir = tmp_path / "lines"
    lines_dir.mkdir()
    sql_args = [
        "--format",
        "text",
        "--sql",
        "SELECT hashtag FROM hashtags WHERE hashtag_count = 2",
    ]
    for index, line in enumerate(["#a #a #b", "#b #c"]):
        (lines_dir / str(index)).write_text(line)
        read_output = run(
            "line-board", "hashtags", "--input", lines_dir, *sql_args, streaming=True
        )
    assert rows(read_output("answer").select("version", "hashtag")) == [
        (0, "#a"),
        (1, "#a"),
        (1, "#b"),
    ]


def test_negative_board_uses_custom_scorer(run, tmp_path):
    feed_path = tmp_path / "feed.jsonl"
    feed_path.write_text(
        '{"lang":"en","text":"😡 #jam"}\n{"lang":"en","text":"🎉 #party"}'
    )
    source_args = ["--input", feed_path, "--format", "text"]
    scorer_args = ["--scorer", "tagtide.plans.sentiment:emoji_polarity"]
    read_output = run(
        "feed-board", "negative", *source_args, *scorer_args, streaming=True
    )
    assert rows(read_output("board").drop("version")) == [("#jam", 1)]


def test_negative_audit_records_scorer_errors(run, tmp_path):
    feed_path = tmp_path / "feed.jsonl"
    feed_path.write_text(
        "\n".join(f'{{"lang":"en","text":"{text}"}}' for text in ("-1", "1", "word"))
    )
    source_args = ["--input", feed_path, "--format", "text", "--preset", "english"]
    read_output = run(
        "negative-audit", *source_args, "--scorer", "builtins:float", streaming=True
    )
    audit_df = read_output("audit").select("text", "polarity", "scorer_error")
    assert rows(audit_df) == [("-1", -1.0, None), ("word", None, "ValueError")]


def test_scored_board_writes_board_and_failures(run, tmp_path):
    feed_path = tmp_path / "feed.jsonl"
    feed_path.write_text(
        "\n".join(f'{{"lang":"en","text":"{"😡 #jam " * n}"}}' for n in (1, 50))
    )
    scorer_args = ["--scorer", "tagtide.plans.live:emoji_balance"]
    read_output = run(
        "scored-board",
        "--input",
        feed_path,
        "--format",
        "text",
        *scorer_args,
        streaming=True,
    )
    assert rows(read_output("board").drop("version")) == [("#jam", 1)]
    assert rows(read_output("failures").select("scorer_error")) == [("ValueError",)]


def test_backfill_board_initializes_from_archive(run, tmp_path, capsys):
    tables_dir = write_tables(
        tmp_path, {"posts": [{"id": 1, "received_at": START, "text": "#old"}]}
    )
    feed_path = tmp_path / "feed.jsonl"
    feed_path.write_text(
        '{"id":1,"text":"#old"}\n{"id":2,"text":"#old #new"}\n{"id":2,"text":"#again"}'
    )
    source_args = [
        "--input",
        feed_path,
        "--format",
        "text",
        "--archive",
        table_path(tables_dir, "posts"),
    ]
    run("backfill-board", *source_args, streaming=True)
    run("chart", "hashtags")
    assert capsys.readouterr().out.endswith(
        '{"sLabel":["#old","#new"],"sData":[2,1]}\n'
    )


@pytest.fixture
def run_on_socket(run, monkeypatch):
    """Run a live command against a fake socket endpoint until ``is_done(result)`` is true."""

    class FakeSocketLines(sockets.SocketLines):
        """Simulate a disconnect, a refused connection and a reconnect without opening a port."""

        attempts = 0

        def connect(self):
            self.attempts += 1
            payload = {1: "#a #é\r\n#a".encode(), 3: b"#a\n"}.get(self.attempts)
            if payload is None:
                raise ConnectionRefusedError
            client_socket, server_socket = socket.socketpair()
            with server_socket:
                server_socket.sendall(payload)
            return client_socket

    def run_until(is_done, *command):
        def wait(job, interruption):
            deadline = time.monotonic() + 120
            try:
                while not is_done(job.result()):
                    assert (
                        time.monotonic() < deadline
                        and job.queries[0].exception() is None
                    )
                    time.sleep(0.2)
            finally:
                job.stop()

        monkeypatch.setattr(StreamingJob, "wait", wait)
        source_args = [
            "--input",
            "tcp://relay.example:9009",
            "--interval",
            "200 milliseconds",
        ]
        return run(*command, *source_args, streaming=True, mode="live")

    monkeypatch.setattr(sockets, "SocketLines", FakeSocketLines)
    monkeypatch.setattr(cli.signal, "signal", lambda *_: None)
    return run_until


def test_socket_board_reconnects_and_preserves_totals_across_restart(run_on_socket):
    run_on_socket(
        lambda board_df: rows(board_df) == [("#a", 3), ("#é", 1)],
        "line-board",
        "hashtags",
    )
    run_on_socket(
        lambda board_df: rows(board_df) == [("#a", 6), ("#é", 2)],
        "line-board",
        "hashtags",
    )


def test_capture_preserves_line_order_across_restart_and_supports_replay(
    spark, run_on_socket, tmp_path
):
    run_on_socket(lambda lines_df: lines_df.count() == 3, "capture")
    read_output = run_on_socket(lambda lines_df: lines_df.count() == 6, "capture")
    ids, timestamps, ports, lines = zip(
        *rows(read_output("lines")["line_id", "received_at", "port", "line"])
    )
    assert lines == ("#a #é", "#a", "#a") * 2
    assert (
        len(set(ids)) == 6
        and list(timestamps) == sorted(timestamps)
        and set(ports) == {9009}
    )
    replayed_df = read_lines(spark, str(tmp_path / "output" / "lines"))
    board_df = start_line_board(
        replayed_df, StreamingJobOptions.one_off(spark)
    ).result()
    assert rows(board_df) == [("#a", 6), ("#é", 2)]


def test_inspect_mode_prints_result_without_processing_new_input(run, tmp_path, capsys):
    posts_dir = tmp_path / "posts"
    posts_dir.mkdir()
    command = ["stream", "running-counts", "--input", posts_dir, "--format", "json"]
    (posts_dir / "1.json").write_text('{"text": "#counted"}')
    run(*command, streaming=True)
    (posts_dir / "2.json").write_text('{"text": "#waiting"}')
    run(*command, streaming=True, mode="inspect")
    stdout = capsys.readouterr().out
    assert "#counted" in stdout and "#waiting" not in stdout


@pytest.mark.parametrize(
    ("command", "table", "streaming", "written"),
    [
        (["relay", "--preset", "english"], "feed_messages", True, "lines"),
        (["negative-audit"], "feed_messages", True, "audit"),
        (["ingest", "--load", 3], "feed_messages", False, "posts"),
        (["stream", "area-sentiment"], "posts", True, "area_days/changes"),
        (["stream", "repeat-alerts", "--port", 9008], "relay_lines", True, "alerts"),
        (["rebuild"], "posts", False, ""),
        (["merge-feed"], "feed_messages", False, "posts/rows/from-*"),
        (["load", "daily"], "posts", False, ""),
        (["train", "words"], "posts", False, ""),
    ],
)
def test_commands_write_output_tables(run, odd_dir, command, table, streaming, written):
    input_args = ["--input", table_path(odd_dir, table), "--tables", odd_dir]
    assert not run(*command, *input_args, streaming=streaming)(written).isEmpty()


def test_sql_can_query_both_count_tables_when_empty(run, empty_dir):
    statement = "SELECT count(tweet) + (SELECT count(hashtag_count) FROM hashtags) AS n FROM tweet"
    assert rows(run("sql", statement, "--tables", empty_dir)()) == [(0,)]


def test_runs_query_by_name(run, odd_dir):
    assert run("query", "top_k", "--tables", odd_dir)().count() == 10


def test_missing_lookup_table_error_mentions_tables_option(run, tmp_path):
    with pytest.raises(SystemExit, match="--tables"):
        run("feed-board", "negative", "--input", tmp_path, streaming=True)
