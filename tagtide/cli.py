"""Trend analytics for streams and archives of short posts: one command per job."""

import logging
import pkgutil
import signal
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from threading import Event
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from tagtide.maintenance.archive import Archive
from tagtide.maintenance.boards import rebuild_boards
from tagtide.maintenance.learning import extend_lexicon, train_and_rate
from tagtide.maintenance.loads import DailyHashtags, HashtagTotals, split_loads
from tagtide.operators.boards import HASHTAGS, REPEATED_LINES, STANDARD_BOARDS, Ranking
from tagtide.operators.filters import PRESETS, Box, Subscription
from tagtide.operators.sentiment import Scorer, function_scorer
from tagtide.plans.catalog import all_queries
from tagtide.plans.inputs import read_lexicon
from tagtide.plans.totals import sql_over_counts
from tagtide.session import build_session
from tagtide.sinks.latest import LatestBoard
from tagtide.sinks.publishers import Publisher, console_sink, http_sink
from tagtide.sources import feeds, sockets
from tagtide.sources.tables import read_table
from tagtide.storage.workspace import scratch_scope
from tagtide.streaming import (
    backfill,
    boards,
    capture,
    dashboards,
    deletions,
    feed,
    heavy_hitters,
    repeats,
    sentiment,
    totals,
    windows,
)
from tagtide.streaming.runner import StreamingJob, StreamingJobOptions

_RANKINGS = {"hashtags": HASHTAGS, "repeats": REPEATED_LINES}


class _StreamJob(NamedTuple):
    """Job spec for the "stream" command: its source table and required side inputs."""

    start: Callable[..., StreamingJob]
    table: str
    needs: tuple[str, ...] = ()
    in_order: bool = False


_STREAM_JOBS = {
    "running-counts": _StreamJob(totals.start_running_counts, "posts"),
    "hashtag-fold": _StreamJob(
        totals.start_hashtag_fold, "relay_lines", ("saved_totals",)
    ),
    "totals-after-deletes": _StreamJob(
        deletions.start_totals_after_deletes, "feed_messages"
    ),
    "subscribed-boards": _StreamJob(
        boards.start_subscription_boards, "posts", ("subscriptions",)
    ),
    "hourly-boards": _StreamJob(boards.start_hourly_boards, "posts"),
    "sliding-counts": _StreamJob(windows.start_sliding_counts, "posts"),
    "on-time-counts": _StreamJob(windows.start_on_time_counts, "posts", in_order=True),
    "episodes": _StreamJob(windows.start_episodes, "posts"),
    "fading-scores": _StreamJob(windows.start_fading_scores, "posts"),
    "first-deliveries": _StreamJob(
        repeats.start_first_deliveries, "posts", in_order=True
    ),
    "repeat-alerts": _StreamJob(
        repeats.start_repeat_alerts, "relay_lines", in_order=True
    ),
    "expiring-counts": _StreamJob(
        repeats.start_expiring_counts, "relay_lines", in_order=True
    ),
    "leading-hashtags": _StreamJob(heavy_hitters.start_leading_hashtags, "posts"),
    "leading-lines": _StreamJob(heavy_hitters.start_leading_lines, "posts"),
    "area-sentiment": _StreamJob(
        sentiment.start_area_sentiment, "posts", ("areas", "scorer")
    ),
    "learned-board": _StreamJob(
        sentiment.start_learned_negative_board, "posts", ("model_path",)
    ),
    "dashboard-state": _StreamJob(
        dashboards.start_dashboard_state, "dashboard_requests"
    ),
}


def _get_required_arg(args: Namespace, name: str) -> str:
    if getattr(args, name) is None:
        raise SystemExit(f"this job needs --{name}")
    return getattr(args, name)


def _build_job_options(args: Namespace) -> StreamingJobOptions:
    checkpoint = _get_required_arg(args, "checkpoint")
    return StreamingJobOptions(
        args.output, checkpoint, args.interval, args.mode, args.compact_every
    )


def _build_subscription(args: Namespace, default: Subscription) -> Subscription:
    overrides = {
        "languages": args.languages and tuple(args.languages),
        "box": args.box and Box(*args.box),
        "track": args.track and tuple(args.track),
        "match": args.match,
    }
    base = PRESETS[args.preset] if args.preset else default
    return replace(base, **{name: value for name, value in overrides.items() if value})


def _ranking(args: Namespace, default: Ranking) -> Ranking:
    overrides = {"size": args.size, "more_than": args.more_than}
    return replace(
        default,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _load_scorer(spark: SparkSession, args: Namespace) -> Scorer:
    if args.scorer:
        return function_scorer(pkgutil.resolve_name(args.scorer))
    return read_lexicon(spark, _get_required_arg(args, "tables"))


def _build_publishers(args: Namespace) -> list[Publisher]:
    return [console_sink, *(http_sink(url, args.timeout) for url in args.dashboard)]


def _read_input_stream(
    spark: SparkSession, args: Namespace, table: str, in_order: bool = False
) -> DataFrame:
    split_backlog = args.files_in_order or not in_order
    df = feeds.read_landing_files(
        spark, args.input, table, file_format=args.format, split_backlog=split_backlog
    )
    if table != "relay_lines" or args.port is None:
        return df
    # Plain-text lines carry no port, so assign all of them to the requested one.
    is_plain_text = args.format == "text"
    return (
        df.withColumn("port", lit(args.port))
        if is_plain_text
        else feeds.filter_by_port(df, args.port)
    )


def _posts(spark: SparkSession, path: str) -> DataFrame:
    return feeds.read_landing_files(spark, path, "posts", streaming=False)


def _feed_board(spark: SparkSession, args: Namespace) -> StreamingJob:
    """keep a live board from the raw feed"""
    board = STANDARD_BOARDS[args.board]
    ranking = _ranking(args, board.ranking)
    subscription = _build_subscription(args, board.subscription)
    return boards.start_feed_board(
        _read_input_stream(spark, args, "feed_messages"),
        _build_job_options(args),
        replace(board, ranking=ranking, subscription=subscription),
        _load_scorer(spark, args) if board.negative_only else None,
        _build_publishers(args),
    )


def _run_scored_board(spark: SparkSession, args: Namespace) -> StreamingJob:
    """keep a live board of the hashtags in posts that your own function rates as negative"""
    return boards.start_scored_board(
        _read_input_stream(spark, args, "feed_messages"),
        _build_job_options(args),
        _build_subscription(args, PRESETS["english"]),
        pkgutil.resolve_name(_get_required_arg(args, "scorer")),
        _ranking(args, HASHTAGS),
        _build_publishers(args),
    )


def _run_backfill_board(spark: SparkSession, args: Namespace) -> StreamingJob:
    """count an archive's hashtags, then follow the raw feed without counting a post twice"""
    return backfill.start_backfilled_board(
        _read_input_stream(spark, args, "feed_messages", in_order=True),
        _build_job_options(args),
        _posts(spark, args.archive),
        _ranking(args, HASHTAGS),
        _build_publishers(args),
    )


def _read_socket_input(spark: SparkSession, address: str) -> DataFrame:
    endpoint = urlsplit(address)
    if endpoint.scheme != "tcp" or not (endpoint.hostname and endpoint.port):
        raise SystemExit(f"{address} is not of the form tcp://HOST:PORT")
    return sockets.read_socket_lines(spark, endpoint.hostname, endpoint.port)


def _run_capture(spark: SparkSession, args: Namespace) -> StreamingJob:
    """land the lines of --input tcp://HOST:PORT, for the counting jobs to replay"""
    return capture.start_line_capture(
        _read_socket_input(spark, args.input), _build_job_options(args)
    )


def _run_line_board(spark: SparkSession, args: Namespace) -> StreamingJob:
    """keep a live board from relayed lines, landed as files or read from tcp://HOST:PORT"""
    if urlsplit(args.input).scheme == "tcp":
        lines = _read_socket_input(spark, args.input)
    else:
        lines = _read_input_stream(spark, args, "relay_lines")
    ranking = _ranking(args, _RANKINGS[args.board])
    if args.sql:
        return boards.start_live_sql(
            lines, _build_job_options(args), args.sql, ranking, _build_publishers(args)
        )
    return boards.start_line_board(
        lines, _build_job_options(args), ranking, _build_publishers(args)
    )


def _print_chart(spark: SparkSession, args: Namespace) -> None:
    """print a board job's chart as the JSON that a dashboard polls"""
    latest_board = LatestBoard(spark, f"{args.output}/board", _RANKINGS[args.board])
    if args.clear:
        latest_board.clear()
    print(latest_board.chart().select(to_json(struct("*"))).first()[0])


def _run_relay(spark: SparkSession, args: Namespace) -> StreamingJob:
    """pass the feed's subscribed posts on as lines"""
    messages = _read_input_stream(spark, args, "feed_messages")
    subscription = _build_subscription(args, PRESETS["wide"])
    port = args.port or feeds.HASHTAG_PORT
    return feed.start_line_relay(messages, _build_job_options(args), subscription, port)


def _run_negative_audit(spark: SparkSession, args: Namespace) -> StreamingJob:
    """record the feed's subscribed negative posts with their scores"""
    return feed.start_negative_audit(
        _read_input_stream(spark, args, "feed_messages"),
        _build_job_options(args),
        _build_subscription(args, PRESETS["north_america_tags"]),
        _load_scorer(spark, args),
    )


def _run_ingest(spark: SparkSession, args: Namespace) -> StreamingJob | None:
    """land the raw feed as tables of posts and rejects"""
    if args.load is None:
        return feed.start_ingest(
            _read_input_stream(spark, args, "feed_messages"), _build_job_options(args)
        )
    messages = feeds.read_messages(
        spark, args.input, streaming=False, file_format=args.format
    )
    feed.ingest_batch(messages, args.output, args.load)
    return None


def _run_stream_job(spark: SparkSession, args: Namespace) -> StreamingJob:
    """run one of the other streaming jobs"""

    def resolve_side_input(name: str) -> object:
        if name == "model_path":
            return _get_required_arg(args, "model")
        if name == "scorer":
            return _load_scorer(spark, args)
        return read_table(spark, _get_required_arg(args, "tables"), name)

    job = _STREAM_JOBS[args.job]
    side_inputs = {name: resolve_side_input(name) for name in job.needs}
    return job.start(
        _read_input_stream(spark, args, job.table, job.in_order),
        _build_job_options(args),
        **side_inputs,
    )


def _run_rebuild(spark: SparkSession, args: Namespace) -> None:
    """rebuild the four standard boards from an archive of posts"""
    rebuild_boards(_posts(spark, args.input), args.output, _load_scorer(spark, args))


def _run_merge_feed(spark: SparkSession, args: Namespace) -> None:
    """merge landed feed lines into the archive at --output"""
    messages = feeds.read_messages(
        spark, args.input, streaming=False, file_format=args.format
    )
    Archive(spark, args.output).merge(
        messages, _posts(spark, args.older) if args.older else None
    )


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """apply whole days of posts to the all-time totals or to the daily table"""
    table = {"totals": HashtagTotals, "daily": DailyHashtags}[args.table](
        spark, args.output
    )
    if args.table == "totals" and args.tables:
        table.start_from(read_table(spark, args.tables, "saved_totals"))
    for load_day, counts in split_loads(table.count(_posts(spark, args.input))):
        table.apply(load_day, counts)


def _run_train(spark: SparkSession, args: Namespace) -> None:
    """learn a sentiment model, or new lexicon words, from rated posts"""
    read = partial(read_table, spark, _get_required_arg(args, "tables"))
    posts = _posts(spark, args.input)
    if args.what == "model":
        train_and_rate(posts, read("sentiment_labels"), args.output)
    else:
        extend_lexicon(posts, read("sentiment_labels"), read("lexicon"), args.output)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """run a ready-made query over a folder of tables"""
    _write_or_show(all_queries()[args.name](spark, args.tables), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """run SQL over the relay's count tables, named hashtags and tweet"""
    _write_or_show(sql_over_counts(spark, args.tables, args.statement), args)


def _build_parent_parsers() -> dict[str, ArgumentParser]:
    names = (
        "paths",
        "landing",
        "pacing",
        "subscription",
        "scoring",
        "publishing",
        "result",
    )
    groups = {name: ArgumentParser(add_help=False) for name in names}
    add = groups["paths"].add_argument
    add("--input", required=True, help="folder to read")
    add("--output", required=True, help="folder for the job's tables")
    add("--tables", help="folder with side tables, such as lexicon.parquet")
    add = groups["landing"].add_argument
    add(
        "--format",
        choices=feeds.FILE_FORMATS,
        default="parquet",
        help="format of the input files",
    )
    add = groups["pacing"].add_argument
    add("--checkpoint", help="folder from which the job resumes")
    add(
        "--interval",
        default=StreamingJobOptions.interval,
        help="time between batches (%(default)s)",
    )
    add(
        "--mode",
        choices=("live", "drain", "inspect"),
        default=StreamingJobOptions.mode,
        help="run until stopped, work off what has landed, or only print the stored result",
    )
    add(
        "--compact-every",
        type=int,
        default=StreamingJobOptions.compact_every,
        help="batches between merges of a keyed table's changes (%(default)s)",
    )
    add(
        "--files-in-order",
        action="store_true",
        help="file times follow arrival order, so a job that needs that order may split a backlog",
    )
    add("--port", type=int, help="the relay channel of the lines")
    add = groups["subscription"].add_argument
    add(
        "--preset",
        choices=PRESETS,
        help="subscription to start from instead of the job's own",
    )
    add("--languages", nargs="+", metavar="CODE")
    add("--box", nargs=4, type=float, metavar=tuple(map(str.upper, Box._fields)))
    add("--track", nargs="+", metavar="TERM")
    add("--match", choices=("any", "all"), help="whether a term or the box is enough")
    add = groups["scoring"].add_argument
    add(
        "--scorer",
        metavar="MODULE:FUNCTION",
        help="rate texts with this instead of the lexicon",
    )
    add = groups["publishing"].add_argument
    add("--size", type=int, help="rows on the board (10)")
    add(
        "--more-than",
        type=int,
        help="count that a row must exceed (2 for repeated lines, else 0)",
    )
    add(
        "--dashboard",
        action="append",
        default=[],
        metavar="URL",
        help="where to POST each board",
    )
    add("--timeout", type=float, default=1.0, help="seconds to wait for a dashboard")
    add = groups["result"].add_argument
    add("--tables", required=True, help="folder with the tables, such as posts.parquet")
    add(
        "--output",
        help="new folder for the result; without it, the first rows are printed",
    )
    add("--rows", type=int, default=20, help="rows to print")
    return groups


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="tagtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    parent_parsers = _build_parent_parsers()

    def add_command(name: str, handler: Callable, *groups: str) -> ArgumentParser:
        parents = [parent_parsers[group] for group in groups]
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    streaming_groups = ("paths", "landing", "pacing")
    feed_groups = (*streaming_groups, "subscription")
    feed_board = add_command(
        "feed-board", _feed_board, *feed_groups, "scoring", "publishing"
    )
    feed_board.add_argument("board", choices=STANDARD_BOARDS)
    add_command(
        "scored-board", _run_scored_board, *feed_groups, "scoring", "publishing"
    )
    backfill_board = add_command(
        "backfill-board", _run_backfill_board, *streaming_groups, "publishing"
    )
    backfill_board.add_argument(
        "--archive", required=True, help="table of posts to start from"
    )
    add_command("capture", _run_capture, "paths", "pacing")
    line_board = add_command(
        "line-board", _run_line_board, *streaming_groups, "publishing"
    )
    line_board.add_argument("board", choices=_RANKINGS)
    line_board.add_argument(
        "--sql", help="show this query of hashtags or tweet instead of a board"
    )
    chart = add_command("chart", _print_chart)
    chart.add_argument("board", choices=_RANKINGS)
    chart.add_argument(
        "--output", required=True, help="the folder of the board job's tables"
    )
    chart.add_argument(
        "--clear", action="store_true", help="empty it until the next batch"
    )
    add_command("relay", _run_relay, *feed_groups)
    add_command("negative-audit", _run_negative_audit, *feed_groups, "scoring")
    ingest = add_command("ingest", _run_ingest, *streaming_groups)
    ingest.add_argument(
        "--load", type=int, help="read the input as one batch with this number"
    )
    add_command("stream", _run_stream_job, *streaming_groups, "scoring").add_argument(
        "job", choices=_STREAM_JOBS
    )
    add_command("rebuild", _run_rebuild, "paths", "scoring")
    merge_feed = add_command("merge-feed", _run_merge_feed, "paths", "landing")
    merge_feed.add_argument("--older", help="a table of posts to take over as well")
    add_command("load", _run_load, "paths").add_argument(
        "table", choices=("totals", "daily")
    )
    add_command("train", _run_train, "paths").add_argument(
        "what", choices=("model", "words")
    )
    add_command("query", _run_query, "result").add_argument(
        "name", choices=sorted(all_queries())
    )
    add_command("sql", _sql, "result").add_argument("statement")
    return parser


@scratch_scope()
def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A streaming job runs until it is interrupted, fails or drains its input."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job = args.run(build_session(), args)
    if job is None:
        return
    if args.mode == "inspect":
        job.result().show(truncate=False)
    elif args.mode == "live":
        stop_event = Event()
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
        job.wait(stop_event)
