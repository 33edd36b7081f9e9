"""End-to-end streaming jobs with a custom scorer, custom SQL, a chart reset or a backfill."""

from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tagtide.operators.boards import HASHTAGS, REPEATED_LINES, Ranking
from tagtide.operators.filters import PRESETS
from tagtide.plans.inputs import read_feed
from tagtide.sinks.latest import LatestBoard
from tagtide.sinks.publishers import RecordingSender, console_sink, http_sink
from tagtide.sources.feeds import HASHTAG_PORT, REPEATS_PORT, filter_by_port
from tagtide.sources.tables import read_table
from tagtide.storage.workspace import materialize
from tagtide.streaming.backfill import start_backfilled_board
from tagtide.streaming.boards import (
    start_line_board,
    start_live_sql,
    start_scored_board,
)
from tagtide.streaming.replay import TableReplay, replay, replay_options
from tagtide.streaming.runner import StreamingJobOptions

# Maps each relay port to the ranking computed from its lines.
_CHANNELS = {HASHTAG_PORT: HASHTAGS, REPEATS_PORT: REPEATED_LINES}

# The example scorer's positive and negative emoji, and its maximum text length in code points.
_GLAD, _GLUM = "🙂👍", "😡🌧"
_LONGEST_SCORED_TEXT = 280


def emoji_balance(text: str) -> float:
    """Score positive against negative emoji (example custom scorer that raises on long texts)."""
    if len(text) > _LONGEST_SCORED_TEXT:
        raise ValueError(f"cannot rate a text of {len(text)} code points")
    positive = sum(map(text.count, _GLAD))
    negative = sum(map(text.count, _GLUM))
    return (positive - negative) / (positive + negative + 1)


def leaders_with_shares(ranking: Ranking) -> str:
    """Build example custom SQL: the leaderboard with each row's share of the overall count."""
    key_col = ranking.key
    count_col = ranking.count
    table = ranking.table
    return f"""
        SELECT row_number() OVER (ORDER BY label_count DESC, label) AS place, label, label_count,
               label_count / (SELECT sum({count_col}) FROM {table}) AS share
        FROM (SELECT {key_col} AS label, {count_col} AS label_count FROM {table}
              WHERE {key_col} <> '' AND {count_col} > :more_than
              ORDER BY label_count DESC, label LIMIT :size)
    """


def plugin_negative_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hashtags in negative posts using a custom scorer, and count the posts it failed on."""
    return start_scored_board(
        read_feed(spark, data_dir, streaming=True),
        StreamingJobOptions.one_off(spark),
        PRESETS["english"],
        emoji_balance,
        publishers=[console_sink, http_sink("dry-run", sender=RecordingSender())],
    ).result()


def live_sql_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final results of custom SQL over the running totals of both relay channels."""
    lines = read_table(spark, data_dir, "relay_lines")

    def run_channel_query(port: int, ranking: Ranking) -> DataFrame:
        start_job = partial(
            start_live_sql, sql=leaders_with_shares(ranking), ranking=ranking
        )
        result = replay(
            filter_by_port(lines, port), start_job, restart_halfway=True
        ).result()
        return result.select(lit(ranking.table).alias("table_name"), "*")

    return reduce(
        DataFrame.unionByName,
        (run_channel_query(*channel) for channel in _CHANNELS.items()),
    )


def live_chart_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the charts of both counting jobs while replaying the relayed lines in two halves.

    Snapshots are taken before any input, after the first half, after resetting the hashtag chart,
    and after the second half. A reset keeps the totals, so the final snapshot covers all lines.
    """
    table_replay = TableReplay(read_table(spark, data_dir, "relay_lines"))
    jobs, charts, snapshots = [], {}, []

    def process_period(period: int) -> None:
        table_replay.land(period)
        for job in jobs:
            job.catch_up()

    def snapshot_charts(stage: str) -> None:
        chart_dfs = (
            charts[name].chart().select(lit(name), lit(stage), "*") for name in charts
        )
        snapshot = reduce(DataFrame.union, chart_dfs).toDF(
            "chart", "moment", "s_label", "s_data"
        )
        snapshots.append(materialize(snapshot))

    with ExitStack() as stack:
        for port, ranking in _CHANNELS.items():
            lines = filter_by_port(table_replay.landing.stream(), port)
            jobs.append(job := start_line_board(lines, replay_options(spark), ranking))
            stack.callback(job.stop)
            charts[ranking.table] = LatestBoard(spark, job.path_of("board"), ranking)
        snapshot_charts("start")
        process_period(0)
        snapshot_charts("first")
        charts[HASHTAGS.table].clear()
        snapshot_charts("reset")
        process_period(1)
        snapshot_charts("end")
    table_replay.landing.discard(table_replay.periods)
    return reduce(DataFrame.union, snapshots)


def backfill_then_follow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hashtag counts from the archive, then add feed posts not already archived."""
    start_job = partial(
        start_backfilled_board, archive=read_table(spark, data_dir, "posts")
    )
    return replay(read_feed(spark, data_dir), start_job, restart_halfway=True).result()
