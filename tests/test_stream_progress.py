"""Tests for the output that streaming jobs persist and the state they evict between batches."""

import json
import math

import pytest
from pyspark.sql.functions import raise_error

from tagtide.functions.clock import MINUTE
from tagtide.streaming.dashboards import start_dashboard_state
from tagtide.streaming.deletions import start_totals_after_deletes
from tagtide.streaming.repeats import start_expiring_counts, start_repeat_alerts
from tagtide.streaming.replay import replay
from tagtide.streaming.runner import StreamingJob
from tagtide.streaming.totals import (
    BatchValues,
    add_up,
    fold_by_key,
    start_hashtag_fold,
)
from tagtide.streaming.windows import start_on_time_counts
from tests.building import LandingDirectory, at, make_df, make_message_rows
from tests.comparing import rows


@pytest.fixture
def relay(spark, tmp_path):
    return LandingDirectory(spark, tmp_path, "relay_lines")


def _make_relay_rows(*timed_lines):
    return [
        {"line_id": 100 * minute + n, "received_at": at(minutes=minute), "line": line}
        for n, (minute, line) in enumerate(timed_lines)
    ]


def test_windows_close_by_arrival_time_and_late_posts_are_quarantined(
    spark, tmp_path, options
):
    landing = LandingDirectory(spark, tmp_path, "posts")

    def ingest_posts(*post_times):
        landing.add(
            [
                {
                    "id": arrival_minute,
                    "ts": event_minute and at(minutes=event_minute),
                    "received_at": at(minutes=arrival_minute),
                    "text": "#a",
                }
                for event_minute, arrival_minute in post_times
            ]
        )
        return start_on_time_counts(landing.stream(), options)

    def read_output(table):
        return spark.read.parquet(f"{options.output}/{table}").drop("period", "batch")

    ingest_posts((1, 2), (600, 3), (None, 4))
    assert rows(read_output("windows")) == []
    job = ingest_posts((9, 19), (9, 20), (21, 21))
    assert rows(read_output("windows")) == [(at(), "#a", 2)]
    assert rows(read_output("set_aside").select("id", "reason")) == [
        (4, "no_ts"),
        (20, "late"),
    ]
    assert [count for *_, count in rows(job.result())] == [2, 1, 1]


def test_inactive_lines_are_evicted_from_state(spark, relay, options):
    relay.add(_make_relay_rows((0, "old"), (0, "old"), (0, "once"), (10, "")))
    start_expiring_counts(relay.stream(), options)
    relay.add(_make_relay_rows((10, "old"), (21, "new")))
    job = start_expiring_counts(relay.stream(), options)
    runs_df = spark.read.parquet(job.path_of("runs")).drop("period", "batch")
    assert rows(runs_df) == [("old", 3, at(), at(minutes=10))]
    state_df = job.read_state("count", job.batches_done("count"))
    assert rows(state_df.select("key.tweet")) == [("new",)]


def test_out_of_order_line_within_allowed_lateness_extends_its_run(relay, options):
    for lines in (
        _make_relay_rows((0, "a"), (0, "a"), (12, "b")),
        _make_relay_rows((9, "a")),
    ):
        relay.add(lines)
        job = start_expiring_counts(relay.stream(), options, disorder=3 * MINUTE)
    assert rows(job.result()) == [("a", 3, at(), at(minutes=9), False)]


def test_alert_is_emitted_in_the_triggering_batch(relay, options):
    alerts_after_batch = []
    for minute in range(4):
        relay.add(_make_relay_rows((minute, "again"), (minute, "")))
        alerts_after_batch.append(
            rows(start_repeat_alerts(relay.stream(), options).result())
        )
    alert = ("again", at(), 200, at(minutes=2))
    assert alerts_after_batch == [[], [], [alert], [alert]]


def test_fold_applies_custom_update_function_and_emits_only_changed_keys(
    spark, relay, options
):
    totals = [
        {"hashtag": tag, "hashtag_count": 100} for tag in ("#a", "#later", "#never")
    ]
    initial_state_df = make_df(spark, "saved_totals", totals)

    def halve_then_add(new_values, prior):
        return prior // 2 + sum(new_values)

    for minute, line in enumerate(["#a #a #b", "#a #later"]):
        relay.add(_make_relay_rows((minute, line)))
        job = start_hashtag_fold(
            relay.stream(), options, initial_state_df, halve_then_add
        )
        initial_state_df = initial_state_df.withColumn(
            "hashtag_count", raise_error("read again").cast("bigint")
        )
    assert rows(job.result()) == [
        ("#a", 27, at(), at(minutes=1)),
        ("#b", 1, at(), at()),
        ("#later", 51, at(minutes=1), at(minutes=1)),
    ]
    changes_df = spark.read.parquet(job.path_of("states/changes")).select(
        "batch", "hashtag"
    )
    assert rows(changes_df) == [(0, "#a"), (0, "#b"), (1, "#a"), (1, "#later")]


def _fold_line_ids(relay, update_fn):
    """Fold the relay's ``line_id`` values, keyed by ``line``, from an empty initial state."""
    values_df = relay.stream().selectExpr(
        "line AS key", "line_id AS value", "received_at"
    )
    return fold_by_key(
        values_df,
        values_df.selectExpr("key", "value AS state").where("false"),
        update_fn,
    )


def test_fold_passes_only_the_key_and_one_column_to_python(relay):
    stateful_node = (
        _fold_line_ids(relay, add_up)._jdf.queryExecution().analyzed().child()
    )
    assert stateful_node.nodeName() == "FlatMapGroupsInPandasWithState"
    assert stateful_node.child().output().size() == 2


def test_fold_handles_nulls_duplicate_rows_and_large_values(spark, relay, options):
    def add_non_null(new_values, prior):
        return prior + sum(int(value) for value in new_values if not math.isnan(value))

    large_value, later_ts = 2**61 + 1, at(minutes=1)
    input_rows = [
        *[(None, 1, at()), ("", 2, at()), ("large", large_value, later_ts)] * 2,
        *[("no time", 1, None), ("no time", 2, later_ts)],
        *[("no value", None, at()), ("no value", 5, later_ts)],
    ]
    relay.add(
        [dict(zip(("line", "line_id", "received_at"), row)) for row in input_rows]
    )
    emitted = []
    StreamingJob(spark, "fold", options).run_batches(
        "fold",
        _fold_line_ids(relay, add_non_null),
        lambda batch_df, _: emitted.extend(rows(batch_df)),
    )
    assert len(emitted) == 5 and set(emitted) == {
        (None, 2, at(), at()),
        ("", 4, at(), at()),
        ("large", 2 * large_value, later_ts, later_ts),
        ("no time", 3, later_ts, later_ts),
        ("no value", 5, at(), later_ts),
    }


def test_batch_values_behave_like_the_expanded_list():
    values = BatchValues([1, 5], [3, 1])
    assert (list(values), len(values), values.total()) == ([1, 1, 1, 5], 4, 8)
    assert 5 in values and 2 not in values


def test_totals_decrease_for_deletes_and_superseded_versions(spark, tmp_path, options):
    landing = LandingDirectory(spark, tmp_path, "feed_messages")

    def ingest_message(msg_id, message):
        landing.add(make_message_rows([json.dumps(message)], first_id=msg_id))
        return rows(start_totals_after_deletes(landing.stream(), options).result())

    assert ingest_message(5, {"id": 1, "text": "#edited #a"}) == [
        ("#a", 1, 0),
        ("#edited", 1, 0),
    ]
    assert ingest_message(2, {"id": 1, "text": "#a #a"}) == [("#a", 2, 0)]
    assert ingest_message(9, {"delete": {"status": {"id": 1}}}) == [("#a", 0, 2)]


def test_rejected_updates_are_quarantined(spark, tmp_path, options):
    landing = LandingDirectory(spark, tmp_path, "dashboard_requests")
    update = {
        "board_id": 1,
        "received_at": at(),
        "route": "/updateData",
        "form_label": '["#a"]',
    }
    payloads = ["[1]", None, '["2"]']
    landing.add(
        [
            {**update, "request_id": n, "form_data": data}
            for n, data in enumerate(payloads)
        ]
    )
    job = start_dashboard_state(landing.stream(), options)
    assert rows(job.result()) == [(1, ["#a"], [1], 0, at())]
    rejected_df = spark.read.parquet(job.path_of("refused"))
    assert rows(rejected_df.select("request_id", "status")) == [(1, 400), (2, 500)]


def test_replay_delivers_periods_in_order_and_keeps_timestamp_ties_in_one_batch(spark):
    batches = []

    def start_recorder(lines_df, options):
        job = StreamingJob(spark, "recorder", options)
        job.run_batches(
            "record", lines_df.select("line"), lambda df, _: batches.append(rows(df))
        )
        return job

    source_df = make_df(
        spark,
        "relay_lines",
        _make_relay_rows((39, "d"), (10, "b"), (0, "a"), (10, "c")),
    )
    replay(source_df, start_recorder, restart_halfway=True, batch_rows=1)
    assert batches == [[("a",)], [("b",), ("c",)], [], [("d",)]]
