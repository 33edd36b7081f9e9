"""Maintain the current state of each dashboard from its request log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tagtide.operators.payloads import (
    STATUS_ACCEPTED,
    board_change,
    validate_updates,
    response_columns,
)
from tagtide.streaming.runner import StreamingJob, StreamingJobOptions, reused

BOARDS_SCHEMA = "board_id BIGINT, s_label ARRAY<STRING>, s_data ARRAY<BIGINT>, set_by BIGINT, set_at TIMESTAMP"
REJECTED_REQUESTS_SCHEMA = (
    "request_id BIGINT, board_id BIGINT, received_at TIMESTAMP, form_label STRING, "
    "form_data STRING, status INT"
)


def _latest_per_board(df: DataFrame, change: Column) -> DataFrame:
    latest_df = df.groupBy("board_id").agg(F.max(change).alias("change"))
    response_cols = response_columns(col("change"))
    return latest_df.select(
        "board_id", *response_cols, "change.set_by", "change.set_at"
    )


def start_dashboard_state(
    requests: DataFrame, options: StreamingJobOptions
) -> StreamingJob:
    """Upsert one row per dashboard into ``boards`` and append rejected updates to ``refused``.

    The latest request replaces the entire row, even if requests are ingested out of order.
    """
    job = StreamingJob(requests.sparkSession, "dashboard_state", options)
    stored_change = struct("set_at", "set_by", "s_label", "s_data")
    boards = job.merge_table(
        "boards", BOARDS_SCHEMA, lambda df: _latest_per_board(df, stored_change)
    )
    rejects = job.append_table("refused", REJECTED_REQUESTS_SCHEMA)

    def process_batch(validated_df: DataFrame, batch_id: int) -> None:
        with reused(validated_df):
            rejects.append(
                validated_df.filter(col("status") != STATUS_ACCEPTED), batch_id
            )
            boards.upsert(_latest_per_board(validated_df, board_change()), batch_id)

    job.run_batches("apply", validate_updates(requests), process_batch)
    return job.returning(boards.read)
