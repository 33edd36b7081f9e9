"""Serialization and parsing of the dashboard's wire format.

An update encodes a leaderboard as two form fields: a JSON array of labels and one of counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    sort_array,
    struct,
    to_json,
    when,
)

from tagtide.functions.json_fields import parse_json_array
from tagtide.operators.distribution import with_computed

# Dashboard routes and the HTTP status codes returned for update requests.
UPDATE_ROUTE = "/updateData"
POLL_ROUTE = "/refreshData"
PAGE_ROUTE = "/"
STATUS_ACCEPTED = 201
STATUS_FIELD_MISSING = 400
STATUS_PARSE_ERROR = 500


def chart_lists(board: DataFrame) -> DataFrame:
    """Collect a ``(label, count)`` board into one row of ranked ``labels`` and ``counts`` arrays."""
    label, count = map(col, board.columns)
    ranked = sort_array(
        collect_list(struct(-count, label.alias("key"), count.alias("n")))
    )
    return board.agg(ranked["key"].alias("labels"), ranked["n"].alias("counts"))


def chart_payload(board: DataFrame) -> DataFrame:
    """Serialize a ``(label, count)`` board to one row of form fields ``label`` and ``data``."""
    return chart_lists(board).select(
        to_json("labels").alias("label"), to_json("counts").alias("data")
    )


def validate_updates(requests: DataFrame) -> DataFrame:
    """Add each update's ``status`` and its parsed ``labels`` and ``counts``.

    The arrays are null unless the update is accepted; for other routes all three columns are null.
    """
    is_update = col("route") == UPDATE_ROUTE
    parsed = with_computed(
        requests, "labels", parse_json_array(col("form_label"), "STRING")
    )
    parsed = with_computed(
        parsed, "counts", parse_json_array(col("form_data"), "BIGINT")
    )
    is_valid = is_update & col("labels").isNotNull() & col("counts").isNotNull()
    status = (
        when(
            col("form_label").isNull() | col("form_data").isNull(), STATUS_FIELD_MISSING
        )
        .when(is_valid, STATUS_ACCEPTED)
        .otherwise(STATUS_PARSE_ERROR)
    )
    return parsed.select(
        *requests.columns,
        when(is_update, status).alias("status"),
        when(is_valid, col("labels")).alias("labels"),
        when(is_valid, col("counts")).alias("counts"),
    )


def board_change() -> Column:
    """Return the board state set by a validated request, or null if the request changes nothing.

    An accepted update sets the arrays and a page load clears them. Later changes compare greater.
    """
    is_change = (col("status") == STATUS_ACCEPTED) | (col("route") == PAGE_ROUTE)
    return when(
        is_change,
        struct(
            col("received_at").alias("set_at"),
            col("request_id").alias("set_by"),
            col("labels").alias("s_label"),
            col("counts").alias("s_data"),
        ),
    )


def response_columns(change: Column) -> list[Column]:
    """Return ``s_label`` and ``s_data`` as served after ``change``; nulls become empty arrays."""
    return [
        coalesce(change[name], array()).alias(name) for name in ("s_label", "s_data")
    ]
