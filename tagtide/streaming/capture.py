"""Persist lines from a non-replayable source, such as a socket."""

from pyspark.sql import DataFrame

from tagtide.sources.schemas import RELAY_LINES_SCHEMA
from tagtide.streaming.runner import StreamingJob, StreamingJobOptions


def start_line_capture(lines: DataFrame, options: StreamingJobOptions) -> StreamingJob:
    """Append the stream from ``read_socket_lines`` to the ``lines`` table.

    Any number of counting jobs can then stream from that directory independently and replay it
    from the beginning.
    """
    job = StreamingJob(lines.sparkSession, "line_capture", options)
    lines_table = job.append_table("lines", RELAY_LINES_SCHEMA)
    job.run_batches("land", lines, lines_table.append, output_mode="append")
    return job.returning(lines_table.read)
