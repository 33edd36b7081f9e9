"""Stateless streaming aggregations whose sink table merges each batch's partial aggregates."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tagtide.storage.tables import MergeOnReadTable, empty_dataframe
from tagtide.streaming.runner import StreamingJob


def start_upsert_sink(
    job: StreamingJob,
    name: str,
    stream: DataFrame,
    reduce: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
) -> MergeOnReadTable:
    """Start the query that upserts ``reduce(batch_df)`` into the job's table ``name``.

    Spark does not prune columns across ``foreachBatch``, so ``stream`` should contain only the
    columns that ``reduce`` reads.
    """
    schema = reduce(empty_dataframe(job.spark, stream.schema)).schema
    table = job.merge_table(name, schema, merge)
    job.run_batches(
        name,
        stream,
        lambda batch_df, batch_id: table.upsert(reduce(batch_df), batch_id),
    )
    return table
