"""Input readers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators.distribution import repartition_if_few_splits
from tagtide.operators.sentiment import Lexicon
from tagtide.session import ALLOW_DUPLICATE_JSON_KEYS_CONF
from tagtide.sources.feeds import read_messages
from tagtide.sources.tables import read_table, stream_table, table_path


def read_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Build a sentiment scorer from the ``lexicon`` and ``intensifiers`` tables."""
    polarities = read_table(spark, data_dir, "lexicon")
    return Lexicon(polarities, read_table(spark, data_dir, "intensifiers"))


def read_feed(spark: SparkSession, data_dir: str, streaming: bool = False) -> DataFrame:
    """Read ``feed_messages`` as a batch or stream, enabling duplicate JSON keys on the session."""
    spark.conf.set(ALLOW_DUPLICATE_JSON_KEYS_CONF, "true")
    messages = read_messages(spark, table_path(data_dir, "feed_messages"), streaming)
    return messages if streaming else repartition_if_few_splits(messages)


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table, repartitioning if needed so that expensive per-row work uses all cores."""
    return repartition_if_few_splits(read_table(spark, data_dir, table_name))


def stream_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table as a stream, repartitioning it like ``read_repartitioned``."""
    return repartition_if_few_splits(
        stream_table(spark, data_dir, table_name),
        read_table(spark, data_dir, table_name),
    )
