"""Queries on duplicate texts and the accounts that post them."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.plans.inputs import read_repartitioned
from tagtide.reports import copies, rings
from tagtide.sources.feeds import REPEATS_PORT, filter_by_port
from tagtide.sources.tables import read_table
from tagtide.streaming.repeats import start_expiring_counts, start_repeat_alerts
from tagtide.streaming.replay import replay


def repeated_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line that occurs more than twice in the archive."""
    return copies.repeated_lines(read_table(spark, data_dir, "posts"))


def repeat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per repeated relay line, emitted on its third occurrence."""
    lines = filter_by_port(read_table(spark, data_dir, "relay_lines"), REPEATS_PORT)
    return replay(lines, start_repeat_alerts).result()


def expiring_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions of repeated relay lines, each closed after ten minutes of inactivity."""
    lines = filter_by_port(read_table(spark, data_dir, "relay_lines"), REPEATS_PORT)
    return replay(lines, start_expiring_counts).result()


def repost_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the spread of each text, including its reposts and link variants."""
    return copies.summarize_reposts(read_repartitioned(spark, data_dir, "posts"))


def coordinated_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the texts that three or more accounts posted within ten minutes."""
    return copies.find_coordinated_texts(read_table(spark, data_dir, "posts"))


def account_copy_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each account's posts that duplicate its own or other accounts' posts."""
    return copies.account_copy_stats(read_table(spark, data_dir, "posts"))


def copy_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts that repeatedly post the same texts within a minute of each other."""
    return rings.find_account_rings(read_table(spark, data_dir, "posts"))
