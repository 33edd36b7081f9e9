"""Deduplicated post archive, updated incrementally from the raw feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, explode, lit, when

from tagtide.operators.counting import first_per_group
from tagtide.operators.decoding import (
    classify_messages,
    deleted_id,
    is_post,
    with_post_fields,
)
from tagtide.sources import schemas
from tagtide.storage.ranges import RangePartitionedTable
from tagtide.storage.tables import AppendTable
from tagtide.storage.workspace import materialize, scratch_scope

_POST_COLUMNS = ("id", "ts", "lang", "lon", "lat", "text", "user_id", "received_at")
_DELETED = "deleted"


class Archive:
    """Table holding the latest version of every post that has not been deleted.

    A merge rewrites only the affected id ranges, each holding about ``rows_per_range`` posts. An
    interrupted merge leaves the previous archive readable. Deleted ids are kept as tombstones, so
    a post that arrives after its own delete notice stays deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, rows_per_range: int = 20_000_000
    ):
        schema = f"{schemas.POSTS_SCHEMA}, origin STRING, msg_id BIGINT"
        self._posts = RangePartitionedTable(
            spark, f"{path}/posts", schema, rows_per_range
        )
        self._set_aside = AppendTable(
            spark,
            f"{path}/set_aside",
            "msg_id BIGINT, received_at TIMESTAMP, raw_line STRING, reason STRING",
        )

    @scratch_scope()
    def merge(self, messages: DataFrame, archived: DataFrame | None = None) -> None:
        """Upsert a batch of feed messages and, optionally, the rows of an older archive.

        The version with the latest ``received_at`` is kept. Ties are broken by preferring the feed
        over the archive, then by the highest ``msg_id``.
        """
        decoded = materialize(self._decode(messages))
        changes = self._changes(decoded)
        if archived is not None:
            archived_posts = archived.select(
                *_POST_COLUMNS, lit("archive").alias("origin")
            )
            changes = changes.unionByName(archived_posts, allowMissingColumns=True)
        self._set_aside.append(
            decoded.dropna(subset=["reason"]), len(self._set_aside.numbers())
        )
        self._posts.update(changes, self._winners)

    @staticmethod
    def _changes(decoded: DataFrame) -> DataFrame:
        """Extract posts and tombstones in a single scan. One message may produce both."""
        origins = array(
            when(col("is_usable"), "feed"),
            when(col("deleted_id").isNotNull(), _DELETED),
        )
        changes = decoded.withColumn("origin", explode(origins)).filter(
            col("origin").isNotNull()
        )
        is_upsert = col("origin") == "feed"
        fields = {
            name: when(is_upsert, col(name)) for name in (*_POST_COLUMNS, "msg_id")
        }
        fields["id"] = fields["id"].otherwise(col("deleted_id"))
        return changes.withColumns(fields).select(*fields, "origin")

    @staticmethod
    def _winners(versions: DataFrame) -> DataFrame:
        precedence = [
            (col("origin") == _DELETED).desc(),
            desc("received_at"),
            (col("origin") == "feed").desc(),
            desc("msg_id"),
        ]
        return first_per_group(versions, ["id"], precedence, 1).drop("place")

    @staticmethod
    def _decode(messages: DataFrame) -> DataFrame:
        decoded = with_post_fields(classify_messages(messages)).withColumns(
            {"deleted_id": deleted_id(), "is_usable": is_post() & col("id").isNotNull()}
        )
        is_rejected = ~col("is_usable") & col("deleted_id").isNull()
        return decoded.select(
            *_POST_COLUMNS,
            "msg_id",
            "is_usable",
            "deleted_id",
            when(is_rejected, col("raw_line")).alias("raw_line"),
            when(is_rejected, when(is_post(), "no_id").otherwise(col("status"))).alias(
                "reason"
            ),
        )

    def read(self) -> DataFrame:
        """Return the current posts, each with the ``origin`` of its version: 'feed' or 'archive'."""
        return self._posts.read().filter(col("origin") != _DELETED).drop("msg_id")

    def set_aside(self) -> DataFrame:
        """Return quarantined messages, which are neither posts with an id nor delete notices."""
        return self._set_aside.read().distinct()
