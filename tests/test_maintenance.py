"""Tests that batch jobs tolerate reruns, failures and out-of-order loads."""

import json
from datetime import date
from itertools import count

import pytest
from pyspark.sql.functions import col, raise_error

from tagtide.maintenance.archive import Archive
from tagtide.maintenance.boards import rebuild_boards
from tagtide.maintenance.loads import DailyHashtags, HashtagTotals
from tagtide.plans.inputs import read_lexicon
from tagtide.sources.tables import read_table
from tests.building import (
    at,
    make_df,
    make_message_rows,
    make_messages_df,
    make_posts_df,
)
from tests.comparing import rows
from tests.measuring import count_scanned_rows

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


def test_loads_are_applied_exactly_once_in_any_order(spark, tmp_path):
    counts = HashtagTotals.count(make_posts_df(spark, ["#a #a"]))
    totals = HashtagTotals(spark, str(tmp_path))
    totals.apply(TUESDAY, counts)
    with pytest.raises(Exception, match="halfway"):
        totals.apply(MONDAY, counts.withColumn("hashtag_count", raise_error("halfway")))
    assert (rows(totals.read()), totals.applied_loads()) == (
        [("#a", 2, TUESDAY)],
        [TUESDAY],
    )

    reopened = HashtagTotals(spark, str(tmp_path))
    for day in (MONDAY, TUESDAY, MONDAY):
        reopened.apply(day, counts)
    assert rows(reopened.read()) == [("#a", 4, TUESDAY)]
    assert reopened.applied_loads() == [MONDAY, TUESDAY]


def test_load_is_idempotent_and_writes_only_affected_partitions(spark, tmp_path):
    def get_file_mtimes():
        paths = tmp_path.rglob("*.parquet")
        return {path.relative_to(tmp_path): path.stat().st_mtime for path in paths}

    table = DailyHashtags(spark, str(tmp_path))
    two_day_posts = make_posts_df(spark, ["#a"]).union(
        make_posts_df(spark, ["#a"], ts=at(hours=-1))
    )
    table.apply(MONDAY, table.count(two_day_posts))
    before = get_file_mtimes()
    late_counts = table.count(make_posts_df(spark, ["#a"], received_at=at(days=1)))
    table.apply(TUESDAY, late_counts)
    after = get_file_mtimes()
    table.apply(TUESDAY, late_counts)
    assert get_file_mtimes() == after and before.items() <= after.items()
    assert {path.parts[0] for path in after.keys() - before.keys()} == {
        "post_day=2024-03-04"
    }
    assert rows(table.read().filter(col("post_day") == MONDAY)) == [
        (MONDAY, "en", "#a", 2, 1)
    ]


@pytest.mark.parametrize("kind", [HashtagTotals, DailyHashtags])
def test_reload_accepts_added_posts_and_rejects_missing_posts(spark, tmp_path, kind):
    def load(*texts):
        table = kind(spark, str(tmp_path))
        table.apply(MONDAY, table.count(make_posts_df(spark, texts)))
        return rows(table.read().select("hashtag", "hashtag_count"))

    assert load("#a") == [("#a", 1)]
    assert (
        load("#a", "#a #b", "#a") == load("#a", "#a #b", "#a") == [("#a", 3), ("#b", 1)]
    )
    with pytest.raises(ValueError, match="lacks posts"):
        load("#a #a #a #a #a")


def test_merge_rewrites_only_affected_id_ranges(spark, tmp_path):
    def merge_post(post_id, text, archived_posts=None):
        archive = Archive(spark, str(tmp_path), rows_per_range=40)
        messages = make_message_rows(
            [json.dumps({"id": post_id, "text": text})], next(arrival_seq)
        )
        archive.merge(make_df(spark, "feed_messages", messages), archived_posts)
        return archive.read()

    arrival_seq = count(1)
    initial_files = set(
        merge_post(-3, "new", make_posts_df(spark, ["old"] * 100)).inputFiles()
    )
    for text in ("edited", "edited again"):
        merged_df = merge_post(50, text)
    assert (
        len(initial_files) >= 4
        and len(initial_files - set(merged_df.inputFiles())) == 1
    )
    assert rows(merged_df.select("id", "text")) == [
        (-3, "new"),
        *((n, "edited again" if n == 50 else "old") for n in range(100)),
    ]
    assert len(list(tmp_path.glob("posts/ranges/version=*"))) == 2
    assert len(list(tmp_path.glob("posts/rows/from-*"))) == len(initial_files) + 1


def test_archive_retains_tombstones_and_ignores_replayed_feed(spark, tmp_path):
    # Synthetic feed that includes a truncated line.
    lines = [
        '{"delete":{"status":{"id":7}}}',
        '{"id":0,"text":"edited"}',
        '{"text":"x"}',
        '{"cut',
    ]
    archive = Archive(spark, str(tmp_path))
    archive.merge(
        make_messages_df(spark, lines), make_posts_df(spark, ["original", "untouched"])
    )
    archive.merge(make_messages_df(spark, lines))
    archive.merge(
        make_messages_df(
            spark, [json.dumps({"id": 7, "text": "deleted before it came"})]
        )
    )
    assert rows(archive.read().select("id", "text", "origin")) == [
        (0, "edited", "feed"),
        (1, "untouched", "archive"),
    ]
    assert rows(archive.set_aside().select("msg_id", "reason")) == [
        (3, "no_id"),
        (4, "malformed"),
    ]


def test_merge_scans_inputs_once_to_count_and_once_to_merge(spark, tmp_path):
    def round_trip_parquet(df, name):
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    lines = [json.dumps({"id": n, "text": "new"}) for n in range(10)]
    feed = round_trip_parquet(make_messages_df(spark, lines), "feed")
    archived_posts = round_trip_parquet(make_posts_df(spark, ["old"] * 100), "older")
    archive = Archive(spark, str(tmp_path / "archive"))
    # The feed is scanned twice more: to decode it and to quarantine invalid lines.
    assert (
        count_scanned_rows(spark, lambda: archive.merge(feed, archived_posts))
        <= 2 * 100 + 4 * 10
    )
    assert archive.read().count() == 100


def test_range_is_split_when_existing_and_new_rows_exceed_limit(spark, tmp_path):
    archive = Archive(spark, str(tmp_path), rows_per_range=40)

    def merge_and_count_ranges(ids):
        archive.merge(
            make_messages_df(spark, [json.dumps({"id": n, "text": "new"}) for n in ids])
        )
        return len({path.rpartition("/")[0] for path in archive.read().inputFiles()})

    assert [
        merge_and_count_ranges(ids) for ids in ([], range(30), range(30, 60), [])
    ] == [0, 1, 3, 3]
    assert rows(archive.read().select("id")) == [(n,) for n in range(60)]


def test_merge_handles_nulls_duplicates_and_combined_post_delete_messages(
    spark, tmp_path
):
    # Synthetic feed of edge-case lines.
    lines = [
        '{"id":5,"text":"stays","delete":{"status":{"id":0}}}',
        '{"id":6,"text":"deletes itself","delete":{"status":{"id":6}}}',
        '{"id":1,"text":null}',
        "",
        None,
    ]
    archived_posts = make_posts_df(spark, ["deleted", None]).union(
        make_posts_df(spark, ["no id"], id=None)
    )
    archive = Archive(spark, str(tmp_path))
    archive.merge(
        make_messages_df(spark, lines * 2), archived_posts.union(archived_posts)
    )
    active_rows = rows(archive.read().select("id", "text", "origin"))
    assert len(active_rows) == 3 and archive.set_aside().count() == 6
    assert set(active_rows) == {
        (None, "no id", "archive"),
        (1, None, "archive"),
        (5, "stays", "feed"),
    }
    tombstones = archive._posts.read().filter("origin = 'deleted'").drop("origin")
    assert rows(tombstones) == [(post_id, *[None] * 8) for post_id in (0, 6)]


def test_rebuild_boards_is_idempotent(spark, odd_dir, tmp_path):
    posts = read_table(spark, odd_dir, "posts")
    lexicon = read_lexicon(spark, odd_dir)
    first_result = rows(rebuild_boards(posts, str(tmp_path), lexicon))
    assert rows(rebuild_boards(posts, str(tmp_path), lexicon)) == first_result
