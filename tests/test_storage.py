"""Tests for result tables and the shared workspace."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, explode, lit, raise_error, when

from tagtide.operators.counting import sum_by
from tagtide.storage.tables import AppendTable, MergeOnReadTable, SnapshotTable
from tagtide.storage.workspace import (
    materialize,
    scratch_scope,
    get_checkpoint_dir,
    stored_result,
)
from tests.comparing import rows


def _make_numbers_df(spark, *values):
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values)).cast("array<bigint>")).alias("n")
    )


def _pieces(table_dir: Path) -> list[str]:
    return sorted(path.name for path in table_dir.glob("*=*"))


def test_replayed_batch_is_appended_once(spark, tmp_path):
    table = AppendTable(spark, tmp_path / "t", "n BIGINT")
    assert rows(table.read()) == []
    for batch_id, value in [(0, 1), (1, 2), (1, 3)]:
        table.append(_make_numbers_df(spark, value), batch_id)
    assert (rows(table.read()), rows(table.read(before=1))) == ([(1,), (2,)], [(1,)])
    assert not list((tmp_path / "t" / "_staging").iterdir())


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path, "n BIGINT")
    table.replace(_make_numbers_df(spark, 1), notes={"kept": True})
    fail_on_last_row = when(col("id") < 7, col("id")).otherwise(raise_error("stop"))
    failing_df = spark.range(8).select(fail_on_last_row)
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df.toDF("n"))
    snapshot_df, metadata = table.read_with_notes()
    assert (rows(snapshot_df), metadata) == ([(1,)], {"kept": True})


def test_prunes_only_versions_written_by_this_process(spark, tmp_path):
    _make_numbers_df(spark, 0).write.parquet(str(tmp_path / "version=0"))
    for value in (1, 2, 3):
        table = SnapshotTable(spark, tmp_path, "n BIGINT", keep=2)
        table.replace(_make_numbers_df(spark, value))
    assert _pieces(tmp_path) == ["version=0", "version=2", "version=3"]
    assert (rows(table.read()), rows(table.read(before=3))) == ([(3,)], [(2,)])


def test_compaction_and_replays_leave_merged_rows_unchanged(spark, tmp_path):
    table = MergeOnReadTable(
        spark, tmp_path, "n BIGINT", lambda df: sum_by(df, []), compact_every=2
    )
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.upsert(_make_numbers_df(spark, 10**batch_id), batch_id)
        assert rows(table.read()) == [(int("1" * (batch_id + 1)),)]
    assert _pieces(tmp_path / "changes") == ["batch=2", "batch=3", "batch=4"]


def test_compacting_small_changes_does_not_rewrite_large_run(spark, tmp_path):
    table = MergeOnReadTable(
        spark, tmp_path, "n BIGINT", lambda df: df.distinct(), compact_every=1
    )
    table.upsert(spark.range(50_000, numPartitions=1).toDF("n"), 0)
    initial_files = set((tmp_path / "runs").rglob("*.parquet"))
    for batch_id in (1, 2, 3):
        table.upsert(_make_numbers_df(spark, 7, -batch_id), batch_id)
    assert initial_files and initial_files <= set(
        (tmp_path / "runs").rglob("*.parquet")
    )
    assert _pieces(tmp_path / "runs") == ["through=0", "through=2", "through=3"]
    assert table.read().count() == 50_003


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    def list_scratch_paths():
        return set(Path(get_checkpoint_dir(spark).removeprefix("file:")).iterdir())

    @stored_result
    def build_doubled_df():
        return materialize(_make_numbers_df(spark, 1)).select((2 * col("n")).alias("n"))

    before = list_scratch_paths()
    with scratch_scope():
        assert rows(build_doubled_df()) == [(2,)]
        assert len(list_scratch_paths() - before) == 1
    assert list_scratch_paths() == before


def _fake_cluster_session(checkpoint_dir):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_cluster_uses_shared_checkpoint_dir_without_local_fallback():
    assert (
        get_checkpoint_dir(_fake_cluster_session("hdfs:///shared")) == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(_fake_cluster_session(None))
