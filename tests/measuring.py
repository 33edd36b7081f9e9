"""Test helpers for reading Spark stage metrics and shuffle file sizes."""

from contextlib import suppress
from pathlib import Path
from uuid import uuid4


def measure_shuffled_rows(spark, action):
    """Run ``action()`` and return its result and the number of shuffle records written."""
    result, stages = _run_with_stage_metrics(spark, action)
    return result, sum(stage.shuffleWriteRecords() for stage in stages)


def count_scanned_rows(spark, action):
    """Run ``action()`` and return the number of rows it read from files."""
    _, stages = _run_with_stage_metrics(spark, action)
    return sum(stage.inputRecords() for stage in stages)


def _run_with_stage_metrics(spark, action):
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    # Spark evicts skipped stages from the status store first. They wrote nothing, so ignore them.
    retained_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return result, map(jvm_sc.statusStore().lastStageAttempt, retained_stage_ids)


def get_shuffle_file_sizes(spark):
    """Return a mapping of path to size in bytes for each shuffle data file of a local session."""
    sizes = {}
    for local_dir in (
        spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
    ):
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes
