"""Scratch storage in the checkpoint directory shared by all executors.

Intermediate results are written there instead of cached, so losing an executor never forces an
expensive recomputation.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tagtide.session import is_local
from tagtide.storage.files import AtomicParquetDirectory

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagtide-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is deleted when the enclosing ``scratch_scope`` exits."""
    checkpoint_dir = AtomicParquetDirectory(spark, get_checkpoint_dir(spark))
    name = checkpoint_dir.fresh_name(f"{prefix}-")
    if scope := _active_scope.get():
        scope.callback(checkpoint_dir.discard, name)
    return checkpoint_dir.path_of(name)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside the block when it exits.

    DataFrames are lazy, so consume or write any built in the block before it exits.
    """
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


def stored_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``build`` to materialize its result and delete its intermediate scratch tables."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope():
            return outer_context.run(materialize, build(*args, **kwargs))

    return wrapper


class IterationCheckpointer:
    """Checkpoints each step of an iterative computation, retaining the last ``keep`` steps."""

    def __init__(self, spark: SparkSession, keep: int = 2):
        self._folder = AtomicParquetDirectory(spark, new_scratch_dir(spark, "steps"))
        self._keep = keep
        self._saved = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back to truncate its lineage and get accurate size estimates."""
        name = str(self._saved)
        self._folder.write(df, name)
        self._folder.discard(str(self._saved - self._keep))
        self._saved += 1
        return df.sparkSession.read.schema(df.schema).parquet(
            self._folder.path_of(name)
        )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage so downstream steps can reuse it without recomputation."""
    return IterationCheckpointer(df.sparkSession).save(df)
