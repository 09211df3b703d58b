"""Scratch space on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a local session without one gets its own."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_checkpoint_dir()


@cache
def _local_checkpoint_dir() -> str:
    return f"file://{tempfile.mkdtemp(prefix='tillhouse-')}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tillhouse/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write an intermediate result to shared storage as Parquet and read it back.

    This computes the result once and truncates its lineage in a way that survives executor loss. It
    also gives the planner accurate size statistics, so a join broadcasts the result only if it is
    small and can otherwise split the other side's skewed partitions. The files are deleted when the
    enclosing ``scratch_scope`` exits, or on application exit if there is none.
    """
    spark = table.sparkSession
    scratch_dir = new_scratch_path(spark, "scratch")
    if stack := _cleanup_stack.get():
        stack.callback(files.make_folder(spark, scratch_dir))
    else:
        files.make_temporary_folder(spark, scratch_dir)
    table.write.mode("append").partitionBy(*partition_by).parquet(scratch_dir)
    return spark.read.schema(table.schema).parquet(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete results materialized in this scope on exit. Use for jobs that return no DataFrame."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse by multiple actions within the context."""
    if table.is_cached:
        yield table
        return
    try:
        yield table.persist()
    finally:
        table.unpersist()
