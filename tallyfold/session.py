"""Session settings, shared scratch space and concurrent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A merge generates more classes than the default codegen cache holds, and streaming needs them in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. If `master` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("tallyfold").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a config value unless it is already set. Use only for settings that do not affect results."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def get_checkpoint_root(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`.

    Only a local session may leave the setting out: executors of a cluster share no temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = context.getCheckpointDir() or ""
    if (
        configured_dir
        and urlsplit(configured_dir).path.rstrip("/") + "/" not in current_dir
    ):
        context.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyfold-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{get_checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint, which survives executor loss."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet files, so that Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate, and every join multiplies estimates. A small result then
    looks too large to broadcast, and after a dozen loop iterations the estimate itself no longer fits in memory.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one independent Spark action per item concurrently, in the caller's job group.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
