"""Spark session setup and execution helpers shared by all jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 4 * 2**20
_METHOD_BYTES_SETTING = "spark.sql.codegen.hugeMethodLimit"
_COMPILED_METHOD_BYTES = 8000

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. The library also works with any existing session."""
    builder = SparkSession.builder.appName("siftmill").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and use it as the checkpoint directory if none is set.

    The folder is configured by ``spark.checkpoint.dir``, which is optional only in local mode.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="siftmill-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint that survives executor loss.

    Upstream shuffle files are cleaned up immediately. Spark would otherwise keep them until garbage collection.
    """
    get_shared_folder(df.sparkSession)
    query = df.select("*")
    checkpointed_df = query.checkpoint()
    query.rdd.cleanShuffleDependencies()
    return checkpointed_df


def release_checkpoints(*checkpointed_dfs: DataFrame) -> None:
    """Delete checkpoints that the caller created with ``materialize``. They must not be read afterwards."""
    for df in checkpointed_dfs:
        cleaner = df.sparkSession.sparkContext._jsc.sc().cleaner()
        if cleaner.isDefined():
            cleaner.get().doCleanCheckpoint(
                df._jdf.queryExecution().logical().rdd().id()
            )


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize a wide ``df`` as Parquet in the shared folder, so that downstream reads can prune columns."""
    with short_methods(df.sparkSession):
        df.write.parquet(folder := new_temp_path(df.sparkSession, "table"))
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the context, e.g. for an iterative fit. Lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup as soon as each write completes."""
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size for wide rows, since each task holds several off-heap copies of a batch."""
    original_value = spark.conf.get(_BATCH_BYTES_SETTING)
    max_batch_bytes = spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
    spark.conf.set(_BATCH_BYTES_SETTING, str(min(max_batch_bytes, _SMALL_BATCH_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, original_value)


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the whole-stage codegen method size, which can exceed the JVM's JIT limit on wide tables.

    Safe for concurrent use: the last thread to exit restores the original setting.
    """
    lock, saved_limits = vars(spark).setdefault(
        "_siftmill_short_methods", (threading.Lock(), [])
    )
    with lock:
        saved_limits.append(
            saved_limits[0] if saved_limits else spark.conf.get(_METHOD_BYTES_SETTING)
        )
        spark.conf.set(
            _METHOD_BYTES_SETTING,
            str(min(int(saved_limits[0]), _COMPILED_METHOD_BYTES)),
        )
    try:
        yield
    finally:
        with lock:
            original_value = saved_limits.pop()
            if not saved_limits:
                spark.conf.set(_METHOD_BYTES_SETTING, original_value)


def repartition_small_scan(scan: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition a scan with far fewer partitions than cores to parallelize expensive per-row work.

    Large inputs already have enough partitions and are returned unchanged. Passing a unique key avoids a sort.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism, *key_columns)
        if 2 * scan.rdd.getNumPartitions() <= parallelism
        else scan
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, with exact size statistics for the optimizer."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
