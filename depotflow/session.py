"""Spark session setup and materialization of intermediate results to shared storage."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import SparkConf
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from depotflow.sources.files import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Soft minimum for the number of rows per slice when a hot key is split across tasks.
MIN_SLICE_ROWS_SETTING = "spark.depotflow.minSliceRows"
MIN_SLICE_ROWS = 2000

# Smaller slices target about 1/16 of a task's data, assuming 16 stored bytes per row.
_SLICE_ROWS_FLOOR = 100
_TASK_BYTES_PER_SLICE_ROW = 256
_SMALL_TABLE_BYTES = 4 * 1024 * 1024

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_JOB_STEPS: ContextVar["Steps | None"] = ContextVar("job_steps", default=None)

# Static settings that cannot be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.app.name": "depotflow",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job loads custom classes, so streaming queries can share Spark's generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Defaults that apply only when the cluster does not set a value.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming state on disk instead of the JVM heap, and checkpoint only the changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `settings` overrides the library defaults."""
    conf = SparkConf().setAll(list({**STARTUP_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_settings_with_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session settings whose keys start with `prefix`, with the prefix stripped."""
    settings = spark.conf.getAll.items()
    return {
        name.removeprefix(prefix): value
        for name, value in settings
        if name.startswith(prefix)
    }


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_min_slice_rows(rows: DataFrame) -> int:
    """Return the minimum number of rows per slice for splitting a hot key.

    Unless set explicitly in the session, the minimum is lower for a small table that is spread
    over many shuffle partitions.
    """
    spark = rows.sparkSession
    if configured := spark.conf.get(MIN_SLICE_ROWS_SETTING, None):
        return int(configured)
    task_bytes = max(
        estimate_size_bytes(rows), _SMALL_TABLE_BYTES
    ) // get_shuffle_partitions(spark)
    return min(
        max(task_bytes // _TASK_BYTES_PER_SLICE_ROW, _SLICE_ROWS_FLOOR), MIN_SLICE_ROWS
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, in bytes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory, which survives executor loss."""
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="depotflow-"))
        base_dir = spark.sparkContext.getCheckpointDir()
    return f"{base_dir.rstrip('/')}/depotflow/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    the actual data size, so the result is broadcast if and only if it is small. The files are
    kept until the enclosing `clearing_up` context exits, if there is one.
    """
    return (_JOB_STEPS.get() or Steps()).store(rows)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like `materialize`, but also return an aggregate metric observed during the write."""
    return (_JOB_STEPS.get() or Steps()).store_measuring(rows, metric)


@contextmanager
def clearing_up() -> Iterator[None]:
    """Delete everything materialized in this context on exit. The job must save its own output."""
    with Steps() as steps:
        token = _JOB_STEPS.set(steps)
        try:
            yield
        finally:
            _JOB_STEPS.reset(token)


class Steps:
    """Context manager that tracks intermediate results and deletes them on exit.

    Any DataFrame used after the `with` block must be written with `materialize`, so that it does
    not depend on the deleted files.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "Steps":
        return self

    def __exit__(self, *_: object) -> None:
        self.drop(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write a DataFrame to a new path in the checkpoint directory and read it back."""
        spark = rows.sparkSession
        path = new_run_folder(spark, "step")
        # This write's shuffle files are never reused, so clean them up without waiting for GC.
        with defaulting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            rows.write.parquet(path)
        materialized_df = spark.read.schema(rows.schema).parquet(path)
        self._folders[materialized_df] = path
        return materialized_df

    def store_measuring(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Like `store`, but also return an aggregate metric observed during the write."""
        observation = Observation()
        materialized_df = self.store(rows.observe(observation, metric.alias("measure")))
        return materialized_df, observation.get["measure"]

    def drop(self, *dfs: DataFrame) -> None:
        """Delete intermediate results early, ignoring DataFrames not stored by this instance."""
        for df in dfs:
            if path := self._folders.pop(df, None):
                Location(df.sparkSession, path).discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across several writes, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def defaulting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a config value, unless it is already set in the session."""
    is_unset = spark.conf.get(name, None) is None
    if is_unset:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(name)
