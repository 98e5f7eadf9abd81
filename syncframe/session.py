"""Session settings, shared scratch space and concurrent job submission."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from syncframe.sources.files import HadoopDirectory

T = TypeVar("T")

# Lets AQE split skewed join partitions even if that introduces an extra shuffle.
SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# Defaults for sessions created by this library.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams rerun the same plans every micro-batch: cache generated code and clean up checkpoints.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_checkpoint_lock = threading.Lock()
_scratch_names: ContextVar[list[str]] = ContextVar("scratch_names")


def build_session(
    name: str = "syncframe",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    if master is not None:
        builder = builder.master(master)
    return tune_session(builder.getOrCreate())


def tune_session(spark: SparkSession) -> SparkSession:
    """Enable `SKEW_JOIN_SETTING` unless it is already set on the session."""
    if spark.conf.get(SKEW_JOIN_SETTING, None) is None:
        spark.conf.set(SKEW_JOIN_SETTING, "true")
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The session's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may go without the setting; it gets a folder that lasts until exit.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        if sc.getCheckpointDir() is None:
            shared_dir = spark.conf.get("spark.checkpoint.dir", None)
            sc.setCheckpointDir(shared_dir or _create_local_dir(sc.master))
        return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    _scratch_names.get([]).append(name)
    return f"{get_checkpoint_dir(spark)}/{name}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories allocated by `new_scratch_dir` within this context."""
    names: list[str] = []
    token = _scratch_names.set(names)
    try:
        yield
    finally:
        _scratch_names.reset(token)
        for name in names:
            HadoopDirectory(spark, get_checkpoint_dir(spark)).remove(name)


def run_in_parallel(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def _create_local_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="syncframe-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
