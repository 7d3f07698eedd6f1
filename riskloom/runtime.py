"""Session set-up, durable intermediate results and concurrent Spark jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import wraps
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.filesystem import StoragePath

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoint_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. Without ``master``, the one given to ``spark-submit`` applies."""
    builder = SparkSession.builder.appName("riskloom").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Whether all tasks run inside this one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    context = spark.sparkContext
    with _checkpoint_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
        if folder is None:
            if not is_local(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            folder = tempfile.mkdtemp(prefix="riskloom-")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A path in the shared folder that nothing else uses."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared folder, where it outlives the loss of any executor.

    The result keeps the size that Spark estimated for ``df``. Estimates multiply at every join, until planning takes
    longer than the work, so a loop that joins its own results must use ``store``.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but as Parquet, which suits many rows: it is compact and is read column by column.

    The folder made for it is removed when the application ends.
    """
    spark = df.sparkSession
    folder = f"{StoragePath(spark, get_shared_dir(spark)).new_scratch_folder()}/rows"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """How many partitions a shuffle starts with."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Submit independent Spark jobs side by side and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def computed_once(method: Callable[[Any], T]) -> property:
    """A cached property whose concurrent readers wait for one computation instead of each starting one."""
    name = method.__name__

    @wraps(method)
    def read(self) -> T:
        state = vars(self)
        with state.setdefault(f"_{name}_lock", threading.Lock()):
            if name not in state:
                state[name] = method(self)
            return state[name]

    return property(read)
