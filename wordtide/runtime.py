"""Spark runtime utilities: shared scratch storage, checkpointing and parallel actions."""

from __future__ import annotations

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_PARALLEL_ACTIONS = 8

Result = TypeVar("Result")

# Maps (session, config key) to a stack holding the original value once per active override.
_conf_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_conf_overrides_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="wordtide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config. If threads overlap, the last to exit restores it."""
    with _conf_overrides_lock:
        for key, value in settings.items():
            stack = _conf_overrides.setdefault((spark, key), [])
            stack.append(stack[0] if stack else spark.conf.get(key, None))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            for key in settings:
                original = _conf_overrides[spark, key].pop()
                if not _conf_overrides[spark, key]:
                    del _conf_overrides[spark, key]
                    spark.conf.unset(key)
                    if original is not None:
                        spark.conf.set(key, original)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, which survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and read them back, for iterative self-joins.

    A checkpoint retains its plan's size estimate, which each iteration would square until the
    arithmetic stalls query planning. Reading from files resets the estimate to the actual size.
    """
    spark = rows.sparkSession
    path = new_scratch_folder(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that stragglers do not leave executors idle."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
