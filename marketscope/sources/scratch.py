"""Checkpoint and stage intermediate results on shared storage, where they survive executor loss."""

import os
import re
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from marketscope.sources.files import HadoopFiles

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Sets the scratch directory for local-mode sessions that do not configure a checkpoint directory.
LOCAL_SCRATCH_ENV_VAR = "MARKETSCOPE_LOCAL_SCRATCH"
_Result = TypeVar("_Result")
_setup_lock = threading.Lock()


def _default_scratch_root(spark: SparkSession) -> str:
    is_local_mode = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    # By default, the warehouse is ``spark-warehouse`` in the driver's working directory.
    if not is_local_mode and re.fullmatch("file:.*/spark-warehouse/?", warehouse_dir):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} or spark.sql.warehouse.dir to a folder that all executors can reach"
        )
    return (
        is_local_mode and os.environ.get(LOCAL_SCRATCH_ENV_VAR)
    ) or f"{warehouse_dir}/scratch"


def get_scratch_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Without that setting it lies in the session's warehouse, which every executor can reach as well.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(_CHECKPOINT_DIR_KEY, None)
                or _default_scratch_root(spark)
            )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_scratch_folder(df.sparkSession)
    # ``toDF`` assigns new expression IDs, so the result can be joined back to its source without ambiguity.
    return df.toDF(*df.columns).checkpoint()


def run_once(func: Callable[[], _Result]) -> Callable[[], _Result]:
    """Return a lazy, memoized, thread-safe wrapper for a step that several concurrent writes depend on."""
    cached_func, lock = cache(func), threading.Lock()

    def wrapper() -> _Result:
        with lock:
            return cached_func()

    return wrapper


def lazy_checkpoint(build: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Return a function that builds and checkpoints a DataFrame on its first call, then reuses the result."""
    return run_once(lambda: checkpoint(build()))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to Parquet and reads it back. Results are valid until the block exits.

    This costs more than a checkpoint, but downstream steps benefit from column pruning, and Spark has accurate size
    statistics when deciding whether to broadcast. Only this block's staging directory is deleted on exit.
    """
    staging_dir = new_scratch_path(spark, "staging")

    def stage(df: DataFrame) -> DataFrame:
        path = f"{staging_dir}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield stage
    finally:
        HadoopFiles(spark).remove(staging_dir)
