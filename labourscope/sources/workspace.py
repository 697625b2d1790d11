"""Persist intermediate results on shared storage so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from labourscope.sources import storage

_shared_folder_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _shared_folder_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if folder is None:
            if not sc.master.startswith("local"):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="labourscope-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory for one step's tables and delete it on exit."""
    location = new_folder(spark, "scratch")
    filesystem, path = storage.hadoop_path(spark, location)
    filesystem.mkdirs(path)
    try:
        yield location
    finally:
        filesystem.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame so it can be reused without recomputation."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_table(rows: DataFrame, folder: str | None, name: str) -> DataFrame:
    """Write Parquet table `name` under `folder` (a new directory if None) and read it back."""
    spark = rows.sparkSession
    location = f"{folder or new_folder(spark, 'output')}/{name}"
    rows.write.mode("overwrite").parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, wait for all, and raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
