"""Lease-based locking that enforces a single writer per folder on shared storage."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from labourscope.sources import storage

LEASE_SECONDS = 120


class AnotherWriter(RuntimeError):
    """Raised when another writer holds a lease on the folder."""


@contextmanager
def sole_writer(spark: SparkSession, root: str) -> Iterator[None]:
    """Hold an exclusive write lease on the folder, or raise `AnotherWriter`.

    Each writer creates its lease file before checking for others, so if two start at the same time
    at least one detects the conflict. A heartbeat thread renews the lease. If the writer is killed,
    its lease expires after `LEASE_SECONDS`, measured by the storage system's clock.
    """
    lease_dir = f"{root}/writers"
    writer_id = uuid.uuid4().hex
    stop_event = threading.Event()

    def write_lease() -> None:
        storage.write_json(
            spark, f"{lease_dir}/{writer_id}", spark.sparkContext.applicationId
        )

    def run_heartbeat() -> None:
        while not stop_event.wait(LEASE_SECONDS / 6):
            write_lease()

    write_lease()
    heartbeat_thread = threading.Thread(target=run_heartbeat, daemon=True)
    heartbeat_thread.start()
    try:
        lease_mtimes = storage.list_modification_times(spark, lease_dir)
        now = lease_mtimes.pop(writer_id)
        if other_writers := [
            name for name, mtime in lease_mtimes.items() if now - mtime < LEASE_SECONDS
        ]:
            raise AnotherWriter(
                f"{root} has another writer; see {lease_dir}/{other_writers[0]}"
            )
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        filesystem, path = storage.hadoop_path(spark, f"{lease_dir}/{writer_id}")
        filesystem.delete(path, False)
