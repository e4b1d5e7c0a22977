"""A lease-based lock that prevents concurrent runs of a job on the same location."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from functools import partial

from pyspark.sql import SparkSession

from orderloom.sources.filesystem import Folder

LEASE_DURATION = timedelta(minutes=5)


class AlreadyRunningError(RuntimeError):
    """Another run of the job holds the lock on the location."""


@contextmanager
def run_lock(
    spark: SparkSession, location: str, job: str, lease: timedelta = LEASE_DURATION
) -> Iterator[None]:
    """Lock `location` for `job`, or raise AlreadyRunningError.

    Each run writes its own lock file before checking for others, so at least one of two concurrent runs detects the
    conflict, even on an object store without atomic create. A heartbeat renews the lock during the run; a killed
    run's lock expires after `lease`, measured by the file system's clock.
    """
    lock_folder = Folder(spark, f"{location}/_locks/{job}")
    with lock_folder.temporary_name() as lock_name:
        write_lock = partial(
            lock_folder.write_text, lock_name, spark.sparkContext.applicationId
        )
        write_lock()
        lock_times = {entry.name: entry.modified_at for entry in lock_folder.entries()}
        now = lock_times.pop(lock_name)
        if any(now - renewed_at < lease for renewed_at in lock_times.values()):
            raise AlreadyRunningError(f"another {job} is running on {location}")
        with _run_periodically(write_lock, every=lease / 5):
            yield


@contextmanager
def _run_periodically(action: Callable[[], None], every: timedelta) -> Iterator[None]:
    stop_event = threading.Event()

    def run_until_stopped() -> None:
        while not stop_event.wait(every.total_seconds()):
            action()

    thread = threading.Thread(target=run_until_stopped, daemon=True)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
