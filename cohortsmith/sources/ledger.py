"""Track completed steps so that an interrupted job can resume."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from cohortsmith.sources import storage


class RunLedger:
    """Job progress, stored as a numbered directory per run and a marker file per completed step.

    The latest run is resumed if it is incomplete and has the same ``settings``. Otherwise a new
    run starts, so stale results from an earlier or differently configured run are never reused.
    """

    def __init__(self, spark: SparkSession, location: str, **settings: object):
        self._spark = spark
        digest = hashlib.sha256(repr(sorted(settings.items())).encode()).hexdigest()[
            :16
        ]
        runs = (name for name in storage.children(spark, location) if name[0].isdigit())
        latest_run = max(runs, default="0-none")
        run_number, _, latest_digest = latest_run.partition("-")
        self._folder = storage.join(location, latest_run)
        if latest_digest != digest or storage.is_complete(spark, self._folder):
            self._folder = storage.join(location, f"{int(run_number) + 1:08d}-{digest}")
            self.record("started")

    def has(self, step: str) -> bool:
        """Return whether ``step`` has completed in this run."""
        return storage.exists(self._spark, storage.join(self._folder, step))

    def record(self, step: str) -> None:
        """Mark ``step`` as complete."""
        storage.touch(self._spark, storage.join(self._folder, step))

    def close(self) -> None:
        """Mark the run as complete so that the next one starts from scratch."""
        storage.mark_complete(self._spark, self._folder)
