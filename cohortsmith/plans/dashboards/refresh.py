"""The daily refresh: build each job's CSV marts, then publish them as serving tables."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.functions.parsing import date_list
from cohortsmith.operators import activity, engagement, quality, sales
from cohortsmith.operators.relational import union_with_label
from cohortsmith.runtime import (
    map_concurrently,
    checkpoint_frame,
    run_concurrently,
    new_scratch_dir,
)
from cohortsmith.sources import schemas, storage
from cohortsmith.sources.ledger import RunLedger
from cohortsmith.sources.sinks import Mart, JobOutput
from cohortsmith.sources.tables import (
    compute_input_fingerprint,
    load_table,
    load_tables,
)

log = logging.getLogger(__name__)

DAU = Mart("dau", "date date, DAU bigint")
WAU = Mart("wau", "week date, WAU bigint")
MAU = Mart("mau", "month date, MAU bigint")
ACTIVE_USER_MARTS = {"day": DAU, "week": WAU, "month": MAU}
DAILY_SALES = Mart("daily_heart_metrics", sales.DAILY_SALES_SCHEMA)
RETENTION = Mart(
    "retention_chart",
    "cohort_month string, volumn bigint, "
    + ", ".join(
        f"`{horizon}days` double" for horizon in engagement.HORIZONS if horizon
    ),
)

MAX_RETRIES = 3


class RefreshError(RuntimeError):
    """Raised when refresh tasks exhaust their retries, after all other tasks have finished."""

    def __init__(self, failures: dict[str, Exception]):
        super().__init__(
            "; ".join(f"{task} failed: {error}" for task, error in failures.items())
        )
        self.failures = failures


class MartInputs:
    """The inputs of one refresh. Jobs that run together share one scan of the activity tables."""

    def __init__(self, spark: SparkSession, source: str, rejects: JobOutput):
        self._spark = spark
        self._source = source
        self._rejects = rejects
        self._calendar: DataFrame | None = None
        self._lock = threading.Lock()

    def payments(self) -> DataFrame:
        """Load the raw payments table."""
        return load_table(self._spark, self._source, schemas.PAYMENTS)

    def calendar(self) -> DataFrame:
        """Build and cache the activity calendar, writing malformed check-in lists to rejects."""
        with self._lock:
            if self._calendar is None:
                rules = activity.DASHBOARD_SOURCES
                tables = load_tables(
                    self._spark, self._source, activity.table_names(rules)
                )
                self._calendar, _ = run_concurrently(
                    self._spark,
                    lambda: checkpoint_frame(
                        engagement.build_activity_calendar(
                            activity.get_user_events(tables, rules)
                        )
                    ),
                    lambda: self._set_aside(tables[schemas.ATTENDANCE]),
                )
            return self._calendar

    def _set_aside(self, attendance_df: DataFrame) -> None:
        checks = {activity.CHECK_INS.dates: quality.check_date_list}
        rejected_df = self._rejects.write(
            "attendance", quality.find_malformed_values(attendance_df, checks)
        )
        invalid_date_count = F.array_size(
            F.filter(date_list(F.col("raw_value")), F.isnull)
        )
        counts_df = rejected_df.groupBy("problem").agg(
            F.count("*").alias("lists"),
            F.zeroifnull(F.sum(invalid_date_count)).alias("dates"),
        )
        for row in self._rejects.write("attendance_counts", counts_df).collect():
            log.info("Set aside as %s: %d check-in lists, with %d bad dates", *row)


@dataclass(frozen=True)
class MartJob:
    """Marts built together, a function returning their DataFrames in order, and input tables."""

    marts: tuple[Mart, ...]
    compute: Callable[[MartInputs], Sequence[DataFrame]]
    reads: Sequence[str] = tuple(activity.table_names(activity.DASHBOARD_SOURCES))


def _build_active_user_marts(inputs: MartInputs) -> list[DataFrame]:
    counts_df = checkpoint_frame(engagement.count_active_users(inputs.calendar()))
    return [
        counts_df.filter(F.col("grain") == grain).drop("grain")
        for grain in ACTIVE_USER_MARTS
    ]


MART_JOBS = {
    "active_users": MartJob((DAU, WAU, MAU), _build_active_user_marts),
    "daily_sales": MartJob(
        (DAILY_SALES,),
        lambda inputs: [sales.daily_sales(inputs.payments())],
        [schemas.PAYMENTS],
    ),
    "retention": MartJob(
        (RETENTION,), lambda inputs: [engagement.retention_chart(inputs.calendar())]
    ),
}


class MartRefresh:
    """Refresh the given jobs, resuming an interrupted run if its input is unchanged.

    A failed task is retried up to ``MAX_RETRIES`` times. A task that exhausts its retries blocks
    only its own marts. After a failed build, the serving tables keep their previous contents.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        marts: str | None = None,
        tables: str | None = None,
        jobs: Iterable[str] = tuple(MART_JOBS),
        database: str | None = None,
        retry_delay: float = 5.0,
    ):
        self.spark = spark
        self.marts = marts or new_scratch_dir(spark, "marts")
        self.tables = tables or self.marts
        job_names = sorted(jobs)
        if not set(job_names) <= set(MART_JOBS):
            raise ValueError(f"Jobs must be among {list(MART_JOBS)}, not {job_names}")
        self._jobs = {name: MART_JOBS[name] for name in job_names}
        self._database = database
        self._retry_delay = retry_delay
        self._failures: dict[str, Exception] = {}
        self._rewritten: set[Mart] = set()
        self._inputs = MartInputs(
            spark, source, JobOutput(spark, storage.join(self.marts, "rejects"))
        )
        input_tables = {table for job in self._jobs.values() for table in job.reads}
        self._ledger = RunLedger(
            spark,
            storage.join(self.marts, "_runs", "-".join(job_names)),
            source=source,
            files=compute_input_fingerprint(spark, source, input_tables),
            tables=self.tables,
            database=database,
        )

    def run(self) -> MartRefresh:
        """Run all pending build and publish tasks, and raise :class:`RefreshError` if any fail."""
        self.build()
        self.publish()
        if self._failures:
            raise RefreshError(self._failures) from next(iter(self._failures.values()))
        self._ledger.close()
        return self

    def build(self) -> None:
        """Write the marts for every job that has not yet been built in this refresh."""
        pending_jobs = [name for name in self._jobs if not self._is_built(name)]
        map_concurrently(self.spark, self._build, pending_jobs)

    def publish(self, only: Iterable[Mart] | None = None) -> None:
        """Publish the marts that are built but not yet published."""
        built_marts = [
            mart
            for name in filter(self._is_built, self._jobs)
            for mart in self._marts(name)
        ]
        selected_marts = (
            built_marts
            if only is None
            else [mart for mart in only if mart in built_marts]
        )
        pending_marts = [
            mart for mart in selected_marts if not self._is_published(mart)
        ]
        map_concurrently(self.spark, self._publish, pending_marts)

    def published(self, mart: Mart) -> DataFrame:
        """Read the serving table for ``mart``."""
        return mart.published(self.spark, self.tables)

    def status(self) -> DataFrame:
        """Return each serving table's row count, first and last period, and main metric total."""

        def summarise_table(df: DataFrame) -> DataFrame:
            period_col, metric_col = df.columns[:2]
            return df.agg(
                F.count("*").alias("row_count"),
                F.min(period_col).cast("string").alias("first_period"),
                F.max(period_col).cast("string").alias("last_period"),
                F.zeroifnull(F.sum(metric_col)).alias("total"),
            )

        marts = [mart for name in self._jobs for mart in self._marts(name)]
        summaries = {mart.name: summarise_table(self.published(mart)) for mart in marts}
        return union_with_label(summaries, "table_name")

    def _marts(self, job: str) -> tuple[Mart, ...]:
        return self._jobs[job].marts

    def _is_built(self, job: str) -> bool:
        return self._ledger.has(f"build-{job}") and all(
            mart.is_written(self.spark, self.marts) for mart in self._marts(job)
        )

    def _is_published(self, mart: Mart) -> bool:
        return mart not in self._rewritten and self._ledger.has(f"publish-{mart.name}")

    def _build(self, job: str) -> None:
        def write_marts() -> None:
            dfs_by_mart = dict(
                zip(self._marts(job), self._jobs[job].compute(self._inputs))
            )
            map_concurrently(
                self.spark,
                lambda mart: mart.write(dfs_by_mart[mart], self.marts),
                dfs_by_mart,
            )

        self._rewritten.update(self._marts(job))
        self._attempt(f"build-{job}", write_marts)

    def _publish(self, mart: Mart) -> None:
        self._attempt(
            f"publish-{mart.name}",
            lambda: mart.publish(self.spark, self.marts, self.tables, self._database),
        )

    def _attempt(self, task: str, action: Callable[[], None]) -> None:
        for attempt in range(MAX_RETRIES + 1):
            time.sleep(self._retry_delay * attempt)
            try:
                action()
            except Exception as error:
                log.warning("Attempt %d of %s failed: %s", attempt + 1, task, error)
                self._failures[task] = error
            else:
                self._failures.pop(task, None)
                self._ledger.record(task)
                return
