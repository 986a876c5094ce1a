"""Output sinks: Parquet tables and reports, CSV marts, and serving tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortsmith.runtime import map_concurrently, new_scratch_dir
from cohortsmith.sources import storage
from cohortsmith.sources.csv_files import read_csv, write_csv

log = logging.getLogger(__name__)


class JobOutput:
    """Output directory for a job's tables and reports. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = location or new_scratch_dir(spark, "output")

    def path(self, name: str) -> str:
        """Return a table's path. Outputs use the same layout as inputs, so jobs can be chained."""
        return storage.join(self.location, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read a previously written table."""
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back. A failed write leaves the previous version intact."""
        with storage.replacing(self.spark, self.path(name)) as staging_dir:
            df.write.parquet(staging_dir)
        log.info("Wrote %s", self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def report(self, **reports: DataFrame) -> None:
        """Overwrite the named report tables under ``reports/``."""
        map_concurrently(
            self.spark,
            lambda name: self.write(f"reports/{name}", reports[name]),
            reports,
        )


def _register_table(spark: SparkSession, table: str, location: str) -> None:
    """Point a catalog table at Parquet files without dropping it, so it stays available."""
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, location, "parquet")
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{escaped_location}'")
    spark.catalog.refreshTable(table)


class IncompleteMartError(RuntimeError):
    """Raised when publishing a mart that has not been fully written."""


@dataclass(frozen=True)
class Mart:
    """A dashboard table with one row per calendar period, keyed by its first column."""

    name: str
    schema: str

    def _location(self, base_dir: str, suffix: str) -> str:
        return storage.join(base_dir, f"{self.name}.{suffix}")

    def write(self, df: DataFrame, marts_dir: str) -> None:
        """Overwrite the mart's CSV as a single sorted file; one row per period keeps it small."""
        columns = StructType.fromDDL(self.schema).names
        sorted_df = df.toDF(*columns).repartition(1).sortWithinPartitions(columns[0])
        with storage.replacing(
            df.sparkSession, self._location(marts_dir, "csv")
        ) as staging_dir:
            write_csv(sorted_df, staging_dir)

    def is_written(self, spark: SparkSession, marts_dir: str) -> bool:
        """Return whether the mart's CSV has been fully written."""
        return storage.is_complete(spark, self._location(marts_dir, "csv"))

    def publish(
        self,
        spark: SparkSession,
        marts_dir: str,
        tables_dir: str,
        database: str | None = None,
    ) -> None:
        """Overwrite the serving table from the mart's CSV; register it in ``database`` if given."""
        if not self.is_written(spark, marts_dir):
            raise IncompleteMartError(f"Mart {self.name} in {marts_dir} is incomplete")
        df = read_csv(spark, self._location(marts_dir, "csv"), self.schema)
        location = self._location(tables_dir, "parquet")
        with storage.replacing(spark, location) as staging_dir:
            df.write.parquet(staging_dir)
        if database:
            _register_table(
                spark, f"{database}.{self.name}", storage.qualify_path(spark, location)
            )
        log.info("Published %s", location)

    def published(self, spark: SparkSession, tables_dir: str) -> DataFrame:
        """Read the serving table."""
        return spark.read.schema(self.schema).parquet(
            self._location(tables_dir, "parquet")
        )
