"""Load input tables by name from a base directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortsmith.runtime import map_concurrently
from cohortsmith.sources import storage
from cohortsmith.sources.csv_files import read_csv
from cohortsmith.sources.schemas import SCHEMAS, SchemaError, conform_to_schema

FORMATS = ("parquet", "csv")

# Cap the micro-batch size per table so that a failure while processing a backlog loses little work.
BYTES_PER_BATCH = 256 * 2**30


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    """Return whether the table exists under ``source`` in any supported format."""
    return any(
        storage.exists(spark, storage.join(source, f"{name}.{fmt}")) for fmt in FORMATS
    )


def compute_input_fingerprint(
    spark: SparkSession, source: str, names: Iterable[str]
) -> int | None:
    """Return a hash that changes whenever the files of the named tables change."""
    locations = (
        storage.join(source, f"{name}.{fmt}") for name in names for fmt in FORMATS
    )
    return storage.compute_fingerprint(spark, locations)


def load_table(
    spark: SparkSession, source: str, name: str, formats: Sequence[str] = FORMATS
) -> DataFrame:
    """Read the file or directory ``<source>/<name>.<format>`` in the first available format.

    The table is validated against its declared schema, if it has one, before any row is read.
    """
    schema = SCHEMAS.get(name)
    for fmt in formats:
        location = storage.join(source, f"{name}.{fmt}")
        if not storage.exists(spark, location):
            continue
        if fmt == "csv":
            return read_csv(spark, location, schema)
        df = spark.read.load(location, format=fmt)
        return conform_to_schema(df, schema, name) if schema else df
    raise SchemaError(
        f"Table {name} is missing: no {' or '.join(formats)} data in {source}"
    )


def load_tables(
    spark: SparkSession,
    source: str,
    names: Iterable[str],
    formats: Sequence[str] = FORMATS,
) -> dict[str, DataFrame]:
    """Call :func:`load_table` for each table and return the DataFrames keyed by name."""
    names = list(names)
    dfs = map_concurrently(
        spark, lambda name: load_table(spark, source, name, formats), names
    )
    return dict(zip(names, dfs))


def stream_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<source>/<name>.parquet`` as a file stream with its declared schema.

    A stream would read a missing column as nulls, so existing files are validated first.
    Their undeclared columns are kept, as in a batch read, and must not change between restarts.
    """
    location = storage.join(source, f"{name}.parquet")
    if not storage.exists(spark, location):
        raise SchemaError(f"Table {name} is missing: no parquet data in {source}")
    schema = SCHEMAS[name]
    if storage.has_data(spark, location):
        schema = conform_to_schema(spark.read.parquet(location), schema, name).schema
    if storage.is_file(spark, location):
        # The file source accepts a directory or a glob pattern, but not a single file path.
        location = storage.join(source, f"{{{name}.parquet}}")
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    return reader.parquet(location)


def stream_tables(
    spark: SparkSession, source: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Call :func:`stream_table` for each table and return the streams keyed by name."""
    names = list(names)
    streams = map_concurrently(
        spark, lambda name: stream_table(spark, source, name), names
    )
    return dict(zip(names, streams))
