"""Test helpers for writing input tables and comparing results."""

import datetime
import math
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cohortsmith.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text):
    return datetime.datetime.fromisoformat(text)


def parse_date(text):
    return datetime.date.fromisoformat(text)


def add_parquet_file(base_dir, name, table):
    """Add one Parquet file to a table's directory."""
    table_dir = Path(base_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(base_dir, rows_by_table):
    """Append a Parquet file to each table in ``base_dir``; omitted tables get a zero-row file."""
    for name, schema_ddl in SCHEMAS.items():
        fields = map(str.split, schema_ddl.split(", "))
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        add_parquet_file(base_dir, name, pa.Table.from_pylist(rows, schema))
    return str(base_dir)


def read_tables(source_dir):
    """Read all input tables into a dict of Arrow tables keyed by name."""
    return {
        name: pq.read_table(Path(source_dir, f"{name}.parquet")) for name in SCHEMAS
    }


def run_sql(source_dir, sql):
    """Run a DuckDB query against the tables in ``source_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name, table in read_tables(source_dir).items():
            conn.from_arrow(table).create(name)
        return pa.table(conn.sql(sql))


def to_sorted_tuples(result):
    """Return DataFrame or Arrow table rows as tuples, ignoring float rounding error when sorting."""
    table = result if isinstance(result, pa.Table) else result.toArrow()

    def sort_key(row):
        return [
            repr(round(value, 6) + 0.0 if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        for left, right in zip(actual_row, expected_row):
            if isinstance(left, float) and isinstance(right, float):
                values_match = math.isclose(
                    left, right, rel_tol=tolerance, abs_tol=tolerance
                )
            else:
                values_match = left == right
            assert values_match, f"{actual_row} != {expected_row}"


def to_pandas_by_user(df):
    """Convert a Spark DataFrame to pandas, indexed by ``user_id`` in ascending order."""
    return df.toPandas().set_index("user_id", verify_integrity=True).sort_index()


def read_report(output_dir, name):
    """Read a job's report from ``output_dir`` into a pandas DataFrame."""
    return pq.read_table(Path(output_dir, "reports", f"{name}.parquet")).to_pandas()


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
