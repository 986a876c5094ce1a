"""CSV I/O in the database export dialect: UTF-8, header, doubled quotes, nulls as empty fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cohortsmith.functions.parsing import require_parsed
from cohortsmith.runtime import broadcast_if_small, checkpoint_to_parquet
from cohortsmith.sources.schemas import SchemaError, conform_to_schema

_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Fail on a row with the wrong number of fields, or a file whose header differs from the first.
_STRICT_READ_OPTIONS = {
    **_DIALECT_OPTIONS,
    "mode": "FAILFAST",
    "enforceSchema": "false",
}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"
# A line with an odd number of quotes opens or closes a quoted field.
_QUOTE_PARITY_EXPR = """(octet_length(value) - octet_length(replace(value, '"'))) % 2"""


def _has_quoted_newlines(spark: SparkSession, location: str) -> bool:
    return not spark.read.text(location).filter(f"{_QUOTE_PARITY_EXPR} = 1").isEmpty()


def _read_multiline_records(spark: SparkSession, location: str) -> DataFrame:
    """Read multiline CSV files, returning each ``record`` and its 1-based ``number`` in its file.

    A task cannot know whether its input split starts inside a quoted field, so it numbers records
    for both cases. One summary row per split then determines which case applies.
    """
    split_keys = ["file_path", "file_block_start"]
    lines = spark.read.text(location, lineSep="\n").selectExpr(
        *(f"_metadata.{name}" for name in split_keys),
        "value",
        f"{_QUOTE_PARITY_EXPR} AS flips",
        "monotonically_increasing_id() AS line",
    )
    split_window = Window.partitionBy(*split_keys).orderBy("line")
    quote_parity = F.col("flips")
    lines = lines.withColumn(
        "flipped", (F.sum(quote_parity).over(split_window) - quote_parity) % 2
    )
    start_counts = {
        f"starts_{parity}": F.count_if(F.col("flipped") == parity) for parity in (0, 1)
    }
    lines = checkpoint_to_parquet(
        lines.withColumns(
            {name: expr.over(split_window) for name, expr in start_counts.items()}
        )
    )

    agg_exprs = F.sum(quote_parity).alias("flips"), *(
        F.max(name).alias(name) for name in start_counts
    )
    file_window = Window.partitionBy("file_path")
    running_window = file_window.orderBy(split_keys[1])
    start_count = F.expr("if(quoted = 0, starts_0, starts_1)")
    splits = broadcast_if_small(
        lines.groupBy(*split_keys)
        .agg(*agg_exprs)
        .withColumn(
            "quoted", (F.sum(quote_parity).over(running_window) - quote_parity) % 2
        )
        .withColumn("earlier", F.sum(start_count).over(running_window) - start_count)
        .select(
            *split_keys,
            "quoted",
            "earlier",
            (F.sum(quote_parity).over(file_window) % 2).alias("unclosed"),
        )
    )
    if malformed := splits.filter("unclosed = 1").first():
        raise SchemaError(f"{malformed.file_path} has a quote that is never closed")

    numbered = lines.join(splits, split_keys).withColumn(
        "number", F.col("earlier") + start_count
    )
    is_single_line = F.expr("flipped = quoted AND flips = 0")
    sorted_lines = F.sort_array(
        F.collect_list(F.struct(split_keys[1], "line", "value"))
    )
    record = F.array_join(sorted_lines["value"], "\n")
    validated_record = require_parsed(
        F.when(record.rlike(_RECORD_PATTERN), record), record, "properly quoted fields"
    )
    multiline_records = (
        numbered.filter(~is_single_line)
        .groupBy("file_path", "number")
        .agg(validated_record)
    )
    records = (
        numbered.filter(is_single_line)
        .select("number", "value")
        .union(multiline_records.drop("file_path"))
    )
    return records.select(
        "number", F.regexp_replace("value", r"\r\z", "").alias("record")
    )


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    record = F.col("record")
    fields = F.from_csv(record, schema.toDDL(), _STRICT_READ_OPTIONS)
    header = F.struct(*map(F.lit, schema.names)).cast(schema)
    header_filter = require_parsed(
        F.when(fields == header, False), record, "the same header in every file"
    )
    is_data_row = F.when(F.col("number") == 1, header_filter).otherwise(record != "")
    return records.filter(is_data_row).select(F.inline(F.array(fields)))


def read_csv(
    spark: SparkSession, location: str, schema: str | None = None
) -> DataFrame:
    """Read a CSV file or directory, matching columns by header name.

    Columns declared in ``schema`` are cast and the rest remain strings. Without a schema, all
    types are inferred, which costs an extra scan. Empty strings become null.

    Large files are split across tasks. Files with string columns are first scanned for quoted
    newlines, which are preserved at the cost of a shuffle.
    """
    if schema is None:
        is_multiline = _has_quoted_newlines(spark, location)
        reader = spark.read.options(
            header=True,
            multiLine=is_multiline,
            inferSchema=True,
            **_STRICT_READ_OPTIONS,
        )
        schema = ", ".join(
            f"`{name}` {'timestamp_ntz' if dtype == 'timestamp' else dtype}"
            for name, dtype in reader.csv(location).dtypes
        )
    raw_df = spark.read.csv(location, header=True, **_STRICT_READ_OPTIONS)
    typed_df = conform_to_schema(raw_df, schema, location)
    has_string_columns = any(
        isinstance(field.dataType, StringType) for field in typed_df.schema
    )
    if has_string_columns and _has_quoted_newlines(spark, location):
        return conform_to_schema(
            _parse_records(_read_multiline_records(spark, location), raw_df.schema),
            schema,
            location,
        )
    return typed_df


def write_csv(df: DataFrame, location: str) -> None:
    """Write ``df`` to a new directory with one CSV file per partition."""
    writer = df.write.options(
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS", **_DIALECT_OPTIONS
    )
    writer.csv(location, header=True)
