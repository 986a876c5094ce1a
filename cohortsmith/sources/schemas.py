"""Input table schemas and schema enforcement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from cohortsmith.functions.parsing import iso_date, iso_time, require_parsed

USERS = "accounts_user"
ATTENDANCE = "accounts_attendance"
BLOCKS = "accounts_blockrecord"
FRIEND_REQUESTS = "accounts_friendrequest"
PAYMENTS = "accounts_paymenthistory"
POINTS = "accounts_pointhistory"
TIMELINE_REPORTS = "accounts_timelinereport"
VOTES = "accounts_userquestionrecord"
QUESTION_REPORTS = "polls_questionreport"
QUESTION_SETS = "polls_questionset"
CANDIDATES = "polls_usercandidate"
SEGMENTS = "user_segments"

SCHEMAS = {
    USERS: (
        "id bigint, created_at timestamp_ntz, gender string, friend_id_list string, "
        "block_user_id_list string, report_count bigint, pending_chat bigint, pending_votes bigint"
    ),
    ATTENDANCE: "id bigint, user_id bigint, attendance_date_list string",
    BLOCKS: (
        "id bigint, user_id bigint, block_user_id bigint, reason string, created_at timestamp_ntz"
    ),
    FRIEND_REQUESTS: (
        "id bigint, send_user_id bigint, receive_user_id bigint, request_status string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    PAYMENTS: "id bigint, user_id bigint, productid string, shop string, created_at timestamp_ntz",
    POINTS: "id bigint, user_id bigint, delta_point bigint, created_at timestamp_ntz",
    TIMELINE_REPORTS: (
        "id bigint, user_id bigint, reported_user_id bigint, reason string, "
        "created_at timestamp_ntz"
    ),
    VOTES: (
        "id bigint, user_id bigint, chosen_user_id bigint, question_id bigint, "
        "opened_times bigint, created_at timestamp_ntz"
    ),
    QUESTION_REPORTS: (
        "id bigint, user_id bigint, question_id bigint, reason string, created_at timestamp_ntz"
    ),
    QUESTION_SETS: (
        "id bigint, user_id bigint, question_piece_id_list string, created_at timestamp_ntz"
    ),
    CANDIDATES: "id bigint, user_id bigint, question_piece_id bigint, created_at timestamp_ntz",
    SEGMENTS: "user_id bigint, ptf_segment int, behaviour_segment int",
}

# Tables exported from the application database. Segment labels are supplied by analysts instead.
RAW_TABLES = tuple(name for name in SCHEMAS if name != SEGMENTS)

_TEXT_PARSERS = {"date": iso_date, "timestamp_ntz": iso_time}


class SchemaError(ValueError):
    """Raised when an input table is missing, lacks a required column, or has malformed records."""


def get_user_column(table: str) -> str:
    """Return the name of the column that holds the owning user's ID in ``table``."""
    return {USERS: "id", FRIEND_REQUESTS: "send_user_id"}.get(table, "user_id")


def conform_to_schema(df: DataFrame, schema: str, table: str) -> DataFrame:
    """Rename and cast columns to match ``schema``, keeping undeclared columns at the end.

    Column names are matched case-insensitively. A missing column raises immediately; a value that
    cannot be cast fails the job that reads it.
    """
    target_schema = StructType.fromDDL(schema)
    if df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in target_schema
    ]:
        return df
    source_fields = {field.name.lower(): field for field in df.schema}
    missing = [
        name for name in target_schema.names if name.lower() not in source_fields
    ]
    if missing:
        raise SchemaError(f"{table} lacks required columns: {', '.join(missing)}")
    typed_columns = [
        _cast_column(source_fields.pop(field.name.lower()), field, table)
        for field in target_schema
    ]
    return df.select(
        *typed_columns, *(_quoted_column(field) for field in source_fields.values())
    )


def _quoted_column(field: StructField) -> Column:
    return F.col("`" + field.name.replace("`", "``") + "`")


def _cast_column(
    source_field: StructField, target_field: StructField, table: str
) -> Column:
    column = _quoted_column(source_field)
    if isinstance(source_field.dataType, ArrayType) and isinstance(
        target_field.dataType, StringType
    ):
        column = F.to_json(column)
    elif source_field.dataType != target_field.dataType:
        dtype = target_field.dataType.simpleString()
        parser = (
            _TEXT_PARSERS.get(dtype)
            if isinstance(source_field.dataType, StringType)
            else None
        )
        parsed = parser(column) if parser else column.try_cast(target_field.dataType)
        column = require_parsed(
            parsed, column, f"{dtype} in column {target_field.name} of {table}"
        )
    return column.alias(target_field.name)
