"""Tests for streaming and incremental jobs: multiple batches, late data, duplicates and failure recovery."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from cohortsmith.plans.features.jobs import ptf_features
from cohortsmith.sources import schemas
from cohortsmith.sources.upserts import UpsertTable
from cohortsmith.sqltext import build_statement
from cohortsmith.streaming import incremental, jobs, runner, tables
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    at,
    read_tables,
    run_sql,
    to_sorted_tuples,
    write_tables,
)

STREAM_TO_BATCH_JOB = {
    "stream_active_users": "daily_active_users",
    "stream_daily_sales": "daily_sales_mart",
    "stream_segment_sales": "segment_sales",
    "stream_retention_counts": "retained_users",
    "stream_dedupe_votes": "distinct_votes",
    "stream_ptf_features": "ptf_features",
}


def write_micro_batch(source_dir, target_dir, batch_index, num_batches=3):
    """Append one random split of each table to ``target_dir``. All segment labels go in the first batch."""
    for name, table in read_tables(source_dir).items():
        batch_assignments = np.random.default_rng(1).integers(
            num_batches, size=table.num_rows
        )
        add_parquet_file(
            target_dir,
            name,
            table.filter(batch_assignments * (name != schemas.SEGMENTS) == batch_index),
        )
    return str(target_dir)


@pytest.mark.parametrize("source", ["small", "odd"], indirect=True)
@pytest.mark.parametrize("name", STREAM_TO_BATCH_JOB)
def test_stream_output_is_exactly_once_across_restarts(
    spark, name, source, tmp_path, monkeypatch
):
    job = getattr(jobs, name)
    output_dir = str(tmp_path / "output")

    def run_failing_stream(updates_df, location, write_batch, trigger_interval):
        def write_batch_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise OSError("stopped before the progress was saved")

        runner.run_stream(updates_df, location, write_batch_and_fail, trigger_interval)

    for batch_index in range(3):
        input_dir = write_micro_batch(source, tmp_path / "arrived", batch_index)
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(jobs, "run_stream", run_failing_stream)
                job(spark, input_dir, output_dir)
        assert_same_rows(
            job(spark, input_dir, output_dir),
            run_sql(input_dir, build_statement(STREAM_TO_BATCH_JOB[name])),
        )
    assert_same_rows(
        job(spark, input_dir, output_dir),
        run_sql(source, build_statement(STREAM_TO_BATCH_JOB[name])),
    )


def points(target_dir, *timestamps):
    return write_tables(
        target_dir,
        {schemas.POINTS: [(1, 7, 1, at(timestamp)) for timestamp in timestamps]},
    )


def test_late_event_moves_user_to_earlier_cohort(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    input_dir = points(tmp_path, "2023-06-01", "2023-06-03")
    counts_df = jobs.stream_retention_counts(spark, input_dir, output_dir)
    assert to_sorted_tuples(counts_df) == [("2023-06", 0, 1), ("2023-06", 3, 1)]
    counts_df = jobs.stream_retention_counts(
        spark, points(tmp_path, "2023-05-28"), output_dir
    )
    assert to_sorted_tuples(counts_df) == [("2023-05", 0, 1), ("2023-05", 7, 1)]


def test_retention_state_is_bounded_per_user(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    dates = np.datetime64("2023-06-01") + np.arange(900)
    counts_df = jobs.stream_retention_counts(
        spark, points(tmp_path, *map(str, dates)), output_dir
    )
    assert sorted(to_sorted_tuples(counts_df)) == [
        ("2023-06", days, 1) for days in (0, 3, 7, 14, 30, 90, 180)
    ]
    [(_, _, blocks)] = to_sorted_tuples(
        tables.retention_calendar(spark, output_dir).read()
    )
    assert len(blocks) == 7
    assert not (
        tmp_path / "output" / "retention_counts" / "progress" / "state"
    ).exists()


def test_stream_matches_batch_with_undeclared_columns(spark, tmp_path):
    request = (1, 7, 8, "pending", at("2023-06-01"), at("2023-06-01"))
    declared_schema_dir = write_tables(
        tmp_path / "declared", {schemas.FRIEND_REQUESTS: [request] * 3}
    )
    for name, table in read_tables(declared_schema_dir).items():
        devices = pa.array(["web", "web", "phone"][: len(table)], pa.string())
        add_parquet_file(tmp_path, name, table.append_column("device", devices))
    for job in (ptf_features, jobs.stream_ptf_features):
        assert to_sorted_tuples(job(spark, str(tmp_path))) == [(7, 1, 0, 2)]


def test_user_with_activity_before_cutoff_stays_excluded(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    for timestamp, expected in [
        ("2023-06-01", [(7, 1, 0, 0)]),
        ("2023-04-01", []),
        ("2023-07-01", []),
    ]:
        assert (
            to_sorted_tuples(
                jobs.stream_ptf_features(spark, points(tmp_path, timestamp), output_dir)
            )
            == expected
        )


def test_stream_accepts_empty_source_but_rejects_missing_columns(spark, tmp_path):
    (tmp_path / f"{schemas.VOTES}.parquet").mkdir()
    assert jobs.stream_dedupe_votes(spark, str(tmp_path)).count() == 0
    add_parquet_file(tmp_path, schemas.VOTES, pa.table({"id": [1]}))
    with pytest.raises(schemas.SchemaError, match="lacks required columns"):
        jobs.stream_dedupe_votes(spark, str(tmp_path))


def test_stream_leaves_session_config_unchanged(spark, odd):
    jobs.stream_daily_sales(spark, odd)
    assert not any(spark.conf.get(key, None) for key in runner.STATE_STORE_DEFAULTS)
    assert not spark.streams.active


@pytest.mark.parametrize("source", ["small", "odd", "empty"], indirect=True)
@pytest.mark.parametrize(
    "job, sql",
    [
        (incremental.incremental_active_users, "active_user_marts"),
        (incremental.incremental_user_cohorts, "user_cohorts"),
    ],
)
def test_incremental_loads_match_full_recompute(spark, job, sql, source, tmp_path):
    batch_dirs = [
        write_micro_batch(source, tmp_path / f"delivery{batch_index}", batch_index)
        for batch_index in range(3)
    ]
    for batch_index in (0, 1, 2, 0):
        result_df = job(spark, batch_dirs[batch_index], str(tmp_path / "output"))
    assert_same_rows(result_df, run_sql(source, build_statement(sql)))


def test_incremental_load_can_be_retried_after_partial_failure(
    spark, odd, tmp_path, monkeypatch
):
    def failing_upsert(*args):
        raise OSError("storage is unavailable")

    output_dir = str(tmp_path / "output")
    first_batch_dir, second_batch_dir = (
        write_micro_batch(odd, tmp_path / f"delivery{i}", i, 2) for i in range(2)
    )
    incremental.incremental_active_users(spark, first_batch_dir, output_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(UpsertTable, "upsert", failing_upsert)
        incremental.incremental_active_users(spark, second_batch_dir, output_dir)
    result_df = incremental.incremental_active_users(
        spark, second_batch_dir, output_dir
    )
    assert_same_rows(result_df, run_sql(odd, build_statement("active_user_marts")))


def test_incremental_load_rewrites_only_affected_periods(spark, small, tmp_path):
    output_dir = str(tmp_path / "output")
    before = to_sorted_tuples(
        incremental.incremental_active_users(spark, small, output_dir)
    )
    late_events = read_tables(points(tmp_path / "all_tables", "2023-06-01"))[
        schemas.POINTS
    ]
    add_parquet_file(tmp_path / "late", schemas.POINTS, late_events)
    after = to_sorted_tuples(
        incremental.incremental_active_users(spark, str(tmp_path / "late"), output_dir)
    )
    assert sorted(new[2] - old[2] for old, new in zip(before, after))[-4:] == [
        0,
        1,
        1,
        1,
    ]
    assert spark.read.parquet(f"{output_dir}/active_users/version=1").count() == 3
