"""Tests for dashboard mart calculations and refresh failure handling."""

import datetime
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from cohortsmith.operators import engagement, sales
from cohortsmith.plans.dashboards import jobs
from cohortsmith.plans.dashboards.refresh import (
    DAILY_SALES,
    WAU,
    MartRefresh,
    RefreshError,
)
from cohortsmith.runtime import create_small_dataframe
from cohortsmith.sources import schemas
from cohortsmith.sources.sinks import IncompleteMartError, Mart, JobOutput
from cohortsmith.sources.tables import load_table
from cohortsmith.sqltext import build_statement
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    at,
    parse_date,
    read_tables,
    run_sql,
    to_sorted_tuples,
    write_tables,
)


def make_activity_calendar(spark, timestamps_by_user):
    rows = [
        (user_id, at(ts))
        for user_id, timestamps in timestamps_by_user.items()
        for ts in timestamps
    ]
    events_df = create_small_dataframe(
        spark, rows, "user_id bigint, created_at timestamp_ntz"
    )
    return engagement.build_activity_calendar(events_df)


def test_retention_buckets_are_not_cumulative(spark):
    activity = {
        1: ["2023-05-01", "2023-05-01", "2023-05-02", "2023-05-04", "2023-05-05"],
        2: ["2023-05-10", "2023-05-17", "2023-11-06"],
        3: ["2023-05-31", "2023-11-28"],
        4: ["2023-06-01 23:59", "2023-06-02 00:01"],
    }
    assert to_sorted_tuples(
        engagement.retention_chart(make_activity_calendar(spark, activity))
    ) == [
        ("2023-05", 3, 33.33, 66.67, None, None, None, 33.33),
        ("2023-06", 1, 100.0, None, None, None, None, None),
    ]
    chart_df = engagement.retention_chart(
        make_activity_calendar(spark, activity), horizons=[1, 365]
    )
    assert chart_df.columns[2:] == ["1days", "365days"]
    assert to_sorted_tuples(chart_df)[0] == ("2023-05", 3, 33.33, 100.0)


def test_active_users_are_counted_by_calendar_week_and_month(spark):
    activity = {
        1: ["2023-04-30", "2023-05-01", "2023-05-07"],
        2: ["2023-05-07", "2023-05-08"],
    }
    counts_df = engagement.count_active_users(
        make_activity_calendar(spark, activity)
    ).filter("grain != 'day'")
    assert to_sorted_tuples(counts_df) == [
        ("month", parse_date("2023-04-01"), 1),
        ("month", parse_date("2023-05-01"), 2),
        ("week", parse_date("2023-04-24"), 1),
        ("week", parse_date("2023-05-01"), 2),
        ("week", parse_date("2023-05-08"), 1),
    ]


def test_payments_are_deduplicated_only_when_requested(spark, odd):
    payments_df = load_table(spark, odd, schemas.PAYMENTS).filter("user_id = 1")
    day = parse_date("2023-06-01")
    assert to_sorted_tuples(sales.daily_sales(payments_df)) == [(day, 3108, 4, 0, 0, 0)]
    assert to_sorted_tuples(
        sales.daily_sales(payments_df, ["heart.777"], dedupe=True)
    ) == [(day, 1554, 2)]


@pytest.mark.parametrize("source", ["medium", "odd", "empty"], indirect=True)
def test_approx_active_users_are_within_tolerance_for_every_period(spark, source):
    exact = to_sorted_tuples(run_sql(source, build_statement("active_user_marts")))
    estimated = to_sorted_tuples(jobs.approx_active_users(spark, source))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.03
    )


class TestRefresh:
    @pytest.fixture
    def places(self, tmp_path):
        return str(tmp_path / "marts"), str(tmp_path / "tables")

    @pytest.fixture
    def spy(self, monkeypatch):
        """Patch a ``Mart`` method to count calls per mart and optionally fail the first N calls."""

        def patch_method(method_name, failure_counts=None):
            original = getattr(Mart, method_name)
            call_counts = Counter()

            def wrapper(mart, *args):
                call_counts[mart.name] += 1
                if call_counts[mart.name] <= (failure_counts or {}).get(mart.name, 0):
                    raise OSError("storage is unavailable")
                original(mart, *args)

            monkeypatch.setattr(Mart, method_name, wrapper)
            return call_counts

        return patch_method

    def test_marts_are_single_sorted_files_with_headers(self, spark, odd, places):
        jobs.dashboard_refresh(spark, odd, *places)
        (wau_path,) = Path(places[0], "wau.csv").glob("*.csv")
        header, *lines = wau_path.read_text().splitlines()
        assert header == "week,WAU" and lines == sorted(lines)
        (chart_path,) = Path(places[0], "retention_chart.csv").glob("*.csv")
        assert "2024-03,1,,,,,," in chart_path.read_text().splitlines()
        reject_counts_df = JobOutput(spark, f"{places[0]}/rejects").read(
            "attendance_counts"
        )
        assert to_sorted_tuples(reject_counts_df) == [
            ("bad_date", 1, 5),
            ("bad_list", 5, 0),
            ("missing", 1, 0),
        ]

    def test_rerun_leaves_no_stale_rows(self, spark, small, odd, places):
        jobs.dashboard_refresh(spark, small, *places)
        status_df = jobs.dashboard_refresh(spark, odd, *places)
        assert_same_rows(status_df, run_sql(odd, build_statement("published_tables")))

    def test_restart_publishes_without_rebuilding(self, spark, odd, places, spy):
        write_calls = spy("write")
        publish_calls = spy("publish")
        jobs.dashboard_restart_drill(spark, odd, *places)
        assert list(write_calls.values()) == list(publish_calls.values()) == [1] * 5
        jobs.dashboard_refresh(spark, odd, *places)
        assert list(write_calls.values()) == [2] * 5

    def test_restart_after_midnight_does_not_rebuild(
        self, spark, odd, places, spy, monkeypatch
    ):
        class NextDayDate(datetime.date):
            @classmethod
            def today(cls):
                return super().today() + datetime.timedelta(days=1)

        write_calls = spy("write")
        MartRefresh(spark, odd, *places, ["daily_sales"]).build()
        monkeypatch.setattr(datetime, "date", NextDayDate)
        MartRefresh(spark, odd, *places, ["daily_sales"]).run()
        assert list(write_calls.values()) == [1]

    def test_restart_rebuilds_when_input_changes(self, spark, places, tmp_path):
        tables = {schemas.PAYMENTS: [(1, 1, "heart.200", "web", at("2023-06-01"))]}
        MartRefresh(
            spark, write_tables(tmp_path, tables), *places, ["daily_sales"]
        ).build()
        mart_df = jobs.daily_sales_mart(spark, write_tables(tmp_path, tables), *places)
        assert mart_df.first().daily_revenue == 400

    def test_incomplete_mart_is_rebuilt_instead_of_published(self, spark, odd, places):
        MartRefresh(spark, odd, *places).build()
        create_small_dataframe(spark, [], WAU.schema).write.csv(
            f"{places[0]}/wau.csv", mode="overwrite"
        )
        with pytest.raises(IncompleteMartError):
            WAU.publish(spark, *places)
        status_df = jobs.dashboard_refresh(spark, odd, *places)
        assert_same_rows(status_df, run_sql(odd, build_statement("published_tables")))

    def test_failed_task_is_retried_three_times(self, spark, odd, places, spy):
        write_calls = spy("write", {"retention_chart": 3})
        publish_calls = spy("publish", {"dau": 3})
        status_df = MartRefresh(spark, odd, *places, retry_delay=0).run().status()
        assert write_calls["retention_chart"] == publish_calls["dau"] == 4
        assert_same_rows(status_df, run_sql(odd, build_statement("published_tables")))

    def test_missing_column_fails_only_dependent_jobs(
        self, spark, odd, places, tmp_path
    ):
        tables = read_tables(odd) | {schemas.POINTS: pa.table({"id": [1]})}
        for name, table in tables.items():
            add_parquet_file(tmp_path / "source", name, table)
        refresh = MartRefresh(spark, str(tmp_path / "source"), *places, retry_delay=0)
        with pytest.raises(RefreshError, match="lacks required columns") as exc_info:
            refresh.run()
        assert set(exc_info.value.failures) == {"build-active_users", "build-retention"}
        assert not Path(places[0], "dau.csv").exists()
        expected = run_sql(odd, build_statement("daily_sales_mart"))
        assert_same_rows(refresh.published(DAILY_SALES), expected)

    def test_single_job_can_be_published_to_catalog(self, spark, small, odd, places):
        for source in (small, odd):
            status_df = jobs.dashboard_refresh(
                spark, source, *places, "default", only="daily_sales"
            )
            assert status_df.count() == 1
            expected = run_sql(source, build_statement("daily_sales_mart"))
            assert_same_rows(spark.table("default.daily_heart_metrics"), expected)
