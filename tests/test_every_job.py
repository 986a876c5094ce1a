"""Tests for requirements shared by all jobs: handling minimal input and running from the CLI."""

import inspect

import pytest

from cohortsmith import cli
from cohortsmith.plans.features import jobs as features
from cohortsmith.plans.profiling import jobs as profiling
from tests import odd_rows
from tests.support import assert_same_rows, write_tables

JOBS_WITH_CUSTOM_INPUT = {
    "load_csv_exports",
    "incremental_active_users",
    "incremental_user_cohorts",
}


def has_nan(value):
    return any(map(has_nan, value)) if isinstance(value, list) else value != value


def test_cli_passes_options_to_job(spark, odd, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        ["vote_activity", "--source", odd, "--vote-limit", "2", "--save", output_path]
    )
    assert_same_rows(
        spark.read.parquet(output_path),
        features.vote_activity(spark, odd, vote_limit=2),
    )


def test_cli_parses_list_arguments():
    argv = "segment_ppf --source raw --ks 2 5 --weights 1 0.5 0".split()
    options = cli.build_parser().parse_args(argv)
    assert (options.ks, options.weights) == ([2, 5], [1, 0.5, 0])


def test_analysis_jobs_can_read_stored_feature_tables(spark, odd, tmp_path):
    features.ptf_features(spark, odd, str(tmp_path))
    features.behaviour_features(spark, odd, str(tmp_path))
    for job in (features.robust_scale, profiling.feature_summary):
        assert_same_rows(
            job(spark, "no raw tables", features=str(tmp_path)), job(spark, odd)
        )


def test_stored_feature_table_is_ignored_by_default(spark, odd, alike, tmp_path):
    source = write_tables(tmp_path, odd_rows.TABLES)
    features.ptf_features(spark, alike, source)
    assert_same_rows(
        features.robust_scale(spark, source), features.robust_scale(spark, odd)
    )


def test_model_preset_defaults_to_full():
    job_params = (
        inspect.signature(job).parameters for job in cli.discover_jobs().values()
    )
    assert {
        params["preset"].default for params in job_params if "preset" in params
    } == {"full"}


def test_cli_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())
