"""Tests for physical plan properties that determine job performance at scale."""

import re
from types import SimpleNamespace

import pytest

from cohortsmith import runtime
from cohortsmith.cli import discover_jobs
from cohortsmith.operators import engagement, power, sales
from cohortsmith.operators.activity import DASHBOARD_SOURCES
from cohortsmith.operators.classification.splits import find_best_splits
from cohortsmith.plans.inputs import read_behaviour, read_events, read_ptf
from cohortsmith.sources import schemas
from cohortsmith.sources.tables import load_table
from tests.support import with_read_counter

PER_USER_JOBS = """
    user_active_days segment_retention usage_days_ranking fold_assignment stratified_split
    robust_scale quantile_scores box_cox_features pca_projection segment_ppf
""".split()


@pytest.fixture
def plan(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job", [read_ptf, read_behaviour, *map(discover_jobs().get, PER_USER_JOBS)]
)
def test_per_user_jobs_stay_distributed_and_in_jvm(spark, small, plan, job):
    slow_operator_pattern = (
        "SinglePartition|CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow"
    )
    assert not re.findall(slow_operator_pattern, plan(job(spark, small)))


def test_activity_calendar_prunes_columns_and_shuffles_once(spark, small, plan):
    calendar_plan = plan(
        engagement.build_activity_calendar(read_events(spark, small, DASHBOARD_SOURCES))
    )
    assert count_shuffles(calendar_plan) == 1 and "partial_bit_or" in calendar_plan
    assert (
        calendar_plan.count(
            "ReadSchema: struct<user_id:bigint,created_at:timestamp_ntz>"
        )
        == 6
    )


def test_sales_filter_is_pushed_down_to_scan(spark, small, plan):
    sales_plan = plan(sales.daily_sales(load_table(spark, small, schemas.PAYMENTS)))
    assert count_shuffles(sales_plan) == 1
    assert re.search(r"PushedFilters: .*In\(productid", sales_plan)


def test_box_cox_fit_scans_input_once(spark):
    df, rows_read = with_read_counter(spark.range(5).selectExpr("id * id - 1 AS x"))
    power.box_cox(df, ["x"])
    assert rows_read.value == 5


def test_split_search_scans_input_once(spark):
    columns = (
        "int(id % 2) AS node",
        "array(double(id)) AS `values`",
        "int(id > 5) AS class",
    )
    df, rows_read = with_read_counter(
        spark.range(10).selectExpr(*columns, "1 AS weight", "1 AS users")
    )
    splits_by_node = find_best_splits(df, classes=2)
    assert {node: split.threshold for node, (split,) in splits_by_node.items()} == {
        0: 5,
        1: 6,
    }
    assert rows_read.value == 10


def test_lookup_is_broadcast_only_within_row_limit(spark, plan):
    large_df = spark.range(10**9)
    lookup_df = spark.range(10**9).where("id < 1000")
    assert "BroadcastHashJoin" not in plan(
        large_df.join(runtime.broadcast_if_small(lookup_df, 9), "id")
    )
    assert "BroadcastHashJoin" in plan(
        large_df.join(runtime.broadcast_if_small(lookup_df, 1000), "id")
    )


def session_without_checkpoints(master, configured_dir):
    checkpoint_dirs = []
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=sc, conf={runtime.CHECKPOINT_SETTING: configured_dir}
    )


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    configured_session = session_without_checkpoints("yarn", "hdfs:///scratch")
    assert runtime.new_scratch_dir(configured_session, "x").startswith(
        "hdfs:///scratch/x-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(session_without_checkpoints("yarn", None))
