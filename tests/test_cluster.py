"""Test cluster behavior not visible in results: pruning, pushdown, shuffles and executor loss."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from dockflow.jobs import JOBS
from dockflow.operators import components, itemsets
from dockflow.plans.performance.sql import DURATION_OUTLIERS
from tests.support import assert_results_equal, get_physical_plan, run_sql


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("scan_frequency_histogram", ["rec_load_id"]),
        ("approx_frequent_products", ["prod_id"]),
        ("duration_band_counts", ["scan_id", "rec_load_id", "coll_date_time"]),
    ],
)
def test_reads_use_column_pruning_and_predicate_pushdown(
    spark, small_tables, name, columns
):
    plan = get_physical_plan(JOBS[name](spark, small_tables))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == columns
    assert "PushedFilters: [IsNotNull(" in plan


def test_scan_durations_uses_one_shuffle_that_splits_large_loads(spark, small_tables):
    plan = get_physical_plan(JOBS["scan_durations"](spark, small_tables))
    (shuffle,) = re.findall(r"Exchange .*", plan)
    assert "rec_load_id" in shuffle and "_slice" in shuffle


def test_result_survives_shuffle_file_loss_and_leaves_no_cached_rdds(spark, odd_tables):
    java_context = spark.sparkContext._jsc
    cached_before = set(java_context.getPersistentRDDs())
    outliers_df = JOBS["duration_outliers"](spark, odd_tables)
    outliers_df.collect()
    assert set(java_context.getPersistentRDDs()) <= cached_before
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_results_equal(outliers_df, run_sql(DURATION_OUTLIERS, odd_tables))


def test_task_functions_unpickle_without_dockflow_installed(tmp_path):
    pickled_functions = cloudpickle.dumps(
        [components._contract_chunks, itemsets._count_extensions]
    )
    script = "import pickle, sys; sys.modules['dockflow'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_functions,
        cwd=tmp_path,
        check=True,
    )
