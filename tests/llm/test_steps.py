"""Test cluster behavior: broadcast size limits, shuffle cleanup and executor loss."""

import subprocess
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter

from dockflow.llm import kneser_ney, quality_rules, substring_dedup, token_files
from dockflow.llm.queries import benchmark_contamination, repeated_lines
from dockflow.llm.steps import BROADCAST_SETTING, store, materialize_for_join
from tests.llm.corpus import to_multiset
from tests.support import get_physical_plan


def test_broadcasts_only_tables_within_size_threshold(spark, without_broadcasts):
    spark.conf.set(BROADCAST_SETTING, "2000")
    for size, should_broadcast in ((100, True), (200, False)):
        joined_df = spark.range(1000).join(
            materialize_for_join(spark.range(size)), "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == should_broadcast


def test_store_cleans_up_shuffles_and_survives_executor_loss(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    conf_before = spark.conf.getAll
    n_shuffles_before = tracker.shuffleStatuses().size()
    stored_df = store(spark.range(100).selectExpr("id % 3").distinct())
    assert (
        tracker.shuffleStatuses().size() <= n_shuffles_before
        and spark.conf.getAll == conf_before
    )
    tracker.removeOutputsOnExecutor(spark_env.executorId())
    assert to_multiset(stored_df) == to_multiset([(0,), (1,), (2,)])


def test_decontamination_and_line_dedup_use_no_python_udfs(
    spark, small_tables, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    for query in (benchmark_contamination, repeated_lines):
        plans.append(get_physical_plan(query(spark, small_tables)))
    assert not any(
        operator in plan for plan in plans for operator in ("Python", "Arrow", "Pandas")
    )


def test_task_functions_unpickle_without_dockflow_installed(tmp_path):
    functions = [
        kneser_ney._score,
        quality_rules._compute_batch_metrics,
        substring_dedup._AnchorRuns,
        token_files._write_file,
    ]
    script = "import pickle, sys; sys.modules['dockflow'] = None; pickle.load(sys.stdin.buffer)"
    command = [sys.executable, "-c", script]
    subprocess.run(
        command, input=cloudpickle.dumps(functions), cwd=tmp_path, check=True
    )
