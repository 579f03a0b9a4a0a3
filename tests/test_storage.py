"""Test crash-safe writes to plain Parquet folders and scratch space on shared storage."""

import random
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dockflow.storage import upserts
from dockflow.storage.outputs import superseded_folders
from dockflow.storage.scratch import materialize, scratch_scope, create_scratch_folder
from dockflow.storage.snapshots import write_snapshot
from dockflow.storage.tables import PartitionedTable, Table, read_stored_table
from dockflow.storage.upserts import BUCKETS_SETTING, UpsertTable
from tests.support import (
    inject_column_failure,
    get_physical_plan,
    to_sorted_rows,
    settings,
    stopping_at_rename,
    written_plans,
)


def read_folder_contents(folder: str, pattern: str = "*.parquet") -> dict[Path, bytes]:
    return {
        file.relative_to(folder): file.read_bytes()
        for file in Path(folder).glob(pattern)
    }


def test_failed_write_preserves_data_and_leaves_no_orphan_files(spark, target):
    Table(spark, target).replace(spark.range(2))
    before = sorted(Path(target).iterdir())
    with pytest.raises(Exception, match="made-up failure"):
        Table(spark, target).replace(
            inject_column_failure(spark.range(5, numPartitions=1), "id")
        )
    assert to_sorted_rows(spark.read.parquet(target)) == [(0,), (1,)]
    assert sorted(Path(target).iterdir()) == before


def test_replace_preserves_unmanaged_files_and_lists_superseded_folders(spark, target):
    Table(spark, target).replace(spark.range(2))
    original_files = read_folder_contents(target)
    Table(spark, target).replace(spark.range(5, 6))
    assert (
        to_sorted_rows(spark.read.parquet(target))
        == to_sorted_rows(pq.read_table(target))
        == [(5,)]
    )
    Path(target, "part-of-mine.parquet").write_text("not the library's")
    assert to_sorted_rows(Table(spark, target).replace(spark.range(7, 8)).read()) == [
        (7,)
    ]
    assert Path(target, "part-of-mine.parquet").read_text() == "not the library's"
    assert read_folder_contents(superseded_folders(spark, target)[0]) == original_files


# A commit renames its marker, two old files and their manifest, and two new files and their manifest.
@pytest.mark.parametrize("rename", range(1, 8))
def test_commit_recovers_without_duplicates_after_crash_at_any_rename(
    spark, target, rename
):
    old_df = spark.range(2, numPartitions=2)
    new_df = spark.range(1, 3, numPartitions=2)
    Table(spark, target).replace(old_df, {"rows": "old"})
    with stopping_at_rename(rename):
        Table(spark, target).replace(new_df, {"rows": "new"})
    rows_after_crash = to_sorted_rows(spark.read.schema("id bigint").parquet(target))
    assert rows_after_crash in ([(0,), (1,)], [(1,)], [], [(1,), (2,)])
    if rename > 1:
        with pytest.raises(RuntimeError, match="being replaced"):
            read_stored_table(spark, target)
    assert Table(spark, target).notes == {"rows": "new" if rename > 1 else "old"}
    assert to_sorted_rows(spark.read.parquet(target)) == to_sorted_rows(
        new_df if rename > 1 else old_df
    )


def test_snapshot_does_not_overwrite_unmanaged_table(spark, target):
    spark.range(3).write.parquet(f"{target}/numbers.parquet")
    with pytest.raises(FileExistsError, match="not written by"):
        write_snapshot(spark, target, {"numbers": spark.range(1)})
    assert spark.read.parquet(f"{target}/numbers.parquet").count() == 3


def test_table_rejects_legacy_layout(spark, target):
    Path(target, "_versions").mkdir(parents=True)
    with pytest.raises(ValueError, match="new target"):
        Table(spark, target)


def test_table_rejects_concurrent_writer(spark, target):
    first_writer = Table(spark, target)
    second_writer = Table(spark, target)
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(3))
    assert Table(spark, target).read().count() == 1


def test_table_rejects_schema_mismatch_and_read_before_commit(spark, target):
    with pytest.raises(FileNotFoundError):
        Table(spark, target).read()
    table = Table(spark, target).declare("id bigint")
    assert table.read().isEmpty()
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1).toDF("other"))


def test_upserts_and_deletes_match_reference_dict(spark, target):
    rng, expected = random.Random(3), {}
    for step in range(6):
        keys = rng.sample([None, *range(12)], step % 5 * 3)
        changes = {key: rng.choice(["gone", None, "a", "b"]) for key in keys}
        UpsertTable(spark, target, ["key"], sort_by=["value"]).upsert(
            spark.createDataFrame(list(changes.items()), "key int, value string"),
            {"step": step},
            delete_when=F.col("value") == "gone",
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value != "gone"
        }
        reopened = UpsertTable(spark, target, ["key"])
        assert sorted(to_sorted_rows(reopened.read()), key=str) == sorted(
            expected.items(), key=str
        )
        assert reopened.stored.notes["step"] == step
    assert to_sorted_rows(spark.read.parquet(target).drop("bucket")) == to_sorted_rows(
        reopened.read()
    )
    assert "Exchange" not in get_physical_plan(reopened.read())


def test_upsert_rewrites_only_affected_partitions(spark, target):
    spark.conf.set(BUCKETS_SETTING, "5")
    try:
        UpsertTable(spark, target, ["id"]).replace(
            spark.range(100).withColumn("n", F.lit(0))
        )
    finally:
        spark.conf.unset(BUCKETS_SETTING)
    before = read_folder_contents(target, "bucket=*/*.parquet")
    table = UpsertTable(spark, target, ["id"]).upsert(
        spark.range(1).withColumn("n", F.lit(1))
    )
    after = read_folder_contents(target, "bucket=*/*.parquet")
    assert len(before) == len(after) == 5 and len(before.items() & after.items()) == 4
    assert to_sorted_rows(table.read()) == [(key, int(key == 0)) for key in range(100)]


def upsert_versions(spark, target: str, *records: tuple) -> UpsertTable:
    changes_df = spark.createDataFrame(
        list(records), "key int, version int, value string"
    )
    table = UpsertTable(spark, target, ["key"], bucket=F.zeroifnull("key"))
    return table.upsert(
        changes_df, newest_by="version", delete_when=F.col("value") == "gone"
    )


def test_replayed_and_stale_records_do_not_rewrite_partitions(spark, target):
    records = [(None, 5, "a"), (1, 5, "b"), (2, 5, "c")]
    upsert_versions(spark, target, *records)
    before = read_folder_contents(target, "bucket=*/*.parquet")
    upsert_versions(spark, target, *records, (1, 4, "older"), (2, None, "oldest"))
    assert read_folder_contents(target, "bucket=*/*.parquet") == before
    table = upsert_versions(spark, target, *records, (1, 6, "newer"), (1, 7, None))
    assert (
        len(before.items() & read_folder_contents(target, "bucket=*/*.parquet").items())
        == 2
    )
    assert sorted(to_sorted_rows(table.read()), key=str) == [
        (1, 7, None),
        (2, 5, "c"),
        (None, 5, "a"),
    ]


def test_delete_applies_only_when_it_is_latest_version(spark, target):
    upsert_versions(spark, target, (1, 5, "a"), (2, 5, "b"), (3, 5, "c"))
    changes = [(1, 6, "gone"), (2, 4, "gone"), (3, 6, "gone"), (3, 7, "back")]
    assert to_sorted_rows(upsert_versions(spark, target, *changes).read()) == [
        (2, 5, "b"),
        (3, 7, "back"),
    ]


def test_null_version_record_is_kept_until_versioned_record_arrives(spark, target):
    assert to_sorted_rows(upsert_versions(spark, target, (1, None, "a")).read()) == [
        (1, None, "a")
    ]
    assert to_sorted_rows(upsert_versions(spark, target, (1, -9, "b")).read()) == [
        (1, -9, "b")
    ]


def test_append_adds_rows_and_persists_commit_metadata(spark, target):
    for step in range(3):
        Table(spark, target).append(spark.range(step, step + 1), {"step": step})
    assert Table(spark, target).notes == {"step": 2}
    assert to_sorted_rows(spark.read.parquet(target)) == to_sorted_rows(spark.range(3))


def test_replace_partitions_overwrites_only_specified_partitions(spark, target):
    def make_daily_df(text: str, num_days: int):
        return spark.range(num_days).select(
            F.col("id").alias("day"), F.lit(text).alias("text")
        )

    table = PartitionedTable(spark, target, "day").replace(make_daily_df("old", 4))
    table.replace_partitions(make_daily_df("new", 3), [1, 2, 3])
    table.replace_partitions(make_daily_df("newest", 3), [2])
    assert to_sorted_rows(table.read()) == [(0, "old"), (1, "new"), (2, "newest")]
    assert to_sorted_rows(
        spark.read.parquet(target).select("day", "text")
    ) == to_sorted_rows(table.read())


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    unscoped_folder = create_scratch_folder(spark, "outside")
    with scratch_scope():
        scoped_file = materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        assert Path(scoped_file).exists()
    assert (
        not Path(scoped_file).exists()
        and Path(unscoped_folder.removeprefix("file:")).exists()
    )
    assert unscoped_folder.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "step")


def test_writer_cleans_up_only_its_own_superseded_files(spark, target):
    Table(spark, target).replace(spark.range(1))
    original_files = read_folder_contents(target)
    table = Table(spark, target)
    for size in range(4):
        table.replace(spark.range(size))
    (retained_folder,) = superseded_folders(spark, target)
    assert read_folder_contents(retained_folder) == original_files
    assert to_sorted_rows(spark.read.parquet(target)) == to_sorted_rows(spark.range(3))


def test_upsert_shuffles_once_and_splits_skewed_partition(spark, target, monkeypatch):
    monkeypatch.setattr(upserts, "ROWS_PER_SHARE", 20)
    initial_df = spark.range(200).selectExpr("nullif(id div 2, 0) AS key", "0 AS value")
    table = UpsertTable(spark, target, ["key"], bucket=F.lit(0)).replace(initial_df)
    upsert_rows = [(None, 1), (1, 2), (1, 3), (100, 4)]
    changes_df = spark.createDataFrame([*upsert_rows, (2, -1)], "key bigint, value int")
    no_coalesce_config = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_config), written_plans() as plans:
        table.upsert(changes_df, delete_when=F.col("value") < 0)
    expected = upsert_rows + [(key, 0) for key in range(3, 100)] * 2
    assert sorted(to_sorted_rows(table.read()), key=str) == sorted(expected, key=str)
    assert plans[-1].count("Exchange") == 1 and len(table.stored.files) > 2
