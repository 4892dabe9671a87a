"""Tests for batch tables, keyed tables, topics and the workspace."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from logweir.folders import RETIRED_MARKER, sanitize_name
from logweir.sinks.batch_table import BatchTable
from logweir.streaming.profiles import read_current_profiles, start_profile_table
from logweir.workspace import Workspace, await_queries
from tests.support import FileStreamSource, assert_df_rows_equal, record


def ids(df):
    return sorted(row.id for row in df.collect())


def test_batch_writes_are_idempotent_and_earlier_versions_stay_readable(
    spark, workspace
):
    table = BatchTable(workspace.table_folder("t"), "id bigint")
    assert ids(table.read()) == []
    table.append(spark.range(2), 0)
    table.append(spark.range(2, 3), 1)
    table.append(spark.range(90, 99), 1)
    table.replace(table.read().filter("id > 0"), 2)
    table.append(spark.range(90, 99), 1)
    assert ids(table.read()) == [1, 2]
    assert ids(table.read(before=2)) == [0, 1, 2]
    assert ids(table.read(before=1)) == [0, 1]


def test_failed_write_leaves_table_unchanged(spark, workspace):
    table = BatchTable(workspace.table_folder("t"), "id bigint")
    table.append(spark.range(2))
    with pytest.raises(Exception, match="planned failure"):
        table.replace(
            spark.range(9).filter("assert_true(id < 8, 'planned failure') IS NULL")
        )
    assert ids(table.read()) == [0, 1]
    assert table.batches() == [0]


def test_save_replaces_table_and_retains_data_from_earlier_runs(spark, workspace):
    for row_count in (5, 4, 3):
        df = spark.range(row_count).withColumn("part", lit(row_count))
        saved_df = Workspace(spark, workspace.root.path).save(df, "t", ["part"])
    assert (
        ids(saved_df)
        == ids(spark.read.parquet(workspace.table_folder("t").path))
        == [0, 1, 2]
    )
    retired_paths = Path(workspace.root.path, RETIRED_MARKER).iterdir()
    assert sorted(spark.read.parquet(str(path)).count() for path in retired_paths) == [
        4,
        5,
    ]


def test_out_of_order_update_does_not_overwrite_newer_profile(
    spark, workspace, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "profiles")
    for timestamp, value in (
        (20, '{"user":"a","a.b":1.50}'),
        (10, '{"user":"a","tier":"old"}'),
    ):
        source.send([record(timestamp, value)])
        await_queries(start_profile_table(workspace, source.stream(), ["tier", "a.b"]))
    profiles_df = read_current_profiles(workspace, ["tier", "a.b"])
    assert_df_rows_equal(profiles_df.drop("updated_at"), [("a", None, "1.5")])


def test_sanitize_name_avoids_collisions_and_path_traversal():
    names = [
        "",
        ".",
        "..",
        "../x",
        "a/b",
        "a:b",
        "a*b",
        "_hidden",
        "한글",
        "x" * 500,
        "plain-1.0",
    ]
    dir_names = [sanitize_name(name) for name in names]
    assert len(set(dir_names)) == len(names) and dir_names[-1] == names[-1]
    assert dir_names == [sanitize_name(dir_name) for dir_name in dir_names]
    assert all(dir_name[0].isalnum() and "/" not in dir_name for dir_name in dir_names)


def test_default_workspace_root_is_unique_and_under_checkpoint_dir(spark):
    first_root = Workspace(spark).root.path
    second_root = Workspace(spark).root.path
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_root != second_root and first_root.startswith(checkpoint_dir)


def test_default_workspace_on_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        Workspace(SimpleNamespace(conf={}, sparkContext=cluster_context))
