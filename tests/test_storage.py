from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from deedflow.sources.scratch import Scratch, get_checkpoint_dir
from deedflow.sources.versioned import VersionedTable


@pytest.fixture
def new_table(spark, tmp_path):
    return lambda name: VersionedTable(
        spark, str(tmp_path / name), StructType.fromDDL("id BIGINT")
    )


def ids(df):
    return sorted(row.id for row in df.collect())


def test_overwriting_table_from_itself_preserves_open_snapshot(spark, new_table):
    table = new_table("a b%")
    assert ids(table.read()) == []
    table.replace(spark.range(3), step="first", kept=True)
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"), step="second")
    assert (ids(snapshot_df), ids(new_table("a b%").read())) == (
        [0, 1, 2],
        [10, 11, 12],
    )
    assert table.current().notes == {"step": "second", "kept": True}


def test_failed_write_preserves_previous_version(spark, new_table):
    table = new_table("t")
    table.replace(spark.range(2), step="first")
    failing_col = when(col("id") == 99, raise_error("disk full")).otherwise(col("id"))
    with pytest.raises(Exception, match="disk full"):
        table.replace(spark.range(100).select(failing_col.alias("id")), step="second")
    assert (ids(table.read()), table.current().notes) == ([0, 1], {"step": "first"})


def test_backup_restores_table_after_append_and_truncate(spark, new_table):
    table = new_table("t")
    backup = new_table("backup")
    table.replace(spark.range(2), step="first")
    backup.copy_from(table)
    version = table.current()
    table.append(spark.range(5, 7))
    assert (ids(table.read()), ids(table.read_appended_since(version))) == (
        [0, 1, 5, 6],
        [5, 6],
    )
    table.truncate()
    assert (ids(table.read()), table.current().notes) == ([], {})
    table.copy_from(backup)
    assert (ids(table.read()), table.current().notes) == ([0, 1], {"step": "first"})


def test_files_per_partition_depend_on_size_not_task_count(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    df = spark.range(0, 100_000, 1, 8).selectExpr(
        "id", "int(least(id % 1000, 2)) AS year"
    )
    table = VersionedTable(spark, str(tmp_path), df.schema, partition_by="year")
    table.replace(df)
    file_counts = Counter(Path(uri).parent.name for uri in table.read().inputFiles())
    assert file_counts["year=0"] == file_counts["year=1"] == 1 < file_counts["year=2"]
    assert ids(table.read()) == list(range(100_000))


def test_write_fails_on_concurrent_commit(spark, new_table, monkeypatch):
    slow_writer = new_table("t")
    fast_writer = new_table("t")

    def stage_with_concurrent_commit(df):
        fast_writer.replace(spark.range(1))
        return fast_writer.stage(df)

    monkeypatch.setattr(slow_writer, "stage", stage_with_concurrent_commit)
    with pytest.raises(FileExistsError):
        slow_writer.replace(spark.range(5))
    assert ids(slow_writer.read()) == [0]


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    other_df = Scratch(spark).store(spark.range(1))
    with Scratch(spark) as scratch:
        assert ids(scratch.store(spark.range(2))) == [0, 1]
    scratch_dir = Path(scratch.location.removeprefix("file:"))
    assert scratch_dir.parent == Path(get_checkpoint_dir(spark).removeprefix("file:"))
    assert not scratch_dir.exists()
    assert ids(other_df) == [0]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
