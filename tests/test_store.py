"""Test that table writes are atomic and that intermediate results stay in the shared checkpoint directory."""

from __future__ import annotations

import string
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr

from tests.comparing import assert_same_rows
from tillroll.sources.scratch import (
    CHECKPOINT_SETTING,
    Workspace,
    materialize,
    materialized_briefly,
)
from tillroll.sources.store import (
    BatchTable,
    KeyedTable,
    PartitionedTable,
    StoredTable,
    list_current_folders,
    list_superseded_folders,
    write_current,
)

SCHEMA = "key string, value int"


@pytest.fixture
def frame(spark):
    return lambda **values: spark.createDataFrame(list(values.items()), SCHEMA)


def make_failing_df(spark):
    """Build a DataFrame whose last task fails after the other tasks have written their partitions."""
    value_expr = "int(IF(id = 3, raise_error('executor lost'), id)) AS value"
    return spark.range(0, 4, 1, 4).selectExpr("'a' AS key", value_expr)


def test_failed_write_preserves_previous_table_version(spark, frame, tmp_path):
    table = StoredTable(spark, str(tmp_path / "odd [name]*"), "table")
    table.replace(frame(a=1))
    with pytest.raises(SparkRuntimeException, match="executor lost"):
        table.replace(make_failing_df(spark))
    assert_same_rows(table.read().collect(), [("a", 1)])
    assert list_superseded_folders(spark, table.location) == []

    table.replace(frame(b=2))
    assert_same_rows(table.read().collect(), [("b", 2)])
    assert [
        Path(folder).name for folder in list_superseded_folders(spark, table.location)
    ] == ["v00000001", "v00000002"]


def test_missing_table_reads_as_empty_with_schema_and_raises_without(spark, tmp_path):
    assert StoredTable(spark, str(tmp_path), "table", SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path), "table").read()


def test_batch_append_is_idempotent(spark, frame, tmp_path):
    table = BatchTable(spark, str(tmp_path), "table", SCHEMA)
    for batch_id in (1, 11, 1):
        table.append(frame(a=batch_id), batch_id)
    assert_same_rows(table.read().collect(), [("a", 1), ("a", 11)])


def test_tiered_compaction_keeps_appends_idempotent_after_restart(
    spark, frame, tmp_path
):
    for batch_ids in (range(6), range(3, 11)):
        table = BatchTable(spark, str(tmp_path), "table", SCHEMA, merge_every=2)
        for batch_id in batch_ids:
            table.append(frame(a=batch_id), batch_id)
    batch_labels = [
        Path(folder).name.split("-")[1]
        for folder in list_current_folders(spark, table.location)
    ]
    assert batch_labels == ["batch0to7", "batch8to9", "batch10"]
    assert_same_rows(
        StoredTable(spark, str(tmp_path), "table").read().collect(),
        [("a", n) for n in range(11)],
    )


def test_current_folder_contains_only_last_successful_write(spark, frame, tmp_path):
    for value in (1, 2):
        write_current(spark, frame(a=value).write.format("parquet"), str(tmp_path))
    with pytest.raises(SparkRuntimeException, match="executor lost"):
        write_current(
            spark, make_failing_df(spark).write.format("parquet"), str(tmp_path)
        )
    assert spark.read.parquet(str(tmp_path / "current")).collect() == [("a", 2)]
    assert spark.read.option("recursiveFileLookup", True).parquet(
        str(tmp_path)
    ).collect() == [("a", 2)]
    assert [
        Path(folder).name for folder in list_superseded_folders(spark, str(tmp_path))
    ] == ["v00000001-replaced"]


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(
    spark, frame, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), "table", "key", SCHEMA, max_patches=3)
    expected = {}
    for version, keys in enumerate(["ab", "bc", "b", "d", "ab", ""]):
        updates = dict.fromkeys(keys, version)
        expected |= updates
        table.upsert(frame(**updates))
        assert_same_rows(table.read().collect(), expected.items())
    assert len(list_superseded_folders(spark, table.location)) == 4


def test_replace_overwrites_only_specified_partitions(spark, frame, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "table", ["key"], SCHEMA)
    unchanged_rows = dict.fromkeys(["", "~", string.punctuation, " é\n😀"], 1)
    initial_rows = {"a": 1, "b": 1, **unchanged_rows}
    table.replace([[key] for key in initial_rows], frame(**initial_rows))
    table.replace([["a"], ["b"]], frame(a=2))
    with pytest.raises(SparkRuntimeException, match="executor lost"):
        table.replace([["a"]], make_failing_df(spark))
    assert_same_rows(table.read().collect(), [("a", 2), *unchanged_rows.items()])
    assert_same_rows(
        table.read([key] for key in unchanged_rows).collect(), unchanged_rows.items()
    )

    table.empty([["a"], ["b"]])
    assert_same_rows(table.read().collect(), unchanged_rows.items())
    superseded = [
        Path(folder).name for folder in list_superseded_folders(spark, table.location)
    ]
    assert superseded == ["v00000002-parts", "v00000003-parts"]


def patch_checkpoint_dir(spark, monkeypatch, path: str | None) -> None:
    """Patch spark.conf.get to override the checkpoint directory, which cannot be changed on a running session."""
    conf_get = spark.conf.get
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *args: path if key == CHECKPOINT_SETTING else conf_get(key, *args),
    )


def test_materialize_writes_to_configured_checkpoint_dir(
    spark, frame, tmp_path, monkeypatch
):
    patch_checkpoint_dir(spark, monkeypatch, str(tmp_path))
    assert {
        Path(urlparse(uri).path).parents[2]
        for uri in materialize(frame(a=1)).inputFiles()
    } == {tmp_path}


def test_materialize_raises_on_cluster_without_checkpoint_dir(
    spark, frame, monkeypatch
):
    patch_checkpoint_dir(spark, monkeypatch, None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        materialize(frame(a=1))


def test_temporary_materialization_cleans_up_only_its_own_folder(spark, frame):
    retained_df = materialize(frame(a=1))
    with materialized_briefly(spark, frame(b=2)) as temp_df:
        temp_file = Path(urlparse(temp_df.inputFiles()[0]).path)
        assert temp_file.exists()
    assert not temp_file.parent.parent.exists()
    assert_same_rows(retained_df.collect(), [("a", 1)])


def test_workspace_cleans_up_intermediates_unless_ownership_is_transferred(
    spark, frame
):
    with Workspace(spark) as workspace:
        materialized_dfs = [workspace.keep(frame(a=value)) for value in range(3)]
        folders = [
            Path(urlparse(df.inputFiles()[0]).path).parent for df in materialized_dfs
        ]
        workspace.release(materialized_dfs[0])
        assert [folder.exists() for folder in folders] == [False, True, True]
        workspace.hand_over(materialized_dfs[2])
    assert [folder.exists() for folder in folders] == [False, False, True]


def test_materialized_df_survives_loss_of_shuffle_output_and_cached_blocks(spark):
    materialized_df = materialize(spark.range(100).groupBy(expr("id DIV 50")).count())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(materialized_df.collect(), [(0, 50), (1, 50)])
