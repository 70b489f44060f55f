"""Tests for versioned tables: merges, segment pruning, failed writes and write conflicts."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, raise_error, when

from tests.support import collect_rows
from waybill.settings import SettingsError
from waybill.sources import table as table_module
from waybill.sources.table import VersionedTable
from waybill.workspace import materialize, get_shared_root


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, f"{tmp_path}/a table", ["id"], {"id": expr("id div 10")}
    )


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "id int, value string")


def test_upsert_inserts_overwrites_with_null_and_matches_null_keys(table, rows):
    table.upsert(rows((1, "a"), (2, "b"), (None, "c")))
    table.upsert(rows((2, None), (None, "d"), (30, "e")))
    assert collect_rows(table.read()) == [(None, "d"), (1, "a"), (2, None), (30, "e")]


def test_merge_rewrites_only_affected_segments(table, rows):
    table.upsert(rows((1, "a"), (11, "b"), (21, "c")))
    snapshot_df = table.read()
    table.upsert(rows((22, "d")))
    assert len(set(snapshot_df.inputFiles()) & set(table.read().inputFiles())) == 2
    assert collect_rows(table.read(near=rows((29, None)))) == [(21, "c"), (22, "d")]
    assert snapshot_df.count() == 3


def test_new_keys_are_appended_until_segment_write_limit(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_WRITES_PER_SEGMENT", 2)
    segment_expr = expr("id div 10")
    table = VersionedTable(
        spark, str(tmp_path), ["id"], {"id": segment_expr}, mostly_new_keys=True
    )

    def upsert_and_count_retained_files(*values):
        files_before = set(table.read().inputFiles())
        table.upsert(rows(*values))
        return len(files_before & set(table.read().inputFiles()))

    table.upsert(rows((1, "a"), (11, "b")))
    assert upsert_and_count_retained_files((2, "new"), (11, "changed")) == 1
    assert upsert_and_count_retained_files((12, "new")) == 3
    assert upsert_and_count_retained_files((3, "new")) == 2
    assert collect_rows(table.read()) == [
        (1, "a"),
        (2, "new"),
        (3, "new"),
        (11, "changed"),
        (12, "new"),
    ]


def test_upsert_changed_rewrites_only_folders_with_changed_rows(spark, tmp_path, rows):
    table = VersionedTable(
        spark, str(tmp_path), ["id"], {"id": expr("id div 10")}, "id"
    )
    table.upsert_changed(rows((1, "a"), (2, None), (None, "b")), ["value"])
    files_before = set(table.read().inputFiles())
    table.upsert_changed(rows((2, None), (None, "b"), (3, "c"), (4, "d")), ["value"])
    table.upsert_changed(rows((1, "a"), (3, "changed"), (4, "d")), ["value"])
    assert files_before < set(table.read().inputFiles())
    assert collect_rows(table.read()) == [
        (None, "b"),
        (1, "a"),
        (2, None),
        (3, "changed"),
        (4, "d"),
    ]


def test_compaction_skips_large_folders(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_WRITES_PER_SEGMENT", 3)
    table = VersionedTable(spark, str(tmp_path))
    table.replace(
        spark.range(20_000)
        .selectExpr("int(id) id", "md5(string(id)) value")
        .coalesce(1)
    )
    (large_file,) = table.read().inputFiles()
    for _ in range(5):
        table.append(rows((-1, "again")).coalesce(1), lambda df: df.distinct())
    assert (
        large_file in table.read().inputFiles() and len(table.read().inputFiles()) == 2
    )
    assert table.read().count() == 20_001


def test_failed_write_leaves_rows_and_progress_unchanged(table, rows):
    table.upsert(rows((1, "a")), batch=1)
    failing_df = rows((1, "b"), (11, "c")).withColumn(
        "value", when(col("id") == 11, raise_error("disk full")).otherwise(col("value"))
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(failing_df, batch=2)
    assert collect_rows(table.read()) == [(1, "a")]
    assert table.progress() == {"batch": 1}


def test_concurrent_write_conflict_fails_without_data_loss(table, rows):
    table.upsert(rows((1, "a")))

    def simulate_concurrent_write(combined_df):
        table.upsert(rows((2, "other writer")))
        return combined_df

    with pytest.raises(FileExistsError):
        table.merge(rows((3, "too late")), simulate_concurrent_write)
    assert collect_rows(table.read()) == [(1, "a"), (2, "other writer")]


def test_replacing_groups_can_empty_a_segment(table, rows):
    table.upsert(rows((1, "a"), (11, "b")))
    table.replace_groups(rows((11, None)).select("id"), rows())
    assert collect_rows(table.read()) == [(1, "a")]


def test_insert_missing_skips_existing_keys_and_bounds_file_count(
    table, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_WRITES_PER_SEGMENT", 2)
    for version in range(1, 6):
        table.insert_missing(rows((0, f"try {version}"), (version, "new")))
        assert table.version() == version
    assert collect_rows(table.read()) == [
        (0, "try 1"),
        *((n, "new") for n in range(1, 6)),
    ]
    assert len(table.read().inputFiles()) <= 2


def test_superseded_folders_are_listed_but_not_deleted(table, rows):
    table.replace(rows((1, "a")))
    table.replace(rows((2, "b")))
    (old_folder,) = map(Path, table.superseded_folders())
    assert old_folder.is_dir() and old_folder.name not in table.read().inputFiles()[0]


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_materialize_writes_under_shared_root(spark):
    root = get_shared_root(spark).removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
