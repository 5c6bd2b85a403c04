"""Test versioned table storage and the scratch folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from storylink import scratch
from storylink.sources import tables
from storylink.sources.files import Folder
from storylink.sources.tables import Table
from tests.support import day, make_df, collect_sorted_rows

SCHEMA = "id bigint, day date"
FIRST = day("2015-08-01")
SECOND = day("2015-08-02")


@pytest.fixture
def table(spark, tmp_path):
    stored_table = Table.open_or_create(spark, str(tmp_path), SCHEMA, "day", ["id"])
    stored_table.replace(make_df(spark, SCHEMA, [(1, FIRST), (2, SECOND), (3, None)]))
    return stored_table


def test_read_prunes_unselected_partitions(table):
    pruned_df = table.read(table.partitions_between(SECOND))
    assert collect_sorted_rows(pruned_df) == [(2, SECOND)]
    assert all("day=2015-08-02" in path for path in pruned_df.inputFiles())
    assert collect_sorted_rows(table.read([None, day("2020-01-01")])) == [(3, None)]


def test_replace_with_empty_dataframe_clears_partition(spark, table):
    table.replace(make_df(spark, SCHEMA, []), [FIRST])
    assert collect_sorted_rows(Table.open(spark, table.path).read()) == [
        (2, SECOND),
        (3, None),
    ]


def test_upsert_moves_row_without_rewriting_other_partitions(spark, table):
    original_files = table.read([None]).inputFiles()
    table.upsert(
        make_df(spark, SCHEMA, [(1, SECOND)]),
        ["id"],
        make_df(spark, SCHEMA, [(1, FIRST)]),
    )
    assert collect_sorted_rows(table.read()) == [(1, SECOND), (2, SECOND), (3, None)]
    assert table.read([None]).inputFiles() == original_files


def test_failed_write_leaves_data_and_metadata_unchanged(spark, table):
    failing_df = table.read().withColumn(
        "id", F.raise_error(F.lit("stopped")).cast("long")
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df, notes={"done": True})
    reopened = Table.open(spark, table.path)
    assert len(collect_sorted_rows(reopened.read())) == 3 and not reopened.notes


def test_reads_use_snapshot_isolation(spark, table):
    snapshot = table.read()
    table.replace(make_df(spark, SCHEMA, [(9, FIRST)]))
    assert len(collect_sorted_rows(snapshot)) == 3
    unused_paths = table.unused_paths()
    assert [
        sum(subdir in path for path in unused_paths)
        for subdir in ("/data/", "/versions/")
    ] == [3, 2]
    assert not any(
        path in active_file
        for path in unused_paths
        for active_file in table.read().inputFiles()
    )


def test_concurrent_write_is_rejected(spark, table):
    concurrent_writer = Table.open(spark, table.path)
    table.append(make_df(spark, SCHEMA, [(4, FIRST)]))
    with pytest.raises(FileExistsError):
        concurrent_writer.append(make_df(spark, SCHEMA, [(5, FIRST)]))


def test_repeated_appends_trigger_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PIECES", 3)
    for row_id in range(10, 16):
        table.append(make_df(spark, SCHEMA, [(row_id, FIRST)]))
    assert len(collect_sorted_rows(table.read([FIRST]))) == 7
    assert len(table.read([FIRST]).inputFiles()) <= 3


def test_open_raises_on_missing_table_or_schema_mismatch(spark, table):
    with pytest.raises(FileNotFoundError):
        Table.open(spark, f"{table.path}/nowhere")
    with pytest.raises(ValueError):
        Table.open_or_create(spark, table.path, "name string, day date", "day")


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_staging_cleans_up_only_its_own_folder(spark):
    scratch.materialize(spark.range(3), "kept")
    shared_folder = Path(scratch.shared_folder(spark))
    original_paths = set(shared_folder.iterdir())
    with scratch.staged(spark, spark.range(3)) as staged_df:
        assert staged_df.count() == 3
    assert set(shared_folder.iterdir()) == original_paths


def make_stub_session(master: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_checkpoint_dir_is_required_outside_local_mode():
    assert Path(scratch.shared_folder(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_stub_session("yarn"))


def test_folder_lists_names_with_special_characters(spark, tmp_path):
    names = sorted(["a,b", "{c}", "d e%20", "é,", "1.json", "2.json"])
    folder = Folder(spark, str(tmp_path / "x,[y]"))
    folder.create()
    assert (folder.names(), folder.last_name("*.json")) == ([], None)
    for name in [*names, "_hidden"]:
        folder.write_text(name, "")
    assert (folder.names(), folder.last_name("*.json")) == (names, "2.json")
