"""Test that writes are atomic, are safe to retry and never delete output from a previous run."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from broadsheet.storage import files
from broadsheet.storage.documents import read_document, write_document
from broadsheet.storage.scratch import IterationCheckpointer, scratch_folder
from broadsheet.storage.versioned import VersionedTable, list_unused_folders
from tests.support import column, make_df

SCHEMA = "part string, n int"


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()), key=repr)


def test_partitions_are_replaced_independently(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["part"])
    assert read_sorted_rows(table) == []
    table.replace(make_df(spark, SCHEMA, [("a", 1), ("b/c", 2), (None, 3)]))
    table.replace_partitions(make_df(spark, SCHEMA, [("a", 4), ("007", 5)]))
    table.merge(make_df(spark, SCHEMA, [("a", 10)]), lambda df: df)
    expected = [("007", 5), ("a", 10), ("a", 4), ("b/c", 2), (None, 3)]
    assert (
        read_sorted_rows(table)
        == read_sorted_rows(VersionedTable(spark, str(tmp_path), SCHEMA, ["part"]))
        == expected
    )


def test_failed_write_preserves_previous_version(
    spark, tmp_path, crash_before_publishing
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_df(spark, SCHEMA, [("a", 1)]), {"batch": 1})
    crash_before_publishing("version=")
    with pytest.raises(OSError):
        table.replace(make_df(spark, SCHEMA, [("a", 2)]), {"batch": 2})
    reopened = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert (read_sorted_rows(reopened), reopened.notes) == ([("a", 1)], {"batch": 1})
    assert len(list(tmp_path.glob("*/*"))) == 1


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer, second_writer = (
        VersionedTable(spark, str(tmp_path), SCHEMA) for _ in range(2)
    )
    first_writer.replace(make_df(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(FileExistsError):
        second_writer.replace(make_df(spark, SCHEMA, [("b", 2)]))


def test_writer_deletes_only_its_own_stale_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), SCHEMA).replace(
        make_df(spark, SCHEMA, [("earlier run", 0)])
    )
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for n in range(4):
        table.replace(make_df(spark, SCHEMA, [("this run", n)]))
    assert sorted(int(path.name[8:]) for path in tmp_path.glob("_versions/*")) == [
        1,
        4,
        5,
    ]
    assert [int(folder[-10:]) for folder in list_unused_folders(spark, table.path)] == [
        1,
        4,
    ]


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, tmp_path):
    for _ in range(2):
        VersionedTable(spark, str(tmp_path), SCHEMA, ["part"]).replace(
            make_df(spark, SCHEMA, [("a", 1)])
        )
    with pytest.raises(AnalysisException):
        spark.read.parquet(str(tmp_path))


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.pass_on(spark.range(3))
    assert column(checkpointer.pass_on(first_df.filter("id > 0")), "id") == [1, 2]
    assert not any(files.exists(spark, path) for path in first_df.inputFiles())


def test_write_document_overwrites_entire_file(spark, tmp_path):
    path = tmp_path / "new" / "document.json"
    assert read_document(spark, str(path)).count() == 0
    for text in ["[1, 2, 3]", '["é"]']:
        write_document(make_df(spark, "content string", [(text,)]), str(path))
        assert (
            column(read_document(spark, str(path)), "content")
            == [path.read_text("utf-8")]
            == [f"{text}\n"]
        )


def test_scratch_folder_uses_checkpoint_dir_and_requires_it_on_a_cluster(spark):
    assert scratch_folder(spark, "job").startswith(
        spark.sparkContext.getCheckpointDir()
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "job")
