"""Test reads of stored tables and batch logs after successful, failed and concurrent writes."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from stockloom.quality.constraints import DuplicateKeyError, require_unique
from stockloom.sources.scratch import materialize, get_scratch_root
from stockloom.sources.stored import BatchLog, StoredTable
from tests.support.failures import crash_before_commit
from tests.support.frames import make_df, collect_sorted

SCHEMA = "id int, value string"


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def test_read_raises_if_table_does_not_exist(spark, path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, path).read()


def test_replace_accepts_dataframe_derived_from_same_table(spark, path):
    table = StoredTable(spark, path)
    table.replace(make_df(spark, SCHEMA, [(1, "a")]))
    original_df = table.read()
    table.replace(original_df.selectExpr("id + 1 AS id", "value"))
    table.replace(table.read().union(original_df))

    assert collect_sorted(StoredTable(spark, path).read()) == [(1, "a"), (2, "a")]
    assert collect_sorted(original_df) == [(1, "a")]


def test_failed_writes_leave_table_unchanged(spark, path):
    table = StoredTable(spark, path)
    table.replace(make_df(spark, SCHEMA, [(1, "kept")]))
    duplicates_df = make_df(spark, SCHEMA, [(2, "a"), (2, "b")])

    with pytest.raises(Exception, match="broken task"):
        table.replace(
            spark.range(4).selectExpr(
                "if(id = 3, raise_error('broken task'), id) AS id"
            )
        )
    with pytest.raises(DuplicateKeyError):
        table.replace(duplicates_df, check=lambda df: require_unique(df, ["id"]))
    with crash_before_commit("table", 2):
        table.replace(duplicates_df)

    reopened = StoredTable(spark, path)
    assert collect_sorted(reopened.read()) == [(1, "kept")]
    # Failed writes look like in-progress writes until another write commits their version number.
    assert reopened.unused_folders() == []
    reopened.replace(duplicates_df)
    unused_parents = [Path(folder).parent.name for folder in reopened.unused_folders()]
    assert unused_parents == ["_drafts", "_drafts", "_drafts", "table"]


def test_second_concurrent_writer_is_rejected(spark, path):
    first_writer = StoredTable(spark, path)
    second_writer = StoredTable(spark, path)
    first_writer.replace(make_df(spark, SCHEMA, [(1, "quick")]))
    with pytest.raises(FileExistsError):
        second_writer.replace(make_df(spark, SCHEMA, [(1, "slow")]))
    assert collect_sorted(StoredTable(spark, path).read()) == [(1, "quick")]


def test_replace_partitions_does_not_rewrite_other_partitions(spark, path):
    table = StoredTable(spark, path)
    table.replace_partitions(
        make_df(spark, SCHEMA, [(1, "a"), (2, "b"), (3, "c")]), "id", [1, 2, 3]
    )
    untouched_files = {file for file in table.read().inputFiles() if "/id=1/" in file}

    table.replace_partitions(
        make_df(spark, SCHEMA, [(2, "new"), (4, "new")]), "id", [2, 3, 4]
    )

    assert collect_sorted(table.read()) == [(1, "a"), (2, "new"), (4, "new")]
    assert untouched_files and untouched_files < set(table.read().inputFiles())
    assert [Path(folder).name for folder in table.unused_folders()] == ["id=2", "id=3"]
    live_files = " ".join(table.read().inputFiles())
    assert not any(folder in live_files for folder in table.unused_folders())
    with pytest.raises(ValueError, match="id=1"):
        table.replace_partitions(make_df(spark, SCHEMA, [(1, "stray")]), "id", [2])


def test_empty_partitioned_table_preserves_schema(spark, path):
    table = StoredTable(spark, path)
    table.replace_partitions(make_df(spark, SCHEMA, []), "id", [1])
    assert table.read().dtypes == [("id", "int"), ("value", "string")]
    assert table.read().isEmpty()


def test_materialize_writes_to_shared_scratch_directory(spark):
    materialized_df = materialize(spark.range(3))
    assert collect_sorted(materialized_df) == [(0,), (1,), (2,)]
    scratch_root = get_scratch_root(spark).removeprefix("file:")
    assert all(scratch_root in file for file in materialized_df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)


def test_batch_log_is_idempotent_and_has_schema_when_empty(spark, path):
    column_types = {"batch_no": "int", "id": "int", "value": "string"}
    assert BatchLog(spark, path).read(column_types).dtypes == list(column_types.items())
    with crash_before_commit("table", 1):
        BatchLog(spark, path).add(1, make_df(spark, SCHEMA, [(1, "lost")]))
    for batch_no, value in [(1, "a"), (1, "again"), (3, "b")]:
        BatchLog(spark, path).add(batch_no, make_df(spark, SCHEMA, [(1, value)]))
    assert collect_sorted(BatchLog(spark, path).read(column_types)) == [
        (1, 1, "a"),
        (3, 1, "b"),
    ]
