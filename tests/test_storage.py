from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from stayrank.sources import scratch, tables
from stayrank.sources.tables import Load, VersionedTable
from stayrank.sources.versions import VersionLog
from tests.helpers import assert_rows, physical_plan

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(spark, str(tmp_path / "table"), "day")


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(list(records), "day date, n int")


def test_replace_partitions_does_not_rewrite_other_partitions(open_table, rows):
    open_table().append(rows((MONDAY, 1), (TUESDAY, 2), (None, 3)))
    monday_files = open_table().read([MONDAY]).inputFiles()
    open_table().replace_partitions(rows((None, 4)), [TUESDAY, None])
    assert_rows(open_table().read(), [(MONDAY, 1), (None, 4)])
    assert open_table().read([MONDAY]).inputFiles() == monday_files
    assert "PartitionFilters: [isnotnull(day" in physical_plan(
        open_table().read().filter(F.col("day") == MONDAY)
    )


def test_failed_write_preserves_previous_version(open_table, rows):
    open_table().overwrite(rows((MONDAY, 1)))
    with pytest.raises(Exception, match="out of luck"):
        open_table().overwrite(
            rows((MONDAY, 2)).filter(F.raise_error("out of luck").isNull()),
            Load("feed"),
        )
    assert_rows(open_table().read(), [(MONDAY, 1)])
    assert not open_table().has(Load("feed"))


def test_overwrite_preserves_reader_snapshot_and_old_files(open_table, rows):
    table = open_table()
    table.overwrite(rows((MONDAY, 1)))
    snapshot = table.read()
    table.overwrite(snapshot.withColumn("n", F.col("n") + 1))
    assert_rows(snapshot, [(MONDAY, 1)])
    assert_rows(table.read(), [(MONDAY, 2)])
    (unused_dir,) = table.unused_folders()
    assert unused_dir in snapshot.inputFiles()[0]


def test_concurrent_write_conflict_raises(open_table, rows):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(rows((MONDAY, 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(rows((MONDAY, 2)))
    assert_rows(open_table().read(), [(MONDAY, 1)])


def test_committed_loads_are_tracked_and_appends_are_compacted(
    open_table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BATCHES_PER_PARTITION", 2)
    for batch_id in range(5):
        open_table().append(rows((MONDAY, batch_id)), Load("feed", batch_id))
    table = open_table()
    assert_rows(table.read(), [(MONDAY, batch_id) for batch_id in range(5)])
    assert len(table.read().inputFiles()) <= 2
    assert [
        table.has(load) for load in (Load("feed", 2), Load("feed", 5), Load("other"))
    ] == [True, False, False]


def test_version_log_returns_latest_version_as_it_grows(spark, tmp_path):
    log = VersionLog(spark, str(tmp_path))
    for version in range(1, 12):
        assert log.latest()["version"] == version - 1
        log.publish({"version": version})


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        scoped_file = Path(
            urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(
            urlparse(scratch.shared_folder(spark)).path
        )
    assert not scoped_file.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert scratch.shared_folder(session) == "hdfs:///shared"
