"""Maintenance of stored tables; all rows are made up."""

import pytest

from courtline.operators import tables
from courtline.session import run_folder
from courtline.streaming.segments import AppendLog, SegmentedTable


def test_log_is_merged_step_by_step(spark):
    log = AppendLog(spark, run_folder(spark, "log"))
    log.maintain()
    rows = lambda: sorted(map(tuple, log.rows(with_segment=True).collect()))
    for number in range(9):
        log.append(spark.createDataFrame([(number,), (number,)], "n int"), number)
        if number % 3 == 2:
            log.maintain()
            assert rows() == sorted([(i, i) for i in range(number + 1)] * 2)
            assert len(log.rows().inputFiles()) == (number + 1) // 3
    assert not log.append(spark.createDataFrame([(0,)], "n int"), 0)  # a replay after its data were merged and deleted


def test_failed_maintenance_leaves_the_table_readable(spark, monkeypatch):
    root = run_folder(spark, "failing")
    tables.publish(spark.range(50).repartition(5), "default.failing", root)
    with monkeypatch.context() as patched:
        patched.setattr(tables, "register", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            tables.maintain(spark, "default.failing", root)
    assert spark.read.table("default.failing").count() == 50
    tables.maintain(spark, "default.failing", root, keep=1)
    assert spark.read.table("default.failing").count() == 50 and len(tables.versions(spark, root)) == 1


def test_folders_of_others_are_never_deleted(spark, tmp_path):
    path = str(tmp_path / "other")
    spark.range(3).write.parquet(path)
    assert not tables.delete_own(spark, path) and spark.read.parquet(path).count() == 3


def test_keyed_tables_keep_their_rows(spark):
    table = SegmentedTable(spark, run_folder(spark, "keyed"), ["k"], compact_every=0)
    for number in range(6):
        table.write(spark.createDataFrame([(number % 4, number), (9, number)], "k int, v int"), number)
        if number % 2:
            table.maintain()
        assert dict(map(tuple, table.rows().collect())) == {9: number} | {i % 4: i for i in range(number + 1)}
