"""A merge that dies half way loses no stored row, and one that changes nothing writes nothing."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopsight.sources import storage


def _upsert(spark, path, rows):
    batch = spark.createDataFrame(rows, "id string, v int, day string")
    storage.keyed_upsert(spark, batch, path, ["id"], "day", [F.col("v").desc()])


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_an_interrupted_merge_is_finished_by_the_next(spark, monkeypatch, mode):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        _interrupt_and_go_on(spark, monkeypatch)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def _interrupt_and_go_on(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    _upsert(spark, path, [("a", 0, "x"), ("b", 1, "x"), ("c", 1, "y")])
    _upsert(spark, path, [("a", 1, "x")])

    def die(spark, path, partition_col):
        # What is left when the job ends after the old partition went and before the new one came.
        fs, old = storage._fs(spark, f"{path}/day=x")
        fs.delete(old, True)
        raise RuntimeError("lost")

    with monkeypatch.context() as m:
        m.setattr(storage, "_replace_partitions", die)
        with pytest.raises(RuntimeError):
            _upsert(spark, path, [("a", 2, "x")])
    assert spark.read.parquet(path).count() == 1
    _upsert(spark, path, [("d", 1, "z")])
    got = {tuple(r) for r in spark.read.parquet(path).select("id", "v", "day").collect()}
    assert got == {("a", 2, "x"), ("b", 1, "x"), ("c", 1, "y"), ("d", 1, "z")}


def test_a_merge_keeps_the_callers_cache(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    batch = spark.createDataFrame([("a", 1, "x")], "id string, v int, day string").persist()
    storage.keyed_upsert(spark, batch, path, ["id"], "day", [F.col("v").desc()])
    assert batch.storageLevel.useMemory
    batch.unpersist()


def _files(path):
    """The data files of a table and when they were written."""
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/*=*/*.parquet")}


def test_rows_that_change_nothing_are_not_written(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    _upsert(spark, path, [("a", 2, "x"), ("b", 1, "x"), ("c", 1, "y")])
    before = _files(path)
    _upsert(spark, path, [("a", 2, "x"), ("b", 0, "x"), ("c", 1, "y")])
    assert _files(path) == before
    _upsert(spark, path, [("a", 1, "x"), ("c", 3, "y")])
    after = _files(path)
    assert {f for f in before if "day=x" in f} == {f for f in after if "day=x" in f}
    assert {tuple(r) for r in spark.read.parquet(path).collect()} == {("a", 2, "x"), ("b", 1, "x"), ("c", 3, "y")}


def test_a_set_insert_adds_only_what_is_missing(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/seen"

    def insert(*rows):
        return storage.insert_if_absent(spark, spark.createDataFrame(rows, "day string, id string"), path, ["day", "id"], "day")

    assert sorted(insert(("x", "a"), ("x", "a"), ("y", None))) == ["x", "y"]
    before = _files(path)
    assert insert(("x", "a"), ("y", None)) == []
    assert _files(path) == before
    assert insert(("x", "a"), ("y", "b")) == ["y"]
    assert before.items() < _files(path).items()
    assert sorted(map(str, map(tuple, spark.read.parquet(path).select("day", "id").collect()))) == ["('x', 'a')", "('y', 'b')", "('y', None)"]


def test_rows_with_new_keys_leave_stored_files_alone(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    _upsert(spark, path, [("a", 1, "x"), ("b", 1, "y"), ("c", 1, "y")])
    before = _files(path)
    _upsert(spark, path, [("a", 1, "x"), ("d", 1, "x"), ("b", 2, "y"), ("e", 1, "y"), ("e", 2, "y")])
    after = _files(path)
    assert {f: t for f, t in before.items() if "day=x" in f}.items() < after.items()
    assert not {f for f in before if "day=y" in f} & set(after)
    monkeypatch.setattr(storage, "MANY_FILES", 1)
    _upsert(spark, path, [("f", 1, "x")])
    assert len([f for f in _files(path) if "day=x" in f]) == 1
    got = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert got == [("a", 1, "x"), ("b", 2, "y"), ("c", 1, "y"), ("d", 1, "x"), ("e", 2, "y"), ("f", 1, "x")]
