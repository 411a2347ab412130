"""Streaming jobs equal their batch loads, also across a stop and restart."""

import os
import tempfile

from pyspark.sql import functions as F

import compare
import fixtures
from shopsight.operators import activity as act
from shopsight.sources.tables import read_table


def _rows(df, cols):
    return sorted((tuple(compare.norm(x) for x in r) for r in df.select(cols).collect()),
                  key=lambda r: tuple(str(x) for x in r))


def _split(df, col):
    cut = df.approxQuantile(col, [0.5], 0.0)[0]
    return df.where(F.col(col) <= cut), df.where(F.col(col) > cut)


def test_device_dimension_folds_batches(spark, root):
    from shopsight.plans.activity import update_device_dimension
    data = f"{root}/odd"
    startups = read_table(spark, data, "startup_log")
    first, second = _split(startups, "ts")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/devices"
    update_device_dimension(spark, second, path)      # later batch first
    update_device_dimension(spark, first, path)
    update_device_dimension(spark, first, path)       # a replay
    got = act.device_dimension_view(spark.read.parquet(path))
    want = act.first_startup_ever(startups)
    assert _rows(got, want.columns) == _rows(want, want.columns)
