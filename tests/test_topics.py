"""Jobs fed by topics with several partitions, and jobs that keep running.

The messages are made up for these tests.
"""

import os
import tempfile

import compare
import fixtures
from shopsight.streaming import platform


def _rows(df, cols):
    return sorted((tuple(compare.norm(x) for x in r) for r in df.select(cols).collect()), key=str)


def _new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_daily_figures_from_raw_logs(spark, root):
    folder = f"{root}/odd"
    got = platform.dashboard_from_raw_logs(spark, folder)
    assert compare.diff(got, compare.duck(folder), platform.DASHBOARD_FROM_RAW_LOGS_SQL) is None
