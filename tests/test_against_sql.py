"""Each job against its SQL statement, on the small and the dirty data sets."""

import pytest

import compare
from shopsight.plans import activity, day_end, ingest

_cons = {}


def _con(folder):
    if folder not in _cons:
        _cons[folder] = compare.duck(folder)
    return _cons[folder]


def test_dashboard_as_shown_matches_sql(spark, root):
    folder = f"{root}/odd"
    assert compare.diff(day_end.dashboard_as_shown(spark, folder), _con(folder), day_end.DASHBOARD_AS_SHOWN_SQL) is None


def test_ingest_partitions_uploads(spark, root):
    folder = f"{root}/odd"
    accepted = ingest.ingest_app_logs(spark, folder)
    rejects = ingest.app_log_rejects(spark, folder)
    raw = ingest.raw_logs(spark, folder)
    ids = accepted.select("line_id").union(rejects.select("line_id"))
    assert ids.count() == raw.count() == ids.distinct().count()


def test_daily_folds_match_sql(spark, root):
    folder = f"{root}/odd"
    assert compare.diff(activity.device_first_seen_incremental(spark, folder), _con(folder), activity.DEVICE_FIRST_SEEN_SQL) is None
