"""Incremental loads against their plain-SQL statements, plus rerun and window rules."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adspark.plans import loads as L

JOBS = [
    ("load_google_ads", L.load_google_ads),
    ("load_yandex_direct", L.load_yandex_direct),
    ("load_facebook_ads", L.load_facebook_ads),
    ("reload_google_recent_days", L.reload_google_recent_days),
    ("next_load_windows", L.next_load_windows),
    ("run_feed_loads", L.run_feed_loads),
    ("nightly_marketing_refresh", L.nightly_marketing_refresh),
]


def test_window_rules():
    as_of = dt.date(2026, 1, 10)
    assert L.incremental_window(None, as_of) == (dt.date(2025, 12, 11), as_of)
    assert L.incremental_window(dt.date(2026, 1, 10), as_of) == (dt.date(2026, 1, 11), as_of)
    assert L.incremental_window(dt.date(2026, 1, 5), as_of, overlap_days=3) == (dt.date(2026, 1, 3), as_of)


def test_rerun_changes_nothing(spark, sf0001):
    from adspark.plans.store import Warehouse
    from adspark.sources import read_raw
    from adspark.specs import YANDEX

    wh = Warehouse.fresh(spark, "test_rerun")
    L.import_feed(wh, spark, sf0001, YANDEX)
    landed = read_raw(spark, sf0001, YANDEX.landed.name)
    first = L.load_feed(wh, YANDEX, landed, L.LOAD_AS_OF)
    after_first = sorted(wh.read(YANDEX.table).collect(), key=str)
    second = L.load_feed(wh, YANDEX, landed, L.LOAD_AS_OF)
    assert first.status == second.status == "ok"
    assert second.candidates == 0 and second.window_start > first.window_start
    assert sorted(wh.read(YANDEX.table).collect(), key=str) == after_first


def _folder_with_broken_yandex_reports(sf0001: str) -> str:
    """A data folder linking the sample tables, except that the landed Yandex
    reports are replaced by a made-up file whose metric has the wrong type."""
    folder = tempfile.mkdtemp(prefix="adspark-broken-")
    for name in os.listdir(sf0001):
        if name != "yandex_direct_reports.parquet":
            os.symlink(os.path.join(sf0001, name), os.path.join(folder, name))
    bad = pa.table({"date": ["2026-01-05"], "campaign_title": ["c"], "banner_group": ["g"], "shows": ["many"]})
    pq.write_table(bad, os.path.join(folder, "yandex_direct_reports.parquet"))
    return folder


def test_failed_feed_is_reported_and_others_load(spark, sf0001):
    from adspark.plans.store import Warehouse
    from adspark.specs import FEEDS, MARKETING_ADS_CRM_DAILY, YANDEX

    folder = _folder_with_broken_yandex_reports(sf0001)
    wh = Warehouse.fresh(spark, "test_failed_feed")
    for feed in FEEDS:
        L.import_feed(wh, spark, sf0001, feed)
    before = sorted(wh.read(YANDEX.table).collect(), key=str)
    reports = {r.feed: r for r in L.run_loads(wh, spark, folder, L.LOAD_AS_OF)}
    assert reports["yandex"].status == "failed" and reports["yandex"].candidates is None
    assert reports["google"].status == reports["facebook"].status == "ok"
    assert reports["google"].candidates > 0
    assert sorted(wh.read(YANDEX.table).collect(), key=str) == before

    nightly = Warehouse.fresh(spark, "test_failed_nightly")
    for feed in FEEDS:
        L.import_feed(nightly, spark, sf0001, feed)
    with pytest.raises(RuntimeError):
        L.nightly_refresh_into(nightly, spark, folder, L.LOAD_AS_OF)
    assert not nightly.exists(MARKETING_ADS_CRM_DAILY.name)
