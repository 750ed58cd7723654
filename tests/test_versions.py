"""The history of reported metrics; the reports are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from adspark.operators.versions import KEY, as_known, known_on, metric_versions
from adspark.specs import FEEDS, YANDEX

DAY = "2026-01-01"


def landed(spark, *rows):
    """Landed Yandex rows from (clicks, landing day, hour)."""
    fields = YANDEX.landed.schema
    made = [
        {"date": DAY, "banner_group": "g", "shows": 9, "clicks_count": clicks, "spend_rub": Decimal("1.005"), "landed_at": dt.datetime(2026, 1, day, hour)}
        for clicks, day, hour in rows
    ]
    of_feed = {YANDEX.feed: [tuple(r.get(f.name) for f in fields) for r in made]}
    return {f.feed: spark.createDataFrame(of_feed.get(f.feed, []), f.landed.schema) for f in FEEDS}


def test_runs_of_equal_states_and_their_days(spark):
    versions = metric_versions(landed(spark, (5, 2, 1), (6, 2, 9), (6, 3, 5), (6, 3, 5), (None, 4, 5), (None, 6, 5), (6, 8, 0), (7, 8, 23)))
    rows = versions.orderBy("known_from").collect()
    assert [(r.known_from.day, r.known_to and r.known_to.day, r.clicks) for r in rows] == [(2, 3, 6), (4, 7, None), (8, None, 7)]
    assert {(r.source, r.campaign, r.cost_rub) for r in rows} == {("yandex_direct", None, Decimal("1.01"))}
    on = {day: [r.clicks for r in known_on(versions, dt.date(2026, 1, day)).collect()] for day in (1, 2, 3, 4, 7, 8, 30)}
    assert on == {1: [], 2: [6], 3: [6], 4: [None], 7: [None], 8: [7], 30: [7]}


def test_each_question_gets_the_state_of_its_own_day(spark):
    versions = metric_versions(landed(spark, (6, 2, 9), (8, 5, 5)))
    key = ("yandex_direct", dt.date(2026, 1, 1), None, "g")
    asked = spark.createDataFrame([(*key, dt.date(2026, 1, day), day) for day in (1, 4, 5)], "source string, date date, campaign string, ad_group string, as_of date, note int")
    got = as_known(asked, versions).orderBy("note").collect()
    assert [(r.note, r.clicks) for r in got] == [(1, None), (4, 6), (5, 8)]
    assert all(tuple(r[c] for c in KEY) == key for r in got)
