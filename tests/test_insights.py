"""Campaign segments and the revenue forecast on rows built here, where the
right answer is known, plus a run over the sample tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from adspark.operators import forecast as P
from adspark.operators import segments as S
from adspark.plans import insights
from adspark.specs import MARKETING_ADS_NORMALIZED

SERIES_SCHEMA = "source string, date date, spend double, revenue double"
SPLIT_SCHEMA = "date date, source string, campaign string, revenue_share double, orders_share double"


def _linear_series(days: int = 120):
    """Daily spend cycling by weekday; revenue exactly 500 + 3*spend + 40*weekday."""
    start = dt.date(2025, 1, 6)
    rows = []
    for i in range(days):
        d = start + dt.timedelta(days=i)
        spend = 1000.0 + 100.0 * d.weekday() + (i % 3) * 10.0
        rows.append(("google_ads", d, spend, 500.0 + 3.0 * spend + 40.0 * d.weekday()))
    return rows


def test_forecast_recovers_exact_linear_series(spark):
    rows = _linear_series()
    out = P.revenue_forecast(spark.createDataFrame(rows, SERIES_SCHEMA), horizon_days=14).orderBy("date").collect()
    assert len(out) == 14
    last = rows[-1][1]
    for i, r in enumerate(out):
        assert r.date == last + dt.timedelta(days=i + 1)
        same_day = [(spend, 0.5 ** ((last - d).days / P.HALF_LIFE_DAYS)) for _, d, spend, _ in rows if d.weekday() == r.date.weekday()]
        want_spend = sum(s * w for s, w in same_day) / sum(w for _, w in same_day)
        assert r.spend_forecast == pytest.approx(want_spend)
        assert r.revenue_forecast == pytest.approx(500.0 + 3.0 * want_spend + 40.0 * r.date.weekday(), rel=1e-6)
        assert r.revenue_low == pytest.approx(r.revenue_forecast, abs=1e-3)
        assert r.fit_r2 == pytest.approx(1.0) and r.regression_share == pytest.approx(1.0)
        assert r.history_days == len(rows)


def test_forecast_of_short_histories_is_their_level(spark):
    rows = _linear_series(30) + [("facebook_ads", dt.date(2025, 3, 1), 10.0, 7.0)]
    rows += [("yandex_direct", dt.date(2025, 3, 1 + i), 10.0 * i, float(i % 2)) for i in range(5)]
    out = P.revenue_forecast(spark.createDataFrame(rows, SERIES_SCHEMA), horizon_days=7).collect()
    by = {s: [r for r in out if r.source == s] for s in ("facebook_ads", "google_ads", "yandex_direct")}
    assert [len(v) for v in by.values()] == [7, 7, 7]
    assert {(r.revenue_forecast, r.history_days, r.regression_share) for r in by["facebook_ads"]} == {(7.0, 1, 0.0)}
    assert all(0 < r.revenue_forecast < 1 and r.history_days == 5 for r in by["yandex_direct"])


def test_every_day_of_history_counts(spark):
    rows = _linear_series(400)
    changed = [(*rows[0][:3], rows[0][3] + 1e6), *rows[1:]]
    one, other = (P.revenue_forecast(spark.createDataFrame(r, SERIES_SCHEMA), 1).first().revenue_forecast for r in (rows, changed))
    assert one != pytest.approx(other, rel=1e-6)


def test_holdout_error_on_a_series_with_a_known_answer(spark):
    """Revenue is 100 on weekdays and 30 on weekends, which the model knows exactly;
    its mean is 80, so repeating that misses by 20 on five days and by 50 on two."""
    days = [dt.date(2025, 1, 6) + dt.timedelta(days=i) for i in range(140)]
    rows = [("google_ads", d, 10.0, 30.0 if d.weekday() > 4 else 100.0) for d in days]
    (got,) = P.holdout_error(spark.createDataFrame(rows, SERIES_SCHEMA), 28).collect()
    assert got.days == 28
    assert got.model_mae == pytest.approx(0, abs=1e-6)
    assert got.naive_mae == pytest.approx((5 * 20 + 2 * 50) / 7)


def _ads(spark):
    """Three made-up profiles: cheap high-return, costly low-return, and one
    with no impressions, clicks or sales at all (odd rows)."""
    rows = []
    d0 = dt.date(2025, 5, 1)
    for c in range(6):
        for i in range(10):
            d = d0 + dt.timedelta(days=i)
            if c < 3:
                rows.append((d, f"cheap {c}", "g", "google_ads", 10000, 500, Decimal("1000.00"), Decimal("20"), "google", "cpc", "t"))
            else:
                rows.append((d, f"costly {c}", "g", "google_ads", 10000, 50, Decimal("90000.00"), Decimal("1"), "google", "cpc", "t"))
    rows.append((d0, None, "g", "yandex_direct", 0, 0, Decimal("0.00"), None, "yandex", "cpc", None))
    rows.append((None, "undated", "g", "yandex_direct", 5, 1, Decimal("1.00"), None, "yandex", "cpc", None))
    return spark.createDataFrame(rows, MARKETING_ADS_NORMALIZED.schema)


def _split(spark):
    rows = []
    d0 = dt.date(2025, 5, 1)
    for c in range(6):
        for i in range(10):
            rev = 50000.0 if c < 3 else 9000.0
            name = f"cheap {c}" if c < 3 else f"costly {c}"
            rows.append((d0 + dt.timedelta(days=i), "google_ads", name, rev, 2.0))
    return spark.createDataFrame(rows, SPLIT_SCHEMA)


def test_profiles_match_brute_force(spark):
    got = {(r.source, r.campaign): r for r in S.campaign_profiles(_ads(spark), _split(spark)).collect()}
    assert set(got) == {("google_ads", f"cheap {c}") for c in range(3)} | {("google_ads", f"costly {c}") for c in range(3, 6)} | {("yandex_direct", None)}
    cheap = got[("google_ads", "cheap 0")]
    assert cheap.active_days == 10 and cheap.clicks == 5000 and cheap.cost_rub == Decimal("10000.00")
    assert cheap.ctr_pct == pytest.approx(5.0)
    assert cheap.conversion_rate == pytest.approx(200 / 5000)
    assert cheap.roas == pytest.approx(500000.0 / 10000.0)
    assert cheap.cost_per_order == pytest.approx(10000.0 / 20.0)
    empty = got[("yandex_direct", None)]
    assert empty.ctr_pct is None and empty.roas is None and empty.revenue == 0.0


def test_segments_separate_distinct_profiles(spark):
    seg = S.segment_campaigns(S.campaign_profiles(_ads(spark), _split(spark)), k=3).collect()
    by = {(r.source, r.campaign): r.segment for r in seg}
    cheap = {by[("google_ads", f"cheap {c}")] for c in range(3)}
    costly = {by[("google_ads", f"costly {c}")] for c in range(3, 6)}
    assert len(cheap) == 1 and len(costly) == 1 and cheap != costly
    assert cheap == {0}
    assert sorted({r.segment for r in seg}) == [0, 1, 2]


def test_jobs_run_on_sample_tables(spark, sf0001):
    clusters = insights.campaign_performance_clusters(spark, sf0001).collect()
    assert clusters and all(0 <= r.segment < 4 for r in clusters)
    keys = [(r.source, r.campaign) for r in clusters]
    assert len(keys) == len(set(keys))
    forecast = insights.revenue_forecast(spark, sf0001).collect()
    assert len(forecast) == 3 * 28
