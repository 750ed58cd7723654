"""Lasting shifts against a count of all pairs of days, and the budget plan against a
search over all plans; the campaigns are made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from adspark.operators.budget import budget_shift_plan
from adspark.operators.shifts import lasting_traffic_shifts, level_stretches, shift_at

DAY = dt.date(2025, 1, 1)


def plain_shift(rates, least, risk):
    n, best = len(rates), (0, None)
    for cut in range(least, n - least + 1):
        score = sum(int(b > a) - int(b < a) for a in rates[:cut] for b in rates[cut:])
        if abs(score) > best[0] or best[1] is None:
            best = (abs(score), cut)
    score, cut = best
    return cut if cut and 2 * math.exp(-6 * score**2 / (n**3 + n**2)) < risk else None


def test_shifts_match_all_pairs():
    rng = np.random.default_rng(3)
    found = 0
    for n in [0, 1, 27, 28, 29, 45, 60, 80] * 4:
        rates = rng.integers(0, 6, n) / 10 + (np.arange(n) > n * rng.random()) * rng.choice([0, 0.2, 0.5])
        got = shift_at(rates, 14, 0.001)
        assert got == plain_shift(rates.tolist(), 14, 0.001)
        found += got is not None
    assert found > 3


def test_planted_shifts_are_found_and_spikes_are_not(spark):
    rng = np.random.default_rng(1)
    level = np.repeat([200, 500, 300], [60, 50, 70]) + rng.integers(-40, 40, 180)
    steady = 300 + rng.integers(-40, 40, 180)
    steady[[20, 90, 91, 150]] = 5000
    rows = [("s", name, DAY + dt.timedelta(days=i), int(c), 10_000) for name, clicks in (("moved", level), ("spiked", steady)) for i, c in enumerate(clicks)]
    rows += [("s", "moved", DAY + dt.timedelta(days=500), 5, 0), ("s", "moved", DAY + dt.timedelta(days=501), None, 10), ("s", None, DAY, 1, 10), ("s", "new", DAY, 1, 10)]
    ads = spark.createDataFrame(rows, "source string, campaign string, date date, clicks bigint, impressions bigint")
    got = {}
    for r in lasting_traffic_shifts(ads).orderBy("start_date").collect():
        got.setdefault(r.campaign, []).append(((r.start_date - DAY).days, (r.end_date - DAY).days, r.days, round(r.rate, 2)))
    assert got["spiked"] == [(0, 179, 180, 0.03)] and got["new"] == [(0, 0, 1, 0.1)]
    assert [(days, rate) for *_, days, rate in got["moved"]] == [(60, 0.02), (50, 0.05), (70, 0.03)]
    assert level_stretches(np.zeros(0), 14, 0.001) == [(0, 0)]


def plan(spark, campaigns):
    rows = [("s", str(i), float(c), float(k)) for i, (c, k) in enumerate(campaigns)]
    found = budget_shift_plan(spark.createDataFrame(rows, "source string, campaign string, current_spend double, k double")).collect()
    return [r.planned_spend for r in sorted(found, key=lambda r: int(r.campaign))], sum(r.planned_revenue for r in found), sum(r.current_revenue for r in found)


@pytest.mark.parametrize("campaigns", [[(100, 3), (100, 6), (50, 5)], [(10, 1), (300, 9), (40, 30)], [(100, 0), (80, 4), (60, 5)]])
def test_no_other_plan_earns_more(spark, campaigns):
    spends, revenue, before = plan(spark, campaigns)
    total = sum(c for c, _ in campaigns)
    assert sum(spends) == pytest.approx(total, rel=1e-9) and revenue >= before
    assert all(c / 2 - 1e-9 <= x <= 2 * c + 1e-9 for x, (c, _) in zip(spends, campaigns))
    (a, _), (b, _), (c, _) = campaigns
    steps = [np.linspace(size / 2, 2 * size, 400) for size in (a, b)]
    best = max(
        sum(k * math.sqrt(v) for v, (_, k) in zip((x, y, total - x - y), campaigns))
        for x, y in itertools.product(*steps)
        if c / 2 <= total - x - y <= 2 * c
    )
    assert revenue >= best - 1e-9 and revenue == pytest.approx(best, rel=1e-3)
    free = [k / math.sqrt(x) for x, (size, k) in zip(spends, campaigns) if size / 2 + 1e-6 < x < 2 * size - 1e-6 and k]
    assert not free or max(free) == pytest.approx(min(free))


def test_idle_campaigns_share_what_the_others_cannot_take(spark):
    spends, _, _ = plan(spark, [(10, 5), (100, 0), (200, 0)])
    assert spends == pytest.approx([20, 100 * 290 / 300, 200 * 290 / 300])
    assert plan(spark, [(10, 0), (30, 0)])[0] == pytest.approx([10, 30])
    assert plan(spark, []) == ([], 0, 0)
