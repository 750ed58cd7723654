"""Overspend alerts against a plain replay of the landed reports, in one batch and in many."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adspark.operators.versions import landed_metrics
from adspark.plans.refresh import window_normalized
from adspark.plans.store import Warehouse
from adspark.sources import read_raw
from adspark.specs import FEEDS
from adspark.streaming import alerts


def replay(rows, budgets):
    """Alerts by (source, campaign, month) of landed rows."""
    held, found, landings = defaultdict(dict), {}, defaultdict(list)
    for r in rows:
        if (r.source, r.campaign) in budgets:
            landings[r.landed_at].append(r)
    for landed_at in sorted(landings):
        for r in sorted(landings[landed_at], key=lambda r: (r.batch_id or 0, r.position or 0, r.cost_rub or 0)):
            held[r.source, r.campaign, r.date.replace(day=1)][r.date, r.ad_group] = r.cost_rub or 0
        for key, costs in held.items():
            if key not in found and sum(costs.values()) > budgets[key[:2]]:
                found[key] = (landed_at, sum(costs.values()))
    return found


@pytest.fixture(scope="module")
def budgets(spark, sf0001):
    # Half the usual budget, so that many campaigns go over it.
    half = alerts.monthly_budgets(window_normalized(spark, sf0001, days=None), days=10)
    return spark.createDataFrame(half.collect(), half.schema)


def found(wh):
    rows = wh.read_side("overspend_alerts", alerts.ALERTS).collect()
    assert len({(r.source, r.campaign, r.month) for r in rows}) == len(rows)
    return {(r.source, r.campaign, r.month): (r.alerted_at, r.spend_rub) for r in rows}


def test_alerts_match_a_replay_for_any_split_and_after_a_stop(spark, sf0001, budgets, tmp_path):
    landed = {f.feed: read_raw(spark, sf0001, f.landed.name) for f in FEEDS}
    want = replay(landed_metrics(landed).filter("campaign IS NOT NULL").collect(), {(r.source, r.campaign): r.budget_rub for r in budgets.collect()})
    assert len(want) > 5
    days = [r[0] for r in landed["google"].select(F.to_date("landed_at")).distinct().orderBy(F.to_date("landed_at")).collect()]

    once = Warehouse.fresh(spark, "test_alerts")
    alerts.stream_alerts_into(spark, once, {f.feed: f"{sf0001}/{f.landed.name}.parquet" for f in FEEDS}, budgets)
    assert found(once) == want

    # The reports land in three parts; the stream stops after each and resumes.
    parts = Warehouse.fresh(spark, "test_alerts")
    cuts = [days[0], days[len(days) // 3], days[len(days) // 2], None]
    for start, end in zip(cuts, cuts[1:]):
        for feed, rows in landed.items():
            day = F.to_date("landed_at")
            part = rows.filter((day >= F.lit(start)) & (F.lit(True) if end is None else day < F.lit(end)))
            part.coalesce(1).write.mode("append").parquet(str(tmp_path / feed))
        alerts.stream_alerts_into(spark, parts, {f.feed: str(tmp_path / f.feed) for f in FEEDS}, budgets)
    assert found(parts) == want
