"""Feed rows imported twice count once in every ad report; rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from adspark.plans import ad_reports, refresh
from adspark.specs import CRM_ORDERS_DATA, FEEDS, YANDEX

DAY = dt.date(2025, 12, 20)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """One search campaign over thirty days, each row imported twice, whose
    impressions jump on the last day, and one order on that day."""
    root = str(tmp_path_factory.mktemp("copies"))
    ad = ("Roofs", "g")
    rows = [
        (*ad, DAY - dt.timedelta(days=ago), 100_000 if ago == 0 else 100 + ago % 2, 10, Decimal(5), Decimal(1), "yandex", "cpc", "brightnest_solar", "mobile")
        for ago in range(30)
    ]
    order = ("SO-1", "C-1", DAY, Decimal(90), "Solar Panel Kits", "yandex", "cpc", None, dt.datetime(2025, 12, 21))
    tables = {YANDEX.table: rows * 2, CRM_ORDERS_DATA: [order]}
    for spec in (*(f.table for f in FEEDS), CRM_ORDERS_DATA):
        spark.createDataFrame(tables.get(spec, []), spec.schema).write.parquet(f"{root}/{spec.name}.parquet")
    return root


def test_reports_count_a_copied_row_once(spark, folder):
    def only(job, *columns, where="true"):
        rows = job(spark, folder).filter(where).select(*columns).collect()
        assert len(rows) == 1
        return tuple(rows[0])

    today = f"date = DATE'{DAY}'"
    assert only(ad_reports.top_campaigns_by_spend, "cost_rub") == (150,)
    assert only(ad_reports.ad_group_flight_summary, "active_days", "cost_rub", "clicks") == (30, 150, 300)
    assert only(ad_reports.weekly_source_rollup, "clicks", "cost_rub", where="week = DATE'2025-12-15'") == (60, 30)
    assert only(ad_reports.running_spend_to_date, "daily_cost", "cumulative_cost", where=today) == (5, 150)
    assert only(ad_reports.ad_ctr_daily, "impressions", "clicks", where=today) == (100_000, 10)
    assert only(ad_reports.traffic_anomaly_days, "date", "impressions") == (DAY, 100_000)
    assert only(ad_reports.channel_monthly_summary, "clicks", "cost_rub", "orders", where="month = DATE'2025-12-01'") == (200, 100, 1)
    assert only(ad_reports.proportional_revenue_split, "revenue_share", "orders_share") == (90.0, 1.0)
    assert only(ad_reports.spend_reconciliation, "normalized_cost", "mart_cost", "difference", where=today) == (5, 5, 0)
    assert only(refresh.mart_as_written, "clicks", "cost_rub", "orders", where=today) == (10, 5, 1)
