"""Physical plans: date filters reach the scans as partition or pushed
filters, columns are pruned, and the mart jobs run no Python."""

from __future__ import annotations

import datetime as dt

from adspark.operators.mart import daily_mart
from adspark.operators.sales import filter_lookback
from adspark.plans.refresh import backfilled_mart, window_normalized, window_sales
from adspark.plans.store import Warehouse, write_keyed
from adspark.sources import read_raw
from adspark.specs import MARKETING_ADS_NORMALIZED

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_prunes_stored_partitions(spark, sf0001):
    wh = Warehouse.fresh(spark, "test_plans")
    write_keyed(wh, window_normalized(spark, sf0001, days=None), MARKETING_ADS_NORMALIZED)
    recent = filter_lookback(wh.read(MARKETING_ADS_NORMALIZED), "date", dt.date(2025, 12, 24), 7)
    plan = _plan(recent)
    assert "PartitionFilters: [isnotnull(date" in plan and "2025-12-17" in plan


def test_raw_scans_push_date_filter_and_prune_columns(spark, sf0001):
    orders = read_raw(spark, sf0001, "crm_orders_data")
    plan = _plan(filter_lookback(orders, "order_date", dt.date(2025, 12, 24), 7).select("order_id"))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2025-12-17)]" in plan
    assert "ReadSchema: struct<order_id:string,order_date:date>" in plan


def test_mart_plans_run_no_python(spark, sf0001):
    recent = daily_mart(window_normalized(spark, sf0001), window_sales(spark, sf0001))
    for df in (recent, backfilled_mart(spark, sf0001)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)
