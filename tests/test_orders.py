"""How orders reach the tasks that compare their exports."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from adspark.operators import orders as O
from adspark.specs import CRM_ORDERS_DATA

DAY = dt.datetime(2024, 5, 2, tzinfo=dt.timezone.utc)


def exports(spark, rows):
    """CRM rows from (order_id, amount, source, medium), all exported at one time."""
    full = [(i, "c1", DAY.date(), Decimal(a), "Toys", source, medium, None, DAY) for i, a, source, medium in rows]
    types = "string, string, date, decimal(14,2), string, string, string, string, timestamp".split(", ")
    return spark.createDataFrame(full, ", ".join(f"{c} {t}" for c, t in zip(CRM_ORDERS_DATA.columns, types)))


@pytest.mark.parametrize("report", [O.dedupe_crm_orders, O.crm_order_corrections])
def test_orders_are_shuffled_once_before_anything_is_sorted_or_held(spark, report):
    plan = report(exports(spark, [("a", 1, "google", None)]))._jdf.queryExecution().executedPlan().toString()
    steps = re.findall(r"(\w*Aggregate|Sort|Exchange)\b", plan)
    assert steps.count("Exchange") == 1 and steps[-1] == "Exchange"


def test_versions_that_differ_only_in_which_column_is_null(spark):
    rows = [("a", 1, "google", None), ("a", 1, None, "google"), ("a", 1, "google", None), ("b", 1, None, None), ("b", 1, None, None)]
    found = O.crm_order_corrections(exports(spark, rows)).collect()
    assert [(r.order_id, r.versions) for r in found] == [("a", 2)]
