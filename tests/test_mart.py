"""The daily mart and the reports beside it: right sums, and ads that are shuffled once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from adspark.operators import campaigns as K
from adspark.operators.budget import response_curves
from adspark.operators.mart import daily_mart
from adspark.operators.normalize import normalized_ads
from adspark.specs import CRM_SALES_AGGREGATED, FEEDS, MARKETING_ADS_NORMALIZED

DAY = dt.date(2025, 3, 1)


def ad(campaign, group, tag, clicks=1, source="google_ads"):
    return (DAY, campaign, group, source, 10, clicks, D("5.00"), D("1"), "google", "cpc", tag)


@pytest.fixture(scope="module")
def ads(spark):
    rows = [ad("a", "g1", "x"), ad("a", "g2", "x", 3), ad("a", "g3", "y"), ad("b", "g1", None), ad(None, "g1", "x", 4), ad("c", "g1", "z")]
    return spark.createDataFrame(rows, MARKETING_ADS_NORMALIZED.schema)


@pytest.fixture(scope="module")
def sales(spark):
    # Tags x and y sold the same, and z has orders without an amount.
    rows = [
        (DAY, "google", "cpc", "x", 2, D("60.00"), 1),
        (DAY, "google", None, "x", 1, D("40.00"), 1),
        (DAY, "google", "cpc", "y", 3, D("100.00"), 2),
        (DAY, "google", "cpc", "z", 1, None, 1),
        (DAY, "google", "cpc", None, 9, D("9.00"), 9),
    ]
    return spark.createDataFrame(rows, CRM_SALES_AGGREGATED.schema)


def shuffles(df) -> int:
    """Shuffles by hash of rows that hold a campaign."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange hashpartitioning(" in line and "campaign#" in line.replace("utm_campaign#", "") for line in plan.splitlines())


@pytest.fixture(scope="module")
def normalized(spark):
    # Plans are looked at only, so one empty row of each feed will do.
    return normalized_ads({f.feed: spark.createDataFrame([(None,) * len(f.table.columns)], f.table.schema) for f in FEEDS})


def test_each_tag_of_a_campaign_day_brings_its_sales_once(ads, sales):
    got = {r.campaign: (r.impressions, r.cost_rub, r.orders, r.revenue, r.customers) for r in daily_mart(ads, sales).collect()}
    assert got == {
        "a": (30, D("15.00"), 6, D("200.00"), 4),
        "b": (10, D("5.00"), None, None, None),
        None: (10, D("5.00"), 3, D("100.00"), 2),
        "c": (10, D("5.00"), 1, None, 1),
    }


def test_mart_shuffles_ads_once(ads, sales, normalized):
    assert shuffles(daily_mart(ads, sales)) == 1
    assert shuffles(daily_mart(normalized, sales)) == 1


def test_key_collisions_count_null_tags_and_mediums(ads, sales, normalized):
    got = {r.campaign: (r.tags, r.mediums) for r in K.mart_key_collisions(ads, sales).collect()}
    assert got == {"a": (2, 2), None: (1, 2)}
    assert shuffles(K.mart_key_collisions(normalized, sales)) == 1


def test_revenue_split_by_clicks_shuffles_no_ads_again(ads, sales, normalized):
    got = {r.campaign: (r.revenue_share, r.orders_share) for r in K.proportional_revenue_split(ads, sales).collect()}
    assert got == {"a": (150.0, 4.5), None: (50.0, 1.5), "c": (None, 1.0)}
    # The ads are read once for the split and once for the clicks of each tag.
    assert shuffles(K.proportional_revenue_split(normalized, sales)) <= 2


def test_response_curves_join_shares_without_a_shuffle(sales, normalized):
    curves = response_curves(normalized, K.proportional_revenue_split(normalized, sales), DAY, DAY)
    # Three reads of the ads, then the sums by campaign.
    assert shuffles(curves) <= 4
