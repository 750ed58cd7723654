"""Spend against sales: the daily mart ``marketing_ads_crm_daily``.

Sales are aggregated before the join, to one row per day and tag, which is little
enough to send to the ads; these are then grouped once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adspark.operators.sales import sales_by_tag
from adspark.specs import MARKETING_ADS_CRM_DAILY, MONEY, RUB

JOIN_KEY = ["date", "utm_source", "utm_campaign"]


def _ad_sums():
    return [
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("cost_rub").alias("cost_rub"),
        F.sum("conversions").alias("conversions"),
    ]


def join_ads_to_sales(ads: DataFrame, sales: DataFrame) -> DataFrame:
    """Left equi-join on date, source tag and campaign tag with plain equality:
    a null tag never matches and unmatched ads keep null sales.

    Sales with a tag are few, one row per day, paid source, medium and attribution
    rule at most, so they are sent to the ads, which stay where they are."""
    return ads.join(F.broadcast(sales), JOIN_KEY, "left")


def campaign_day_ads(ads: DataFrame) -> DataFrame:
    """Ad measures summed per (date, source, campaign, source tag, campaign tag)."""
    return ads.groupBy("date", "source", "campaign", "utm_source", "utm_campaign").agg(*_ad_sums())


def _mart_select(df: DataFrame) -> DataFrame:
    return df.select(
        "date",
        "source",
        "campaign",
        F.col("impressions").cast("long").alias("impressions"),
        F.col("clicks").cast("long").alias("clicks"),
        F.col("cost_rub").cast(RUB).alias("cost_rub"),
        F.col("conversions").cast(MONEY).alias("conversions"),
        F.col("orders").cast("long").alias("orders"),
        F.col("revenue").cast(RUB).alias("revenue"),
        F.col("customers").cast("long").alias("customers"),
    )


def daily_mart(ads: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per (date, source, campaign) of normalized ads, with the CRM
    sales of every campaign tag it carries.

    Sales are summed across mediums to the join key and sent to the ads.  A mart row
    sums its ads and gathers the sales they meet as a set, which holds each tag's
    sales once, so several tags, mediums or ad groups under one campaign-day never
    duplicate or lose spend or sales, and ads are grouped in one step.
    Sales are null, not zero, when none of the row's tags matched.
    """
    measures = {"orders": "bigint", "revenue": "decimal(34,2)", "customers": "bigint"}
    tagged = sales_by_tag(sales).select(*JOIN_KEY, F.struct("utm_source", "utm_campaign", *measures).alias("_sales"))
    out = join_ads_to_sales(ads, tagged).groupBy("date", "source", "campaign").agg(*_ad_sums(), F.collect_set("_sales").alias("_sales"))
    return _mart_select(out.withColumns({c: _total(F.col("_sales")[c], kind) for c, kind in measures.items()}))


def _total(values: Column, kind: str) -> Column:
    """The sum of an array's values that are not null; null if there are none."""
    given = F.filter(values, lambda v: v.isNotNull())
    return F.when(F.size(given) > 0, F.aggregate(given, F.lit(0).cast(kind), lambda total, v: (total + v).cast(kind)))


def campaign_daily_rollup(ads: DataFrame, sales: DataFrame) -> DataFrame:
    """The mart with the CRM measures as grouping keys: every ad row is paired
    with each matching sales row (one per medium), and orders, revenue and
    customers are grouped on rather than summed, so a campaign-day may give
    several rows.  Kept for comparison with :func:`daily_mart`."""
    joined = join_ads_to_sales(campaign_day_ads(ads), sales)
    out = joined.groupBy("date", "source", "campaign", "orders", "revenue", "customers").agg(*_ad_sums())
    return _mart_select(out).select(*MARKETING_ADS_CRM_DAILY.columns)
