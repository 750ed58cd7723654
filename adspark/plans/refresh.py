"""Refresh jobs: normalized ads, CRM daily sales and the daily spend-against-sales mart.

Each ``*_into`` function updates a :class:`~adspark.plans.store.Warehouse`;
each job function of ``(spark, data_dir)`` runs one refresh into a fresh
warehouse over the raw tables of a data folder and returns the table it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.operators.mart import campaign_daily_rollup, daily_mart
from adspark.operators.normalize import normalized_ads
from adspark.operators.sales import crm_daily_sales, crm_daily_sales_by_raw_tag, filter_lookback, window_start
from adspark.plans.store import Warehouse, as_date
from adspark.sources import read_raw
from adspark.specs import (
    CRM_SALES_AGGREGATED,
    FEEDS,
    MARKETING_ADS_CRM_DAILY,
    MARKETING_ADS_NORMALIZED,
)

# The day the weekly refresh reports are computed for.
REPORT_AS_OF = dt.date(2025, 12, 24)
# How many days before ``as_of`` a refresh recomputes (eight calendar days in all).
LOOKBACK_DAYS = 7


def feed_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three loaded feed tables of a data folder, by feed name."""
    return {f.feed: read_raw(spark, data_dir, f.table.name) for f in FEEDS}


def crm_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "crm_orders_data")


def refresh_normalized_into(wh: Warehouse, feeds: dict[str, DataFrame], since=None) -> None:
    """Re-normalizes the feeds (dates from ``since`` on, or the whole history)
    and replaces normalized rows by key; other rows stay."""
    if since is not None:
        feeds = {k: v.filter(F.col("date") >= F.lit(as_date(since))) for k, v in feeds.items()}
    ads = normalized_ads(feeds, deal_by=["date"])
    wh.upsert(MARKETING_ADS_NORMALIZED, ads, MARKETING_ADS_NORMALIZED.key, "replace", dealt=True)


def refresh_crm_sales_into(wh: Warehouse, orders: DataFrame, as_of, days: int | None = LOOKBACK_DAYS) -> None:
    """Recomputes daily CRM sales for the window and replaces them by key
    (null-safe, so untagged sales are replaced, not appended again)."""
    sales = crm_daily_sales(filter_lookback(orders, "order_date", as_of, days))
    wh.upsert(CRM_SALES_AGGREGATED, sales, CRM_SALES_AGGREGATED.key, "replace")


def refresh_daily_mart_into(wh: Warehouse, as_of, days: int | None = LOOKBACK_DAYS) -> None:
    """Rebuilds the mart's window from the stored normalized and CRM tables and
    replaces its rows by key; dates before the window stay.  Ads are shuffled once, by
    date, which serves both to group them and to store the mart."""
    ads = filter_lookback(wh.read(MARKETING_ADS_NORMALIZED), "date", as_of, days).repartition("date")
    sales = filter_lookback(wh.read(CRM_SALES_AGGREGATED), "date", as_of, days)
    wh.upsert(MARKETING_ADS_CRM_DAILY, daily_mart(ads, sales), MARKETING_ADS_CRM_DAILY.key, "replace", dealt=True)


def refresh_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds ``marketing_ads_normalized`` from the whole history of the three
    feed tables: one schema, costs in roubles, one row per key."""
    wh = Warehouse.fresh(spark, "refresh_normalized")
    refresh_normalized_into(wh, feed_tables(spark, data_dir))
    return wh.read(MARKETING_ADS_NORMALIZED)


def refresh_crm_sales(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Recomputes the recent daily CRM sales per source, medium and attributed
    campaign and upserts ``crm_sales_aggregated``."""
    wh = Warehouse.fresh(spark, "refresh_crm_sales")
    refresh_crm_sales_into(wh, crm_orders(spark, data_dir), as_of, days)
    return wh.read(CRM_SALES_AGGREGATED)


def refresh_daily_mart(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """The flagship refresh: recent daily spend against CRM orders, revenue and
    customers per date, platform and campaign, upserted into the mart.

    Only the window's dates are normalized and aggregated; the mart is then
    built from the stored tables, as the scheduled refresh does.
    """
    return refreshed_warehouse(spark, data_dir, as_of, days).read(MARKETING_ADS_CRM_DAILY)


def refreshed_warehouse(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, days: int = LOOKBACK_DAYS) -> Warehouse:
    """A new warehouse whose normalized, CRM and mart tables hold the window."""
    wh = Warehouse.fresh(spark, "refresh_daily_mart")
    refresh_normalized_into(wh, feed_tables(spark, data_dir), since=window_start(as_of, days))
    refresh_crm_sales_into(wh, crm_orders(spark, data_dir), as_of, days)
    refresh_daily_mart_into(wh, as_of, days)
    return wh


def backfill_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the whole daily mart, every dated ad row and order included."""
    wh = Warehouse.fresh(spark, "backfill_daily_mart")
    refresh_normalized_into(wh, feed_tables(spark, data_dir))
    refresh_crm_sales_into(wh, crm_orders(spark, data_dir), None, None)
    refresh_daily_mart_into(wh, None, None)
    return wh.read(MARKETING_ADS_CRM_DAILY)


def backfilled_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole-history mart computed without writing it (for reports built on it)."""
    ads = normalized_ads(feed_tables(spark, data_dir)).filter(F.col("date").isNotNull())
    sales = crm_daily_sales(filter_lookback(crm_orders(spark, data_dir), "order_date", None, None))
    return daily_mart(ads, sales)


def window_normalized(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, days: int | None = LOOKBACK_DAYS) -> DataFrame:
    """Normalized ad rows of the window (the whole history when ``days`` is
    None), one per normalized key as the stored table holds them, so a feed row
    imported twice counts once."""
    feeds = feed_tables(spark, data_dir)
    if days is not None:
        start = window_start(as_of, days)
        feeds = {k: v.filter(F.col("date") >= F.lit(start)) for k, v in feeds.items()}
    return normalized_ads(feeds)


def window_sales(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, days: int | None = LOOKBACK_DAYS) -> DataFrame:
    return crm_daily_sales(filter_lookback(crm_orders(spark, data_dir), "order_date", as_of, days))


def mart_as_written(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """The recent mart with the CRM measures used as grouping keys, as a plain
    GROUP BY over ads joined to per-medium sales groups them: one campaign-day
    may give several rows, and spend is repeated once per matching medium."""
    ads = window_normalized(spark, data_dir, as_of, days)
    return campaign_daily_rollup(ads, window_sales(spark, data_dir, as_of, days))


def crm_sales_by_raw_tag(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Recent CRM daily sales grouped on the stored campaign tag, each group
    labelled with the attributed campaign of its lowest order id."""
    orders = filter_lookback(crm_orders(spark, data_dir), "order_date", as_of, days)
    return crm_daily_sales_by_raw_tag(orders)
