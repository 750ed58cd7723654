"""Repairs of the stored mart: days that late data made stale, and ad tags that no
sale can match."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.functions import CAMPAIGN_TAGS
from adspark.operators.mart import daily_mart
from adspark.operators.merge import differing_rows, null_safe_on
from adspark.operators.normalize import normalize_feed, one_row_per_key
from adspark.operators.sales import crm_daily_sales
from adspark.operators.tags import tag_repairs, with_repaired_tags
from adspark.plans.loads import arrived_after, choose_versions, import_feed, known_by, refresh_derived_into
from adspark.plans.refresh import crm_orders, refresh_crm_sales_into, refresh_daily_mart_into, window_normalized
from adspark.plans.store import Warehouse, batch_dates, date_in
from adspark.sources import landed_to_candidates, read_raw, split_rejects
from adspark.specs import (
    CRM_SALES_AGGREGATED,
    FEEDS,
    MARKETING_ADS_CRM_DAILY,
    MARKETING_ADS_NORMALIZED,
    FeedSpec,
    TableSpec,
)

# The last day whose exports the mart to repair was built from.
BUILT_ON = dt.date(2025, 12, 31)

# Measures whose values before and after a repair are reported.
REPORTED = (("cost_rub", "cost"), ("orders", "orders"), ("revenue", "revenue"))


def _store_changes(wh: Warehouse, spec: TableSpec, rows: DataFrame, dates: list, key=None, mode: str = "replace") -> list:
    """Merges those of ``rows`` that the table lacks or holds otherwise; returns
    their dates.  ``dates``: all dates that ``rows`` may have."""
    return wh.upsert(spec, differing_rows(rows, wh.read(spec, dates)), key or spec.key, mode).dates


def merge_landed(wh: Warehouse, feed: FeedSpec, landed: DataFrame) -> list:
    """Brings a feed table up to the newest landed version of every key, however old
    its day; returns the dates that changed."""
    valid, _ = split_rejects(landed_to_candidates(landed, feed))
    return _store_changes(wh, feed.table, choose_versions(valid, feed), batch_dates(valid), feed.key, "update")


def repair_mart_into(wh: Warehouse, landed: dict[str, DataFrame], orders: DataFrame, built_on) -> DataFrame:
    """Corrects the stored mart for what arrived since it was built, and returns one
    row per corrected mart row with its cost, orders and revenue before and after.

    ``landed``: all landed reports by feed; ``orders``: all orders; ``built_on``: the
    last UTC day whose exported orders the mart holds.  Only days with reports that
    changed or orders exported later are computed again, and only dates with a
    differing row are written.  Run again, it finds nothing to do.
    """
    wh.recover(*(f.table for f in FEEDS), MARKETING_ADS_NORMALIZED, CRM_SALES_AGGREGATED, MARKETING_ADS_CRM_DAILY)
    stale = set()
    for feed in FEEDS:
        dates = merge_landed(wh, feed, landed[feed.feed])
        ads = one_row_per_key(normalize_feed(wh.read(feed.table, dates), feed), MARKETING_ADS_NORMALIZED.key)
        stale.update(_store_changes(wh, MARKETING_ADS_NORMALIZED, ads, dates))
    dated = orders.filter("order_date IS NOT NULL")
    late = batch_dates(arrived_after(dated, "exported_at", built_on), "order_date")
    sales = crm_daily_sales(dated.filter(date_in("order_date", late)))
    stale.update(_store_changes(wh, CRM_SALES_AGGREGATED, sales, late))

    days = sorted(stale)
    held = wh.read(MARKETING_ADS_CRM_DAILY, days)
    mart = daily_mart(wh.read(MARKETING_ADS_NORMALIZED, days), wh.read(CRM_SALES_AGGREGATED, days))
    # The corrections are stored before the mart is, since they name its old values.
    run = f"mart_repairs/{uuid.uuid4().hex[:12]}"
    before = held.select(*[F.col(c).alias(f"_old_{c}") for c in held.columns])
    changed = differing_rows(mart, held)
    key = MARKETING_ADS_CRM_DAILY.key
    changed = changed.join(before, null_safe_on(changed, before, key, [f"_old_{c}" for c in key]), "left")
    wh.append(run, changed)
    changed = wh.read_side(run, changed.schema)
    wh.upsert(MARKETING_ADS_CRM_DAILY, changed.select(*held.columns), key)
    values = [F.col(c).alias(f"{name}_{when}") for column, name in REPORTED for c, when in ((f"_old_{column}", "before"), (column, "after"))]
    return changed.select(*key, *values)


def repair_stale_mart_days(spark: SparkSession, data_dir: str, built_on=BUILT_ON) -> DataFrame:
    """Builds the mart from the loaded feeds and the orders exported by ``built_on``,
    then corrects it for all landed reports and orders; returns what changed."""
    wh = Warehouse.fresh(spark, "repair_stale_mart_days")
    orders = crm_orders(spark, data_dir)
    for feed in FEEDS:
        import_feed(wh, spark, data_dir, feed)
    refresh_derived_into(wh, known_by(orders, "exported_at", built_on), None, None)
    return repair_mart_into(wh, {f.feed: read_raw(spark, data_dir, f.landed.name) for f in FEEDS}, orders, built_on)


def repair_tags_into(wh: Warehouse, ads: DataFrame, orders: DataFrame, tags=CAMPAIGN_TAGS) -> DataFrame:
    """Stores normalized ``ads`` with their tags mended and the daily mart built from
    them, and returns one row per wrong tag and campaign (:func:`tag_repairs`)."""
    run = uuid.uuid4().hex[:12]

    def kept(name: str, rows: DataFrame) -> DataFrame:
        wh.append(f"{name}/{run}", rows)
        return wh.read_side(f"{name}/{run}", rows.schema)

    # Ads are looked through several times, and computing them shuffles them.
    ads = kept("tag_repair_ads", ads)
    repairs = kept("tag_repairs", tag_repairs(ads, tags))
    mended = with_repaired_tags(ads, repairs).repartition("date")
    wh.upsert(MARKETING_ADS_NORMALIZED, mended, MARKETING_ADS_NORMALIZED.key, dealt=True)
    refresh_crm_sales_into(wh, orders, None, None)
    refresh_daily_mart_into(wh, None, None)
    return repairs


def repair_campaign_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mends the ad tags that no sale can match and rebuilds the daily mart with
    them; the feed tables stay as they are."""
    wh = Warehouse.fresh(spark, "repair_campaign_tags")
    return repair_tags_into(wh, window_normalized(spark, data_dir, days=None), crm_orders(spark, data_dir))
