"""Ad-side jobs over a data folder: campaign reports, spend against sales
reports, feed audits and landed-report audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adspark.operators import audits as A
from adspark.operators import campaigns as K
from adspark.operators import cube
from adspark.operators import payback as P
from adspark.operators.attribution import lagged_revenue_shares
from adspark.operators.versions import metric_versions
from adspark.plans.refresh import (
    LOOKBACK_DAYS,
    REPORT_AS_OF,
    backfilled_mart,
    crm_orders,
    feed_tables,
    refreshed_warehouse,
    window_normalized,
    window_sales,
)
from adspark.plans.store import Warehouse
from adspark.sources import candidates_in_range, order_by_date, read_raw
from adspark.sources import flatten_google_batches as flatten
from adspark.specs import FEEDS, MARKETING_ADS_CRM_DAILY, MARKETING_ADS_NORMALIZED, YANDEX


def normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history normalized ad rows, one per key."""
    return window_normalized(spark, data_dir, days=None)


def all_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM daily sales over every dated order."""
    return window_sales(spark, data_dir, days=None)


def landed_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {f.feed: read_raw(spark, data_dir, f.landed.name) for f in FEEDS}


def top_campaigns_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten campaigns with the highest total rouble spend on each platform."""
    return K.top_campaigns_by_spend(normalized(spark, data_dir), 10)


def ad_group_flight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad group: when it ran, on how many days, and its rouble cost."""
    return K.ad_group_flight_summary(normalized(spark, data_dir))


def weekly_source_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly spend, traffic and conversions per platform, with active campaigns."""
    return K.weekly_source_rollup(normalized(spark, data_dir))


def running_spend_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative rouble spend of each campaign, day by day."""
    return K.running_spend_to_date(normalized(spark, data_dir))


def ad_ctr_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily click-through rate per platform and campaign."""
    return K.ad_ctr_daily(normalized(spark, data_dir))


def device_click_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of clicks by device on the two search platforms."""
    t = feed_tables(spark, data_dir)
    return K.device_click_share(t["google"], t["yandex"])


def placement_ctr_facebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly click-through rate of Facebook ads by placement."""
    return K.placement_ctr_facebook(feed_tables(spark, data_dir)["facebook"])


def traffic_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign-days whose impressions jump far above the recent level."""
    return K.traffic_anomaly_days(normalized(spark, data_dir))


def shared_tag_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags shared by several campaigns of one platform on one day."""
    return K.shared_tag_campaigns(normalized(spark, data_dir))


def unmatched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM sales that no ad row carries, per source."""
    return K.unmatched_sales(normalized(spark, data_dir), all_sales(spark, data_dir))


def mart_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign-days whose mart row merges several tags or several mediums."""
    return K.mart_key_collisions(normalized(spark, data_dir), all_sales(spark, data_dir))


def spend_reconciliation(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Mart spend against normalized spend per date and platform in the refresh
    window, as a refresh stored them: a difference is cost the mart lost or doubled."""
    wh = refreshed_warehouse(spark, data_dir, as_of, days)
    return K.spend_reconciliation(wh.read(MARKETING_ADS_NORMALIZED), wh.read(MARKETING_ADS_CRM_DAILY))


def proportional_revenue_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day-tag's sales split over its campaigns in proportion to clicks."""
    return K.proportional_revenue_split(normalized(spark, data_dir), all_sales(spark, data_dir))


def lagged_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order credited to the ad days of the two weeks before it, recent days more."""
    return lagged_revenue_shares(normalized(spark, data_dir), all_sales(spark, data_dir))


def spend_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, traffic, sales and customers by day, source and campaign tag with all
    their totals, for the dashboard."""
    return cube.spend_sales_cube(normalized(spark, data_dir), crm_orders(spark, data_dir))


def ad_metrics_as_known_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of the landed ad metrics with the days on which it was the latest."""
    return metric_versions(landed_tables(spark, data_dir))


def campaign_roas_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily return on ad spend, cost per order and click-through rate."""
    return K.campaign_roas_daily(backfilled_mart(spark, data_dir))


def campaign_cost_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history spend, orders, revenue and cost per order per campaign."""
    return K.campaign_cost_per_order(backfilled_mart(spark, data_dir))


def acquisition_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ad spend per platform against what the customers first won that
    month brought in each later month."""
    return P.acquisition_payback(crm_orders(spark, data_dir), normalized(spark, data_dir))


def channel_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend and traffic per platform next to the CRM's orders and revenue."""
    return K.channel_monthly_summary(normalized(spark, data_dir), crm_orders(spark, data_dir))


def spend_revenue_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per platform, a least-squares line of daily revenue against daily spend."""
    return K.spend_revenue_regression(backfilled_mart(spark, data_dir))


def duplicate_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys occurring more than once in the loaded feed tables."""
    return A.duplicate_feed_keys(feed_tables(spark, data_dir))


def feed_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct keys, date range and null campaigns per feed table."""
    return A.feed_row_audit(feed_tables(spark, data_dir))


def reporting_grid_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing report days inside each campaign and ad group's active period."""
    return A.reporting_grid_gaps(feed_tables(spark, data_dir))


def validate_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows failing each basic check, per feed; failing rows with their
    check names are written to a quarantine output."""
    checked = A.checked_landed_rows(A.landed_rows(landed_tables(spark, data_dir)))
    wh = Warehouse.fresh(spark, "validate_feed_rows")
    checked.filter("size(checks) > 0").write.parquet(wh.path("landed_quarantine"))
    return A.validate_feed_rows(checked)


def report_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, covered dates and landing times per feed and landing day."""
    return A.report_run_audit(A.landed_rows(landed_tables(spark, data_dir)))


def late_ad_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed ad keys whose first and last versions differ in clicks or cost."""
    return A.late_ad_restatements(A.landed_rows(landed_tables(spark, data_dir)))


def flatten_google_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed Google batches flattened to one row per result."""
    return flatten(read_raw(spark, data_dir, "google_ads_batches"))


def landed_rows_in_range(spark: SparkSession, data_dir: str, start="2025-12-20", end="2025-12-31") -> DataFrame:
    """Landed Yandex report rows whose report date lies in a range, ends included,
    in the order of their dates."""
    reports = read_raw(spark, data_dir, YANDEX.landed.name)
    return order_by_date(candidates_in_range(reports, YANDEX, start, end).select(*YANDEX.landed.columns))
