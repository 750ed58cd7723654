"""Incremental loads of landed ad reports into the feed tables.

A load reads the target's latest loaded date, asks for the days after it (or
the last thirty days of an empty table) up to ``as_of``, rejects landed rows
whose date is not strict ``YYYY-MM-DD`` text, keeps the newest landed version
of each key and upserts the batch into the target: new keys are added, every
copy of a known key takes the batch's values and keeps the columns the
reports lack (device, ctr, placement).
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adspark.operators.merge import latest_per_key
from adspark.plans.refresh import (
    LOOKBACK_DAYS,
    crm_orders,
    refresh_crm_sales_into,
    refresh_daily_mart_into,
    refresh_normalized_into,
)
from adspark.plans.store import Warehouse, as_date
from adspark.sources import candidates_in_range, landed_to_candidates, read_raw, split_rejects
from adspark.specs import FEEDS, FEEDS_BY_NAME, MARKETING_ADS_CRM_DAILY, FeedSpec

# The landing run the loads are made for.
LOAD_AS_OF = dt.date(2026, 1, 10)
# Days an empty table's first load reaches back.
BOOTSTRAP_DAYS = 30

log = logging.getLogger(__name__)


def high_water_mark(df: DataFrame, date_col: str = "date"):
    """The latest loaded date, or None for a table with no dated row."""
    return df.agg(F.max(date_col)).first()[0]


def incremental_window(last_date, as_of, bootstrap_days: int = BOOTSTRAP_DAYS, overlap_days: int = 0):
    """(start, end) of the next load: from the day after ``last_date`` (minus
    ``overlap_days`` re-read days), or ``as_of - bootstrap_days`` for an empty
    table, through ``as_of``.  A start after the end means nothing to load."""
    as_of = as_date(as_of)
    if last_date is None:
        return as_of - dt.timedelta(days=bootstrap_days), as_of
    return as_date(last_date) + dt.timedelta(days=1 - overlap_days), as_of


def order_columns(feed: FeedSpec) -> list[str]:
    """How a key's landed versions are ordered; the greatest wins."""
    return ["landed_at", "batch_id", "position"] if feed.feed == "google" else ["landed_at"]


def choose_versions(candidates: DataFrame, feed: FeedSpec) -> DataFrame:
    """One candidate per key: the latest landed version."""
    order = order_columns(feed)
    slim = candidates.select(*feed.batch_columns, *order)
    return latest_per_key(slim, feed.key, order).select(*feed.batch_columns)


@dataclass
class LoadReport:
    feed: str
    window_start: dt.date | None
    window_end: dt.date | None
    candidates: int | None
    inserted: int | None
    updated: int | None
    rejected: int | None
    status: str


LOAD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("window_start", T.DateType()),
        T.StructField("window_end", T.DateType()),
        T.StructField("candidates", T.LongType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("updated", T.LongType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def rejects_name(feed: FeedSpec) -> str:
    """A new rejects folder for one load of a feed."""
    return f"rejects/{feed.table.name}/{uuid.uuid4().hex[:12]}"


def load_feed(
    wh: Warehouse,
    feed: FeedSpec,
    landed: DataFrame,
    as_of,
    overlap_days: int = 0,
    bootstrap_days: int = BOOTSTRAP_DAYS,
) -> LoadReport:
    """Loads one feed's landed rows into its table in ``wh``.

    Rejected rows (null or malformed date, whole landed table) are appended to
    a rejects output.  Raises on failure; the target is replaced only after the
    merge is staged.
    """
    wh.recover(feed.table)
    start, end = incremental_window(wh.latest_date(feed.table), as_of, bootstrap_days, overlap_days)
    _, rejects = split_rejects(landed_to_candidates(landed, feed))
    rejected = Observation()
    wh.append(rejects_name(feed), rejects.observe(rejected, F.count("*").alias("n")))
    report = LoadReport(feed.feed, start, end, 0, 0, 0, rejected.get["n"], "ok")
    if start <= end:
        batch = choose_versions(candidates_in_range(landed, feed, start, end), feed)
        merged = wh.upsert(feed.table, batch, feed.key, mode="update")
        report.candidates, report.inserted, report.updated = merged.rows, merged.inserted, merged.rows - merged.inserted
    return report


def _day_end(day) -> Column:
    return F.lit(dt.datetime.combine(as_date(day) + dt.timedelta(days=1), dt.time(), dt.timezone.utc))


def known_by(rows: DataFrame, column: str, day) -> DataFrame:
    """Rows that had arrived by the end of a UTC day; all rows if it is None."""
    return rows if day is None else rows.filter(F.col(column) < _day_end(day))


def arrived_after(rows: DataFrame, column: str, day) -> DataFrame:
    """Rows that arrived after the end of a UTC day."""
    return rows.filter(F.col(column) >= _day_end(day))


def incremental_load(
    wh: Warehouse, spark: SparkSession, data_dir: str, feed: FeedSpec, as_of, overlap_days: int = 0, seen_on=None
) -> LoadReport:
    """One feed's scheduled load: its landed table in ``data_dir`` is read
    under the declared schema and loaded into ``wh`` after the target's latest
    date, through ``as_of``.  With ``seen_on``, rows landed later are left out."""
    landed = known_by(read_raw(spark, data_dir, feed.landed.name), "landed_at", seen_on)
    return load_feed(wh, feed, landed, as_of, overlap_days)


def import_feed(wh: Warehouse, spark: SparkSession, data_dir: str, feed: FeedSpec) -> None:
    """First import of a feed table's loaded history into the warehouse."""
    wh.import_table(feed.table, read_raw(spark, data_dir, feed.table.name))


def _load_job(spark: SparkSession, data_dir: str, feed_name: str, as_of, overlap_days: int = 0) -> DataFrame:
    feed = FEEDS_BY_NAME[feed_name]
    wh = Warehouse.fresh(spark, f"load_{feed.table.name}")
    import_feed(wh, spark, data_dir, feed)
    incremental_load(wh, spark, data_dir, feed, as_of, overlap_days)
    return wh.read(feed.table)


def load_google_ads(spark: SparkSession, data_dir: str, as_of=LOAD_AS_OF) -> DataFrame:
    """Loads landed Google Ads response batches after the table's latest date,
    upserting by date, campaign and ad group; returns the table afterwards."""
    return _load_job(spark, data_dir, "google", as_of)


def load_yandex_direct(spark: SparkSession, data_dir: str, as_of=LOAD_AS_OF) -> DataFrame:
    """Loads landed Yandex Direct report rows after the table's latest date,
    upserting by date, campaign title and banner group."""
    return _load_job(spark, data_dir, "yandex", as_of)


def load_facebook_ads(spark: SparkSession, data_dir: str, as_of=LOAD_AS_OF) -> DataFrame:
    """Loads landed Facebook Ads report rows after the table's latest date,
    upserting by date, campaign and ad set."""
    return _load_job(spark, data_dir, "facebook", as_of)


def reload_google_recent_days(spark: SparkSession, data_dir: str, as_of=LOAD_AS_OF, overlap_days: int = 3) -> DataFrame:
    """The Google load re-reading the last three loaded days, so restated
    metrics replace older values."""
    return _load_job(spark, data_dir, "google", as_of, overlap_days)


def run_loads(
    wh: Warehouse, spark: SparkSession, data_dir: str, as_of, errors: dict[str, Exception] | None = None, seen_on=None
) -> list[LoadReport]:
    """Runs the Google, Yandex and Facebook loads in turn; a failed feed is
    logged and reported, and the others still run.  ``errors`` receives what went
    wrong, by feed."""
    reports = []
    for feed in FEEDS:
        start = end = None
        try:
            start, end = incremental_window(wh.latest_date(feed.table), as_of)
            reports.append(incremental_load(wh, spark, data_dir, feed, as_of, seen_on=seen_on))
        except Exception as error:
            log.exception("the load of feed %s failed", feed.feed)
            if errors is not None:
                errors[feed.feed] = error
            reports.append(LoadReport(feed.feed, start, end, None, None, None, None, "failed"))
    return reports


def reports_frame(spark: SparkSession, reports: list[LoadReport]) -> DataFrame:
    return spark.createDataFrame([tuple(asdict(r).values()) for r in reports], LOAD_REPORT_SCHEMA)


def run_feed_loads(spark: SparkSession, data_dir: str, as_of=LOAD_AS_OF) -> DataFrame:
    """Runs the three incremental loads and reports one status row per feed."""
    wh = Warehouse.fresh(spark, "run_feed_loads")
    for feed in FEEDS:
        import_feed(wh, spark, data_dir, feed)
    return reports_frame(spark, run_loads(wh, spark, data_dir, as_of))


def next_load_windows(
    spark: SparkSession, data_dir: str, as_of=LOAD_AS_OF, bootstrap_days: int = BOOTSTRAP_DAYS, overlap_days: int = 0
) -> DataFrame:
    """Per feed table: the latest loaded date and the next range a load would request."""
    as_of_lit = F.lit(as_date(as_of))
    parts = [
        read_raw(spark, data_dir, f.table.name).agg(F.max("date").alias("last_date")).select(
            F.lit(f.table.name).alias("feed"), "last_date"
        )
        for f in FEEDS
    ]
    marks = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return marks.select(
        "feed",
        "last_date",
        F.coalesce(F.date_add("last_date", 1 - overlap_days), F.date_sub(as_of_lit, bootstrap_days)).alias("window_start"),
        as_of_lit.alias("window_end"),
    )


def refresh_derived_into(wh: Warehouse, orders: DataFrame, as_of, days: int | None, since=None) -> None:
    """Refreshes the three derived tables from the loaded feeds: normalized ads of
    the dates from ``since`` on (all dates if None), CRM sales and the mart of the
    last ``days`` days (all dates if None)."""
    refresh_normalized_into(wh, {f.feed: wh.read(f.table) for f in FEEDS}, since)
    refresh_crm_sales_into(wh, orders, as_of, days)
    refresh_daily_mart_into(wh, as_of, days)


def nightly_refresh_into(wh: Warehouse, spark: SparkSession, data_dir: str, as_of, days: int = LOOKBACK_DAYS) -> list[LoadReport]:
    """The nightly run: load the three feeds, then refresh the normalized ads of
    the whole history, and CRM sales and the mart for the last week.

    Stops before the refresh if any load failed.  The next night then normalizes
    what the others had loaded.
    """
    errors: dict[str, Exception] = {}
    reports = run_loads(wh, spark, data_dir, as_of, errors)
    if errors:
        raise RuntimeError(f"feed loads failed: {errors}") from next(iter(errors.values()))
    refresh_derived_into(wh, crm_orders(spark, data_dir), as_of, days)
    return reports


def nightly_marketing_refresh(spark: SparkSession, data_dir: str, as_of=LOAD_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Nightly run over a data folder; returns the mart rows it wrote."""
    wh = Warehouse.fresh(spark, "nightly_marketing_refresh")
    for feed in FEEDS:
        import_feed(wh, spark, data_dir, feed)
    nightly_refresh_into(wh, spark, data_dir, as_of, days)
    start = as_date(as_of) - dt.timedelta(days=days)
    return wh.read(MARKETING_ADS_CRM_DAILY).filter(F.col("date") >= F.lit(start))

