"""Runs over a warehouse that is kept: its first load and successive nights.

Every night records how its steps went in ``nightly_runs``, and a later night makes
up for those that failed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.plans.loads import LOAD_AS_OF, import_feed, known_by, refresh_derived_into, run_loads
from adspark.plans.refresh import LOOKBACK_DAYS, crm_orders
from adspark.plans.store import Warehouse, as_date
from adspark.specs import CRM_SALES_AGGREGATED, FEEDS, MARKETING_ADS_CRM_DAILY, MARKETING_ADS_NORMALIZED

DERIVED = (MARKETING_ADS_NORMALIZED, CRM_SALES_AGGREGATED, MARKETING_ADS_CRM_DAILY)

RUN_LOG = "nightly_runs"
RUN_LOG_SCHEMA = "night date, step string, status string, reason string"


def first_load_into(wh: Warehouse, spark: SparkSession, data_dir: str, as_of) -> None:
    """Creates the tables that are missing, loads the landed reports and builds the
    derived tables for all dates.  Existing tables keep their rows."""
    wh.create_tables(*(f.table for f in FEEDS), *DERIVED)
    errors: dict[str, Exception] = {}
    run_loads(wh, spark, data_dir, as_of, errors)
    if errors:
        raise RuntimeError(f"feed loads failed: {errors}") from next(iter(errors.values()))
    refresh_derived_into(wh, crm_orders(spark, data_dir), None, None)


def first_warehouse_load(spark: SparkSession, data_dir: str, as_of=LOAD_AS_OF) -> DataFrame:
    """The first run in an empty warehouse: creates its tables, loads the last 30
    days of landed reports and returns the mart built from them."""
    wh = Warehouse.fresh(spark, "first_warehouse_load")
    first_load_into(wh, spark, data_dir, as_of)
    return wh.read(MARKETING_ADS_CRM_DAILY)


def first_missed_night(wh: Warehouse) -> dt.date | None:
    """The first night without a refresh since the last one that had it."""
    refreshes = wh.read_side(RUN_LOG, RUN_LOG_SCHEMA).filter("step = 'refresh'")
    nights = refreshes.groupBy("night").agg(F.max(F.col("status") == "ok").alias("ok"))
    done = nights.agg(F.max(F.when(F.col("ok"), F.col("night")))).first()[0]
    missed = nights.filter(~F.col("ok"))
    return (missed.filter(F.col("night") > F.lit(done)) if done else missed).agg(F.min("night")).first()[0]


def run_night(wh: Warehouse, spark: SparkSession, data_dir: str, night, days: int = LOOKBACK_DAYS) -> bool:
    """One night on the tables the night before left, with the reports and orders
    that had arrived by its UTC day; returns whether it succeeded.

    If a load fails, the tables are not refreshed, and the next night goes back as
    many days further.  Normalized rows are rebuilt only for dates that tonight's
    loads can have changed, unless a night was missed or none has run yet.
    """
    night = as_date(night)
    missed = first_missed_night(wh)
    errors: dict[str, Exception] = {}
    reports = run_loads(wh, spark, data_dir, night, errors, seen_on=night)
    log = [(night, r.feed, r.status, str(errors[r.feed]) if r.feed in errors else None) for r in reports]
    if errors:
        log.append((night, "refresh", "skipped", "a load failed"))
    else:
        whole = missed or not wh.exists(MARKETING_ADS_NORMALIZED.name)
        back = max((night - missed).days, 0) if missed else 0
        try:
            orders = known_by(crm_orders(spark, data_dir), "exported_at", night)
            refresh_derived_into(wh, orders, night, days + back, None if whole else min(r.window_start for r in reports))
            log.append((night, "refresh", "ok", None))
        except Exception as error:
            log.append((night, "refresh", "failed", str(error)))
    wh.append(RUN_LOG, spark.createDataFrame(log, RUN_LOG_SCHEMA))
    return log[-1][2] == "ok"


def week_of_nightly_runs(spark: SparkSession, data_dir: str, last_night=LOAD_AS_OF, nights: int = 7) -> DataFrame:
    """The nightly refresh on successive nights over one warehouse, each adding only
    what is new; returns the whole mart after the last night."""
    wh = Warehouse.fresh(spark, "week_of_nightly_runs")
    for feed in FEEDS:
        import_feed(wh, spark, data_dir, feed)
    for ago in reversed(range(nights)):
        succeeded = run_night(wh, spark, data_dir, as_date(last_night) - dt.timedelta(days=ago))
    if not succeeded:
        reasons = wh.read_side(RUN_LOG, RUN_LOG_SCHEMA).filter(F.col("night") == F.lit(as_date(last_night)))
        raise RuntimeError(f"the last night failed: {reasons.collect()}")
    return wh.read(MARKETING_ADS_CRM_DAILY)
