"""Alerts on campaigns that overspend, raised by the report that shows it.

Each campaign's month keeps the latest cost of every ad and day in streaming state,
so a restated report replaces its old cost instead of adding to it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from adspark import functions as fn
from adspark.operators.versions import ARRIVAL, landed_metrics
from adspark.plans.refresh import window_normalized
from adspark.plans.store import Warehouse
from adspark.sources import table_path
from adspark.specs import FEEDS
from adspark.streaming.sources import file_stream

# Budgets rest on what campaigns spent before this day.
BUDGET_UNTIL = dt.date(2025, 12, 1)

KEY = ["source", "campaign", "month"]
ALERTS = "source string, campaign string, month date, alerted_at timestamp, spend_rub decimal(24,2), budget_rub double"
# The cost in kopecks of every ad and day so far, and whether the month was flagged.
STATE = "ads array<string>, costs array<bigint>, flagged boolean"


def monthly_budgets(ads: DataFrame, until: dt.date = BUDGET_UNTIL, days: int = 20) -> DataFrame:
    """A stand-in monthly budget per named campaign: ``days`` times its mean daily
    cost over its days with a cost before ``until``."""
    spent = ads.filter((F.col("date") < F.lit(until)) & F.col("campaign").isNotNull() & F.col("cost_rub").isNotNull())
    daily = spent.groupBy("source", "campaign", "date").agg(F.sum("cost_rub").alias("cost"))
    total = F.sum("cost").cast("double")
    return daily.groupBy("source", "campaign").agg((days * total / F.count("*")).alias("budget_rub"))


def _flag(key: tuple, reports: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Applies a month's new reports in the order in which they landed, up to the
    first landing after which the month is over budget."""
    ads, costs, flagged = state.get if state.exists else ([], [], False)
    rows = pd.concat(list(reports))
    if flagged:
        return
    held = dict(zip(ads, costs))
    budget = float(rows["budget_rub"].iloc[0])
    for landed_at, landing in rows.sort_values([*ARRIVAL, "kopecks"]).groupby("landed_at"):
        held.update(zip(landing["ad"], map(int, landing["kopecks"])))
        if (spent := sum(held.values())) > 100 * budget:
            state.update(([], [], True))
            yield pd.DataFrame([(*key, landed_at, Decimal(spent) / 100, budget)], columns=["source", "campaign", "month", "alerted_at", "spend_rub", "budget_rub"])
            return
    state.update((list(held), list(held.values()), False))


def overspend_alerts(landed: dict[str, DataFrame], budgets: DataFrame) -> DataFrame:
    """One row per campaign and month that went over budget: when the report landed
    that showed it, and the spend then.  ``landed``: the report streams by feed.

    Reports must arrive in the order in which they landed, those of one landing
    together, as landed files do.  Later corrections withdraw no alert.
    """
    costs = landed_metrics(landed).filter("campaign IS NOT NULL").select(
        "source", "campaign", fn.month_start("date").alias("month"), F.to_json(F.struct("date", "ad_group")).alias("ad"),
        (F.coalesce("cost_rub", F.lit(0)) * 100).cast("bigint").alias("kopecks"), *ARRIVAL,
    )
    return costs.join(budgets, ["source", "campaign"]).groupBy(*KEY).applyInPandasWithState(
        _flag, ALERTS, STATE, "append", GroupStateTimeout.NoTimeout
    )


def stream_alerts_into(spark: SparkSession, wh: Warehouse, paths: dict[str, str], budgets: DataFrame, max_files_per_trigger: int | None = None) -> None:
    """Appends the alerts of newly landed reports to ``overspend_alerts`` in ``wh``
    until the streams are caught up.  A later run goes on where this one stopped."""
    streams = {f.feed: file_stream(spark, paths[f.feed], f.landed.schema, max_files_per_trigger) for f in FEEDS}
    query = (
        overspend_alerts(streams, budgets)
        .writeStream.format("parquet")
        .option("path", wh.path("overspend_alerts"))
        .option("checkpointLocation", wh.path("_checkpoints/overspend_alerts"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_overspend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags each campaign on the landed report that takes its month over budget."""
    wh = Warehouse.fresh(spark, "stream_overspend_alerts")
    wh.append("budgets", monthly_budgets(window_normalized(spark, data_dir, days=None)))
    budgets = wh.read_side("budgets", "source string, campaign string, budget_rub double")
    stream_alerts_into(spark, wh, {f.feed: table_path(data_dir, f.landed.name) for f in FEEDS}, budgets)
    return wh.read_side("overspend_alerts", ALERTS)
