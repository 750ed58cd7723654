"""Model-based views over the whole history: campaign performance segments, a
per-platform revenue forecast, lasting traffic shifts and a plan for the budget."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adspark.operators import budget, shifts
from adspark.operators import campaigns as K
from adspark.operators import forecast as P
from adspark.operators import segments as S
from adspark.plans.refresh import REPORT_AS_OF, window_normalized, window_sales


def _ads_and_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    ads = window_normalized(spark, data_dir, days=None)
    split = K.proportional_revenue_split(ads, window_sales(spark, data_dir, days=None))
    return ads, split


def campaign_performance_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Every platform's campaigns grouped into ``k`` performance segments by
    spend per day, click-through, conversion rate, return on spend and cost per
    order; segment 0 has the highest mean return on spend."""
    ads, split = _ads_and_split(spark, data_dir)
    return S.segment_campaigns(S.campaign_profiles(ads, split), k=k)


def revenue_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 28) -> DataFrame:
    """The next ``horizon_days`` of daily attributed revenue per ad platform,
    with a 95% band, from the spend and sales history."""
    ads, split = _ads_and_split(spark, data_dir)
    return P.revenue_forecast(P.daily_platform_series(ads, split), horizon_days)


def revenue_forecast_accuracy(spark: SparkSession, data_dir: str, holdout_days: int = 28) -> DataFrame:
    """Held-out accuracy of the forecast: per platform, the mean absolute error
    on the last ``holdout_days`` when fitted without them, next to a naive
    recent-mean forecast."""
    ads, split = _ads_and_split(spark, data_dir)
    return P.holdout_error(P.daily_platform_series(ads, split), holdout_days)


def lasting_traffic_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days from which each campaign's click rate changed for good, and its level
    between them."""
    return shifts.lasting_traffic_shifts(window_normalized(spark, data_dir, days=None))


def budget_shift_plan(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF, days: int = 28) -> DataFrame:
    """How to move the budget of the last ``days`` days between campaigns to where the
    next rouble earns most."""
    ads, split = _ads_and_split(spark, data_dir)
    return budget.budget_shift_plan(budget.response_curves(ads, split, as_of - dt.timedelta(days=days - 1), as_of))
