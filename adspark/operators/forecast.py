"""Daily revenue forecast per ad platform.

The history is reduced in Spark to one row per (platform, day): spend and the
revenue attributed to the platform's ads (click-proportional split, so shared
tags are not double counted).  Each platform's daily series is then fitted on
its own, in one ``applyInPandas`` task per platform; the series has one row
per calendar day, so its size is bounded by the calendar, not by the data.

One model serves every platform and uses every day, a day counting half as much
as one ``HALF_LIFE_DAYS`` later.  It is a weighted least-squares regression of
daily revenue on spend and day of the week, pulled toward the weighted mean
revenue by as much as noise explains its fit: a clear relation is kept whole, and
a short or noisy history gives little more than its recent level.  Future spend
is the weighted mean spend of the same weekday.  The band is the forecast plus or
minus 1.96 weighted residual standard deviations.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The per-platform fit runs in Python workers; shipping this module's code with
# the task lets it run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORECAST_SCHEMA = (
    "source string, date date, spend_forecast double, revenue_forecast double, "
    "revenue_low double, revenue_high double, history_days bigint, fit_r2 double, regression_share double"
)

# The age at which a day counts half.  Over a year of four-week forecasts this
# beat the mean of the last four weeks on every platform.
HALF_LIFE_DAYS = 56

# Days whose mean revenue is the plain forecast that the model is held against.
PLAIN_DAYS = 28


def daily_platform_series(ads: DataFrame, split_sales: DataFrame) -> DataFrame:
    """(source, date, spend, revenue) per platform and day with any spend;
    revenue is 0 on days whose tags had no sales."""
    spend = ads.filter(F.col("date").isNotNull()).groupBy("source", "date").agg(
        F.sum("cost_rub").cast("double").alias("spend")
    )
    revenue = split_sales.groupBy("source", "date").agg(F.sum("revenue_share").alias("revenue"))
    return spend.join(revenue, ["source", "date"], "left").select(
        "source", "date", F.coalesce("spend", F.lit(0.0)).alias("spend"), F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )


def _design(spend: np.ndarray, weekday: np.ndarray) -> np.ndarray:
    return np.column_stack([spend, *((weekday == d).astype(float) for d in range(1, 7))])


def fit_and_forecast(series: pd.DataFrame, horizon_days: int, half_life_days: float = HALF_LIFE_DAYS) -> pd.DataFrame:
    """One platform's next ``horizon_days`` days of revenue (a pandas helper run
    per platform).  ``regression_share`` tells how much of the regression was
    kept: 1 all of it, 0 only the mean."""
    series = series.sort_values("date")
    dates = pd.to_datetime(series["date"])
    spend, revenue = series["spend"].to_numpy(dtype=float), series["revenue"].to_numpy(dtype=float)
    weekday = dates.dt.weekday.to_numpy()
    weight = 0.5 ** ((dates.max() - dates).dt.days.to_numpy(dtype=float) / half_life_days)
    weight /= weight.sum()

    x = _design(spend, weekday)
    x_mean, mean = weight @ x, weight @ revenue
    root = np.sqrt(weight)
    coef, _, rank, _ = np.linalg.lstsq(root[:, None] * (x - x_mean), root * (revenue - mean), rcond=None)
    fitted = (x - x_mean) @ coef
    # Weighted days are worth fewer even ones; those beyond the coefficients tell noise from signal.
    spare_days = max(1 / (weight**2).sum() - rank - 1, 0)
    signal = spare_days * (weight @ fitted**2)
    noise = rank * (weight @ (revenue - mean - fitted) ** 2)
    share = signal / (signal + noise) if signal > 0 else 0.0

    future = pd.date_range(dates.max() + pd.Timedelta(days=1), periods=horizon_days, freq="D")
    by_weekday = {d: np.average(spend[weekday == d], weights=weight[weekday == d]) for d in np.unique(weekday)}
    future_spend = np.array([by_weekday.get(d, weight @ spend) for d in future.weekday])
    forecast = mean + share * ((_design(future_spend, future.weekday.to_numpy()) - x_mean) @ coef)
    left = weight @ (revenue - mean - share * fitted) ** 2
    total = weight @ (revenue - mean) ** 2
    return pd.DataFrame(
        {
            "source": series["source"].iloc[0],
            "date": future.date,
            "spend_forecast": future_spend,
            "revenue_forecast": forecast,
            "revenue_low": forecast - 1.96 * np.sqrt(left),
            "revenue_high": forecast + 1.96 * np.sqrt(left),
            "history_days": len(series),
            "fit_r2": 1 - left / total if total > 0 else None,
            "regression_share": share,
        }
    )


def revenue_forecast(series: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Per platform, ``horizon_days`` of forecast daily revenue after its last
    day of history, from a (source, date, spend, revenue) daily series."""
    return series.groupBy("source").applyInPandas(lambda pdf: fit_and_forecast(pdf, horizon_days), FORECAST_SCHEMA)


def holdout_error(series: DataFrame, holdout_days: int = 28) -> DataFrame:
    """Mean absolute error per platform of forecasting the last
    ``holdout_days`` from the days before them, next to the error of simply
    repeating the mean revenue of the last ``PLAIN_DAYS`` fitted days."""
    last = series.groupBy("source").agg(F.max("date").alias("_last"))
    marked = series.join(last, "source").withColumn("_test", F.col("date") > F.date_sub("_last", holdout_days))
    train = marked.filter(~F.col("_test")).select(*series.columns)
    test = marked.filter(F.col("_test")).select("source", "date", F.col("revenue").alias("actual"))
    predicted = revenue_forecast(train, holdout_days).join(test, ["source", "date"])
    naive = train.join(
        train.groupBy("source").agg(F.max("date").alias("_end")), "source"
    ).filter(F.col("date") > F.date_sub("_end", PLAIN_DAYS)).groupBy("source").agg(F.avg("revenue").alias("_naive"))
    return predicted.join(naive, "source").groupBy("source").agg(
        F.avg(F.abs(F.col("revenue_forecast") - F.col("actual"))).alias("model_mae"),
        F.avg(F.abs(F.col("_naive") - F.col("actual"))).alias("naive_mae"),
        F.count("*").alias("days"),
    )
