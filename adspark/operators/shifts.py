"""Lasting shifts in a campaign's click rate.

A shift is where the days before and after differ most in rank (Pettitt's test), so
a single spike counts no more than any other high day.  Both sides of a shift are
searched again, until no stretch holds one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRETCHES = "source string, campaign string, start_date date, end_date date, days bigint, rate double"


def shift_at(rates: np.ndarray, least_days: int, risk: float) -> int | None:
    """The place of the first day after the strongest shift, or None if ``rates``
    would show one as strong by chance with a probability of ``risk`` or more."""
    n = len(rates)
    if n < 2 * least_days:
        return None
    ordered = np.sort(rates)
    higher = n - np.searchsorted(ordered, rates, side="right")
    lower = np.searchsorted(ordered, rates, side="left")
    # Pairs within the days before a split cancel out in the running sum.
    score = np.abs(np.cumsum(higher - lower))[least_days - 1 : n - least_days]
    strongest = int(score.argmax())
    chance = 2 * np.exp(-6.0 * float(score[strongest]) ** 2 / (float(n) ** 3 + float(n) ** 2))
    return strongest + least_days if chance < risk else None


def level_stretches(rates: np.ndarray, least_days: int, risk: float) -> list[tuple[int, int]]:
    """The stretches without a shift that ``rates`` falls into, as ranges."""
    found, waiting = [], [(0, len(rates))]
    while waiting:
        start, stop = waiting.pop()
        cut = shift_at(rates[start:stop], least_days, risk)
        if cut is None:
            found.append((start, stop))
        else:
            waiting += [(start, start + cut), (start + cut, stop)]
    return sorted(found)


def lasting_traffic_shifts(ads: DataFrame, least_days: int = 14, risk: float = 0.001) -> DataFrame:
    """Per named campaign, one row for each stretch of days at one click rate, with its
    median.  Every stretch but a campaign's first begins with a lasting shift.

    Days without clicks or positive impressions reported are skipped.  A campaign
    has one row per day here, so its whole history is small.
    """
    daily = ads.filter("campaign IS NOT NULL AND date IS NOT NULL").groupBy("source", "campaign", "date").agg(
        F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions")
    )
    rates = daily.filter("clicks IS NOT NULL AND impressions > 0").select(
        "source", "campaign", "date", (F.col("clicks").cast("double") / F.col("impressions")).alias("rate")
    )

    def split(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        rate, date = days["rate"].to_numpy(), days["date"].to_numpy()
        rows = [(*key, date[a], date[b - 1], b - a, float(np.median(rate[a:b]))) for a, b in level_stretches(rate, least_days, risk)]
        return pd.DataFrame(rows, columns=["source", "campaign", "start_date", "end_date", "days", "rate"])

    return rates.groupBy("source", "campaign").applyInPandas(split, STRETCHES)
