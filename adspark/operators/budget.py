"""Moving a fixed ad budget to where the next rouble earns most.

A campaign's revenue is taken to grow with the root of its spend, so each further
rouble earns less.  The best plan then gives all campaigns the same return on the
next rouble, as far as their limits allow.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spends that one pass over the campaigns tries out.
TRIALS = 32


def response_curves(ads: DataFrame, revenue_shares: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per named campaign: ``current_spend``, its mean daily cost from ``start`` to
    ``end``, and ``k``, what the root of a rouble spent a day earned over its history."""
    cost = ads.filter("campaign IS NOT NULL").groupBy("source", "campaign", "date").agg(F.sum("cost_rub").alias("cost_rub"))
    daily = cost.join(revenue_shares.select("source", "campaign", "date", "revenue_share"), ["source", "campaign", "date"], "left")
    c, recent = F.col("cost_rub").cast("double"), F.col("date").between(F.lit(start), F.lit(end))
    earned = F.when(c > 0, F.coalesce("revenue_share", F.lit(0.0)) * F.sqrt(c))
    days = (end - start).days + 1
    curves = daily.groupBy("source", "campaign").agg(
        (F.sum(F.when(recent, F.col("cost_rub"))).cast("double") / days).alias("current_spend"),
        F.greatest(F.coalesce(F.sum(earned) / F.sum(F.when(c > 0, c)), F.lit(0.0)), F.lit(0.0)).alias("k"),
    )
    return curves.filter("current_spend > 0")


def _spend(scale: Column | float) -> Column:
    """What a campaign is to spend if all earn the same from the next rouble."""
    wanted = F.lit(scale) * F.col("k") * F.col("k")
    return F.least(F.greatest(wanted, F.col("current_spend") / 2), F.col("current_spend") * 2)


def _common_scale(curves: DataFrame, total: float) -> float:
    """The scale at which the campaigns' spends add up to ``total``.  Each pass tries
    many scales at once and keeps the two between which the total lies."""
    bounds = curves.filter("k > 0").agg(
        F.min(F.col("current_spend") / 2 / F.col("k") / F.col("k")), F.max(F.col("current_spend") * 2 / F.col("k") / F.col("k"))
    ).first()
    low, high = map(math.log, bounds)
    while high - low > 1e-9:
        tried = [low + (high - low) * i / TRIALS for i in range(TRIALS + 1)]
        sums = curves.agg(*[F.sum(_spend(math.exp(t))) for t in tried[1:-1]]).first()
        over = next((i for i, s in enumerate(sums, 1) if s >= total), TRIALS)
        low, high = tried[over - 1], tried[over]
    # Between two neighbouring limits the sum grows in a straight line.
    scale = math.exp((low + high) / 2)
    free = (F.col("current_spend") / 2 < F.lit(scale) * F.col("k") * F.col("k")) & (F.lit(scale) * F.col("k") * F.col("k") < F.col("current_spend") * 2)
    fixed, slope = curves.agg(F.sum(F.when(free, 0.0).otherwise(_spend(scale))), F.sum(F.when(free, F.col("k") * F.col("k")).otherwise(0.0))).first()
    return (total - fixed) / slope if slope else scale


def budget_shift_plan(curves: DataFrame) -> DataFrame:
    """Current and planned daily spend of every campaign and what each is expected to
    earn.  The total spend is kept, and a campaign gets from half to double its own.

    Campaigns that earn nothing keep half, or an equal multiple if the others can't
    take all of the rest.
    """
    curves = curves.checkpoint()
    sums = curves.agg(F.sum("current_spend"), F.sum(F.when(F.col("k") > 0, F.col("current_spend")))).first()
    total, earning = sums[0] or 0.0, sums[1] or 0.0
    idle = total - earning
    if 2 * earning + idle / 2 <= total:
        multiple = (total - 2 * earning) / idle if idle else 1.0
        planned = F.when(F.col("k") > 0, F.col("current_spend") * 2).otherwise(F.col("current_spend") * multiple)
    else:
        planned = _spend(_common_scale(curves, total))
    return curves.withColumn("planned_spend", planned).select(
        "source", "campaign", "current_spend", "planned_spend",
        (F.col("k") * F.sqrt("current_spend")).alias("current_revenue"), (F.col("k") * F.sqrt("planned_spend")).alias("planned_revenue"),
    )
