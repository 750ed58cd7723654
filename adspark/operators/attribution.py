"""Crediting sales to the ad days of the weeks before them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adspark.operators.mart import JOIN_KEY, campaign_day_ads
from adspark.operators.sales import sales_by_tag

TAG = ["utm_source", "utm_campaign"]


def lagged_revenue_shares(ads: DataFrame, sales: DataFrame, days: int = 14, half_life: int = 7) -> DataFrame:
    """Revenue and orders credited to each (date, source, campaign) of normalized ads.

    A day-tag's sales are split over the ads that carried its tag from ``days`` days
    before to the day itself, by their clicks, which count half as much for every
    ``half_life`` days of age; if none had a click, by age alone.  Sales without
    such ads are credited to nobody, so the shares of all others add up.

    A tag may have any number of ads.  Sales therefore meet the tag's daily totals,
    which gives each ad day the worth of a click (or of an ad), and the ads then
    look up their own day only: no ad is paired with every sale of its tag.
    """
    clicks = F.greatest(F.coalesce("clicks", F.lit(0)), F.lit(0))
    rows = campaign_day_ads(ads).select(*JOIN_KEY, "source", "campaign", clicks.alias("clicks"))
    totals = rows.groupBy(*JOIN_KEY).agg(F.sum("clicks").alias("clicks"), F.count("*").alias("ads"))

    sold = sales_by_tag(sales).select(
        F.col("date").alias("sold_on"), *TAG, F.coalesce("revenue", F.lit(0)).cast("double").alias("revenue"), F.col("orders").cast("double").alias("orders")
    )
    reached = sold.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(days))))
    reached = reached.withColumns({"date": F.date_sub("sold_on", F.col("before")), "weight": F.pow(F.lit(0.5), F.col("before") / half_life)})
    reached = reached.join(totals, JOIN_KEY)
    weights = reached.groupBy("sold_on", *TAG).agg(
        F.sum(F.col("clicks") * F.col("weight")).alias("by_clicks"), F.sum(F.col("ads") * F.col("weight")).alias("by_ads")
    )

    def worth(measure: str, clicked: Column, weight: str) -> Column:
        return F.sum(F.when(clicked, F.col(measure) * F.col("weight") / F.col(weight)).otherwise(0.0))

    clicked = F.col("by_clicks") > 0
    worths = reached.join(weights, ["sold_on", *TAG]).groupBy(*JOIN_KEY).agg(
        *[worth(m, clicked, "by_clicks").alias(f"{m}_per_click") for m in ("revenue", "orders")],
        *[worth(m, ~clicked, "by_ads").alias(f"{m}_per_ad") for m in ("revenue", "orders")],
    )
    return rows.join(worths, JOIN_KEY).groupBy("date", "source", "campaign").agg(
        *[F.sum(F.col("clicks") * F.col(f"{m}_per_click") + F.col(f"{m}_per_ad")).alias(f"{m}_share") for m in ("revenue", "orders")]
    )
