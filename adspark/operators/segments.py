"""Campaign performance segments.

Each campaign of each platform is profiled over its whole history (spend per
active day, click-through rate, conversion rate, return on spend and cost per
order) and the profiles are grouped with k-means.  Revenue and orders come
from the click-proportional split of each day-tag's sales, so campaigns that
share a tag are not each credited the tag's full revenue.

The profile is one aggregation over the ad rows plus one over the split
sales; clustering is Spark ML's distributed k-means over one row per
campaign.  Segments are numbered by their mean return on spend, best first,
so segment 0 is always the strongest group.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adspark.specs import WIDE_RUB

# Profile columns the segments are built from.
FEATURES = ("log_daily_spend", "ctr_pct", "conversion_rate", "roas", "log_orders_per_million")


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def _signed_log(c: Column) -> Column:
    """log(1 + |x|) with the sign of x: spend spans orders of magnitude and
    refunds can make a total negative."""
    return F.signum(c) * F.log1p(F.abs(c))


def campaign_profiles(ads: DataFrame, split_sales: DataFrame) -> DataFrame:
    """One row per (source, campaign): totals, active days and the ratios the
    segments are built from.

    ``ads`` are normalized ad rows; ``split_sales`` has ``revenue_share`` and
    ``orders_share`` per (date, source, campaign).
    """
    ad_side = ads.filter(F.col("date").isNotNull()).groupBy("source", "campaign").agg(
        F.count_distinct("date").alias("active_days"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("cost_rub").cast(WIDE_RUB).alias("cost_rub"),
        F.sum("conversions").cast("decimal(28,6)").alias("conversions"),
    )
    sale_side = split_sales.groupBy("source", "campaign").agg(
        F.sum("revenue_share").alias("revenue"), F.sum("orders_share").alias("orders")
    )
    joined = ad_side.join(sale_side, ad_side["source"].eqNullSafe(sale_side["source"]) & ad_side["campaign"].eqNullSafe(sale_side["campaign"]), "left").select(
        ad_side["*"], F.coalesce("revenue", F.lit(0.0)).alias("revenue"), F.coalesce("orders", F.lit(0.0)).alias("orders")
    )
    cost = F.col("cost_rub").cast("double")
    return joined.select(
        "*",
        _safe_ratio(F.col("clicks") * 100.0, F.col("impressions")).alias("ctr_pct"),
        _safe_ratio(F.col("conversions").cast("double"), F.col("clicks")).alias("conversion_rate"),
        _safe_ratio(F.col("revenue"), cost).alias("roas"),
        _safe_ratio(cost, F.col("orders")).alias("cost_per_order"),
        _signed_log(cost / F.col("active_days")).alias("log_daily_spend"),
    ).withColumn("log_orders_per_million", _signed_log(_safe_ratio(F.col("orders") * 1_000_000.0, cost)))


def segment_campaigns(profiles: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Adds ``segment`` (0 = highest mean return on spend) to campaign profiles.

    A missing ratio (no impressions, clicks, spend or orders) counts as 0 for
    clustering, which is the worst value of each, and features are standardized so none dominates by scale.
    """
    # Fitting passes over the profiles many times (scaling, k-means
    # initialization, every iteration); a reliable checkpoint computes the
    # aggregation once and cuts its lineage.
    filled = profiles.fillna(0.0, subset=list(FEATURES)).checkpoint()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed, maxIter=max_iter),
        ]
    )
    clustered = pipeline.fit(filled).transform(filled).drop("_raw", "_features")
    # At most k rows: the cluster order by mean return on spend.
    order = clustered.groupBy("_cluster").agg(F.avg(F.coalesce("roas", F.lit(0.0))).alias("_mean_roas"))
    order = order.withColumn("segment", F.row_number().over(Window.orderBy(F.desc("_mean_roas"), "_cluster")) - 1)
    return clustered.join(F.broadcast(order.select("_cluster", "segment", "_mean_roas")), "_cluster").select(
        *profiles.columns, "segment", F.col("_mean_roas").alias("segment_mean_roas")
    )
