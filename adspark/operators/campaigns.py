"""Campaign reports over normalized ad rows and the daily mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adspark import functions as fn
from adspark.operators.mart import JOIN_KEY, join_ads_to_sales
from adspark.operators.sales import sales_by_tag
from adspark.specs import FEEDS, WIDE_RUB

SOURCE_OF_UTM = {f.utm_source: f.source for f in FEEDS}


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, spread_by: str, buckets: int = 64) -> DataFrame:
    """The best ``k`` rows of every group, ranked 1..k, in two phases.

    Phase one ranks within (group, hash bucket of ``spread_by``) and keeps
    ``k`` rows per bucket, so a group with very many rows is ranked by many
    tasks; phase two ranks the at most ``k * buckets`` survivors per group.
    """
    bucket = F.pmod(F.xxhash64(spread_by), F.lit(buckets))
    first = Window.partitionBy(*group, bucket).orderBy(*order)
    survivors = df.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k).drop("_r")
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= k)


def top_campaigns_by_spend(ads: DataFrame, k: int = 10) -> DataFrame:
    """Per platform, the ``k`` campaigns with the highest total rouble spend."""
    totals = (
        ads.filter(F.col("campaign").isNotNull())
        .groupBy("source", "campaign")
        .agg(F.sum("cost_rub").cast(WIDE_RUB).alias("cost_rub"))
    )
    order = [F.col("cost_rub").desc_nulls_last(), F.col("campaign").asc()]
    ranked = top_k_per_group(totals, ["source"], order, k, "campaign")
    return ranked.select("source", F.col("rank").cast("int").alias("rank"), "campaign", "cost_rub")


def ad_group_flight_summary(ads: DataFrame) -> DataFrame:
    """Per ad group: first and last day, days active, spend and clicks."""
    return (
        ads.filter(F.col("date").isNotNull())
        .groupBy("source", "campaign", "ad_group")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("date").alias("active_days"),
            F.sum("cost_rub").cast(WIDE_RUB).alias("cost_rub"),
            F.sum("clicks").alias("clicks"),
        )
    )


def weekly_source_rollup(ads: DataFrame) -> DataFrame:
    """Weekly (Monday-based) spend, traffic and conversions per platform with
    the number of distinct active campaigns."""
    return (
        ads.filter(F.col("date").isNotNull())
        .groupBy(fn.week_start("date").alias("week"), "source")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.sum("cost_rub").cast(WIDE_RUB).alias("cost_rub"),
            F.sum("conversions").cast("decimal(28,6)").alias("conversions"),
            F.count_distinct("campaign").alias("campaigns"),
        )
    )


def running_spend_to_date(ads: DataFrame) -> DataFrame:
    """Daily and cumulative spend of each campaign since its first day.

    The window runs over one row per campaign-day, so its size is bounded by
    the calendar, not by the ad rows."""
    daily = (
        ads.filter(F.col("campaign").isNotNull() & F.col("date").isNotNull())
        .groupBy("source", "campaign", "date")
        .agg(F.sum(F.coalesce("cost_rub", F.lit(0))).cast(WIDE_RUB).alias("daily_cost"))
    )
    w = Window.partitionBy("source", "campaign").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_cost", F.sum("daily_cost").over(w).cast(WIDE_RUB))


def ad_ctr_daily(ads: DataFrame) -> DataFrame:
    """Daily click-through rate per platform and campaign, in percent to two places."""
    per = ads.groupBy("date", "source", "campaign").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")
    )
    return per.withColumn("ctr_pct", fn.ctr_percent("clicks", "impressions"))


def device_click_share(google: DataFrame, yandex: DataFrame) -> DataFrame:
    """Monthly share of clicks by device on the two search platforms."""
    rows = google.select(F.lit("google_ads_data").alias("feed"), "date", "device", "clicks").unionByName(
        yandex.select(
            F.lit("yandex_direct_data").alias("feed"), "date", F.col("device_type").alias("device"), F.col("clicks_count").alias("clicks")
        )
    )
    per = (
        rows.filter(F.col("date").isNotNull())
        .groupBy("feed", fn.month_start("date").alias("month"), "device")
        .agg(F.sum("clicks").alias("clicks"))
    )
    totals = per.groupBy("feed", "month").agg(F.sum("clicks").alias("_total"))
    return per.join(totals, ["feed", "month"]).select(
        "feed", "month", "device", "clicks", fn.ratio("clicks", "_total").alias("share")
    )


def placement_ctr_facebook(fb: DataFrame) -> DataFrame:
    """Monthly click-through rate of Facebook ads by placement, from clicks and impressions."""
    per = (
        fb.filter(F.col("date").isNotNull())
        .groupBy(fn.month_start("date").alias("month"), "placement")
        .agg(F.sum("impr").alias("impressions"), F.sum("clk").alias("clicks"))
    )
    return per.withColumn("ctr_pct", fn.ctr_percent("clicks", "impressions"))


def traffic_anomaly_days(ads: DataFrame, lookback_days: int = 28, min_days: int = 14, sigmas: float = 3.0) -> DataFrame:
    """Campaign-days whose impressions exceed the mean plus ``sigmas`` population
    standard deviations of the previous ``lookback_days`` calendar days, when at
    least ``min_days`` of them have a value."""
    daily = (
        ads.filter(F.col("campaign").isNotNull() & F.col("date").isNotNull())
        .groupBy("source", "campaign", "date")
        .agg(F.sum("impressions").alias("impressions"))
        .filter(F.col("impressions").isNotNull())
        .withColumn("_day", F.unix_date("date"))
    )
    w = Window.partitionBy("source", "campaign").orderBy("_day").rangeBetween(-lookback_days, -1)
    x = F.col("impressions").cast("double")
    scored = daily.select(
        "source",
        "campaign",
        "date",
        "impressions",
        F.count(x).over(w).alias("_n"),
        F.avg(x).over(w).alias("baseline_mean"),
        F.stddev_pop(x).over(w).alias("baseline_std"),
    )
    flagged = scored.filter(
        (F.col("_n") >= min_days) & (x > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_std"))
    )
    return flagged.select("source", "campaign", "date", "impressions", "baseline_mean", "baseline_std")


def shared_tag_campaigns(ads: DataFrame) -> DataFrame:
    """Tags carried by two or more distinct campaigns of one platform on one day."""
    per = (
        ads.filter(F.col("utm_campaign").isNotNull() & F.col("campaign").isNotNull())
        .select("date", "source", "utm_campaign", "campaign")
        .distinct()
        .groupBy("date", "source", "utm_campaign")
        .agg(F.count("*").alias("campaigns"), F.array_sort(F.collect_list("campaign")).alias("campaign_names"))
    )
    return per.filter(F.col("campaigns") >= 2)


def unmatched_sales(ads: DataFrame, sales: DataFrame) -> DataFrame:
    """Per CRM source: orders and revenue, and the part no ad row carries
    (no normalized row with equal date, source tag and campaign tag)."""
    carried = ads.select(*JOIN_KEY).distinct().withColumn("_matched", F.lit(True))
    flagged = sales.join(carried, JOIN_KEY, "left")
    unmatched = F.col("_matched").isNull()
    return flagged.groupBy("utm_source").agg(
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast(WIDE_RUB).alias("revenue"),
        F.sum(F.when(unmatched, F.col("orders")).otherwise(0)).alias("unmatched_orders"),
        F.when(
            F.count("revenue") > 0, F.coalesce(F.sum(F.when(unmatched, F.col("revenue"))), F.lit(0))
        ).cast(WIDE_RUB).alias("unmatched_revenue"),
    )


def mart_key_collisions(ads: DataFrame, sales: DataFrame) -> DataFrame:
    """Campaign-days whose rows carry several campaign tags, or whose tags meet
    several CRM mediums, so the mart merges their measures."""
    mediums = sales.select(*JOIN_KEY, F.struct("utm_medium").alias("_medium")).distinct()
    out = (
        join_ads_to_sales(ads.select("date", "source", "campaign", "utm_source", "utm_campaign"), mediums)
        .groupBy("date", "source", "campaign")
        .agg(
            # Structs count a null tag or medium as a value; ads without sales have no struct.
            F.size(F.collect_set(F.struct("utm_campaign"))).cast("bigint").alias("tags"),
            F.size(F.collect_set("_medium")).cast("bigint").alias("mediums"),
        )
    )
    return out.filter((F.col("tags") > 1) | (F.col("mediums") > 1))


def spend_reconciliation(ads: DataFrame, mart: DataFrame) -> DataFrame:
    """Per date and platform: normalized spend, mart spend and their difference."""
    left = ads.groupBy("date", "source").agg(F.sum("cost_rub").cast(WIDE_RUB).alias("normalized_cost"))
    right = mart.groupBy("date", "source").agg(F.sum("cost_rub").cast(WIDE_RUB).alias("mart_cost"))
    out = left.join(right, ["date", "source"], "left")
    return out.withColumn("difference", (F.col("mart_cost") - F.col("normalized_cost")).cast(WIDE_RUB))


def proportional_revenue_split(ads: DataFrame, sales: DataFrame) -> DataFrame:
    """Each day-tag's revenue and orders split over the campaigns carrying the
    tag, in proportion to their clicks (equally when none has clicks)."""
    # Ads whose tags have no sales get no share.  Sales by tag are few, so they are sent
    # to the ads, and only the ads that meet one are grouped.
    tag_sales = sales_by_tag(sales).select(*JOIN_KEY, "orders", "revenue")
    sold = (
        ads.join(F.broadcast(tag_sales), JOIN_KEY)
        .groupBy("date", "source", "campaign", "utm_source", "utm_campaign", "orders", "revenue")
        .agg(F.sum(F.coalesce("clicks", F.lit(0))).alias("_clicks"))
    )
    per_tag = sold.groupBy(*JOIN_KEY).agg(F.sum("_clicks").alias("_tag_clicks"), F.count("*").alias("_n"))
    weighted = sold.join(F.broadcast(per_tag), JOIN_KEY)
    weight = F.when(F.col("_tag_clicks") > 0, F.col("_clicks") / F.col("_tag_clicks")).otherwise(1.0 / F.col("_n"))
    return weighted.groupBy("date", "source", "campaign").agg(
        F.sum(F.col("revenue").cast("double") * weight).alias("revenue_share"),
        F.sum(F.col("orders").cast("double") * weight).alias("orders_share"),
    )


def campaign_roas_daily(mart: DataFrame) -> DataFrame:
    """Per mart row: return on ad spend, cost per order and click-through rate."""
    return mart.select(
        "date",
        "source",
        "campaign",
        fn.ratio("revenue", "cost_rub").alias("roas"),
        fn.ratio("cost_rub", "orders").alias("cost_per_order"),
        fn.ratio(F.col("clicks") * 100, "impressions").alias("ctr_pct"),
    )


def campaign_cost_per_order(mart: DataFrame) -> DataFrame:
    """Whole-history spend, orders, revenue and cost per order per campaign."""
    per = mart.groupBy("source", "campaign").agg(
        F.sum("cost_rub").cast(WIDE_RUB).alias("cost_rub"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast(WIDE_RUB).alias("revenue"),
    )
    return per.withColumn("cost_per_order", fn.ratio("cost_rub", "orders"))


def channel_monthly_summary(ads: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly spend and traffic per platform next to the orders and revenue
    the CRM credits to that platform's source."""
    ad_side = (
        ads.filter(F.col("date").isNotNull())
        .groupBy(fn.month_start("date").alias("month"), "source")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.sum("cost_rub").cast(WIDE_RUB).alias("cost_rub"),
            F.sum("conversions").cast("decimal(28,6)").alias("conversions"),
        )
    )
    platform = None
    for utm, source in SOURCE_OF_UTM.items():
        platform = (F.when if platform is None else platform.when)(F.col("utm_source") == utm, F.lit(source))
    sale_side = (
        orders.filter(F.col("order_date").isNotNull())
        .select(fn.month_start("order_date").alias("month"), platform.alias("source"), "order_id", "order_amount_rub")
        .filter(F.col("source").isNotNull())
        .groupBy("month", "source")
        .agg(F.count("order_id").alias("orders"), F.sum("order_amount_rub").cast(WIDE_RUB).alias("revenue"))
    )
    return ad_side.join(sale_side, ["month", "source"], "full_outer")


def spend_revenue_regression(mart: DataFrame) -> DataFrame:
    """Per platform, least squares of daily revenue on daily spend:
    slope (marginal return), intercept, R squared and number of days."""
    daily = mart.groupBy("date", "source").agg(
        F.sum("cost_rub").cast("double").alias("x"), F.sum("revenue").cast("double").alias("y")
    ).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    fit = daily.groupBy("source").agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
        F.count("*").alias("days"),
        F.var_pop("x").alias("_vx"),
    )
    ok = (F.col("days") >= 2) & (F.col("_vx") > 0)
    return fit.select(
        "source",
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"),
        F.when(ok, F.col("r2")).alias("r2"),
        "days",
    )
