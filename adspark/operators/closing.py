"""Revenue that later exports change: what each closed month books, and what recent
days will probably come to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adspark import functions as fn
from adspark.specs import MONTHLY_BOOKINGS, WIDE_RUB

# Days after which an order's exports count as complete.
SETTLED_DAYS = 60


def monthly_bookings(orders: DataFrame) -> DataFrame:
    """What each month adds to the books: per month of export, month of order and
    cleaned source, the change in orders and net revenue against the month before.

    The books of a month hold the latest version of each order exported by its end,
    as :func:`~adspark.operators.orders.current_orders` chooses it.  So an order is
    booked when it is first exported; a later version takes the old one back and
    books itself, in the month of its own export.  Groups without a change have no row.
    """
    known = orders.filter(F.col("exported_at").isNotNull())
    source, booked = fn.clean_source("utm_source").alias("source"), fn.month_start(fn.utc_day("exported_at")).alias("booked_month")
    version = F.struct("exported_at", "order_amount_rub", "order_date", "customer_id", "source")
    latest = (
        known.filter(F.col("order_id").isNotNull())
        .select("*", source, booked)
        .groupBy("order_id", "booked_month")
        .agg(F.max(version).alias("now"))
        # One row for each month in which the order was exported.
        .withColumn("before", F.lag("now").over(Window.partitionBy("order_id").orderBy("booked_month")))
        .select("booked_month", "now", "before")
    )
    single = known.filter(F.col("order_id").isNull()).distinct().select("*", source, booked)
    single = single.select("booked_month", version.alias("now"), F.lit(None).cast(latest.schema["before"].dataType).alias("before"))

    sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("order")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("order")))
    entries = latest.unionByName(single).select("booked_month", F.inline(sides)).filter(F.col("order.order_date").isNotNull())
    amount = F.coalesce("order.order_amount_rub", F.lit(0))
    return (
        entries.groupBy("booked_month", fn.month_start("order.order_date").alias("order_month"), F.col("order.source").alias("source"))
        .agg(
            F.sum(F.when(amount >= 0, F.col("sign")).otherwise(0)).alias("orders_booked"),
            F.sum(F.when(F.col("sign") > 0, amount).otherwise(-amount)).cast(WIDE_RUB).alias("revenue_booked"),
        )
        .filter((F.col("orders_booked") != 0) | (F.col("revenue_booked") != 0))
        .select(*MONTHLY_BOOKINGS.columns)
    )


def expected_final_revenue(orders: DataFrame, as_of) -> DataFrame:
    """Revenue of the last ``SETTLED_DAYS`` days per source as exported by ``as_of``, and
    what it will come to if late exports arrive as they did for older orders.

    ``completeness`` is the share of older revenue, of all sources, that had been
    exported when its orders were as old as the day's are now.  Every exported row
    counts.  Where nothing tells the share, or it is zero, nothing is expected.
    """
    exported, today = fn.utc_day("exported_at"), F.lit(as_of).cast("date")
    seen = orders.filter((exported <= today) & (F.col("order_date") <= today)).select(
        "order_date",
        F.datediff(today, "order_date").alias("age"),
        F.greatest(F.datediff(exported, "order_date"), F.lit(0)).alias("lag"),
        fn.clean_source("utm_source").alias("source"),
        F.coalesce("order_amount_rub", F.lit(0)).alias("amount"),
    )
    # One row for each lag, those of SETTLED_DAYS and more together, so the running
    # sum is over a few rows whatever the number of orders.
    every_lag = orders.sparkSession.range(SETTLED_DAYS + 1).select(F.col("id").cast("int").alias("lag"), F.lit(0).cast("decimal(14,2)").alias("amount"))
    settled = seen.filter(F.col("age") >= SETTLED_DAYS).select(F.least("lag", F.lit(SETTLED_DAYS)).alias("lag"), "amount")
    by_lag = settled.unionByName(every_lag).groupBy("lag").agg(F.sum("amount").alias("amount"))
    so_far = Window.orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    in_all = Window.orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shares = by_lag.select(
        F.col("lag").alias("age"), fn.ratio(F.sum("amount").over(so_far), F.sum("amount").over(in_all)).alias("completeness")
    )
    recent = seen.filter(F.col("age") < SETTLED_DAYS).groupBy(F.col("order_date").alias("date"), "age", "source")
    return (
        recent.agg(F.sum("amount").cast(WIDE_RUB).alias("seen_revenue"))
        .join(shares, "age", "left")
        .select("date", "source", "seen_revenue", "completeness", fn.ratio("seen_revenue", "completeness").alias("expected_revenue"))
    )
