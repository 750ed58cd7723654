"""Order-level cleaning, validation and distribution reports over CRM rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adspark import functions as fn
from adspark.operators.merge import latest_per_key
from adspark.specs import CRM_ORDERS_DATA, WIDE_RUB

# Traffic sources a CRM row may carry as stored.
KNOWN_SOURCES = ("google", "yandex", "facebook", "direct", "organic")


def by_order(orders: DataFrame) -> DataFrame:
    """The rows with an order id, those of an order in one partition.

    Few orders are exported twice, so combining rows before they are shuffled would
    hold and sort a whole input split and save hardly any.
    """
    return orders.filter(F.col("order_id").isNotNull()).repartition("order_id")


def dedupe_crm_orders(orders: DataFrame) -> DataFrame:
    """One current row per non-null order id: the latest export wins."""
    return latest_per_key(by_order(orders), ["order_id"], ["exported_at"]).select(*CRM_ORDERS_DATA.columns)


def crm_order_corrections(orders: DataFrame) -> DataFrame:
    """Orders exported more than once with different contents: number of
    distinct versions and the first and latest exported amounts.

    Columns that are not returned only tell versions apart, for which a digest will do.
    """
    shown = ["order_id", "exported_at", "order_amount_rub"]
    others = [part for c in orders.columns if c not in shown for part in (F.col(c), F.col(c).isNull())]
    versions = by_order(orders.select(*shown, F.xxhash64(*others).alias("others"))).distinct()
    return (
        versions.groupBy("order_id")
        .agg(
            F.count("*").alias("versions"),
            F.min("exported_at").alias("first_exported"),
            F.max("exported_at").alias("last_exported"),
            # Versions exported at the same instant are ordered by amount, so the
            # choice among them does not depend on how rows reach the task.
            F.min_by("order_amount_rub", F.struct("exported_at", "order_amount_rub")).alias("first_amount"),
            F.max_by("order_amount_rub", F.struct("exported_at", "order_amount_rub")).alias("last_amount"),
        )
        .filter(F.col("versions") >= 2)
    )


def order_checks() -> list[tuple[str, F.Column]]:
    """(name, failing condition) of each CRM row check."""
    oid, odate = F.col("order_id"), F.col("order_date")
    amount = F.col("order_amount_rub")
    id_day = F.regexp_extract(oid, r"^SO-([0-9]{8})-", 1)
    return [
        ("null_order_id", oid.isNull()),
        ("null_customer_id", F.col("customer_id").isNull()),
        ("null_order_date", odate.isNull()),
        ("null_amount", amount.isNull()),
        ("non_positive_amount", amount <= 0),
        ("unknown_source", F.col("utm_source").isNull() | ~F.col("utm_source").isin(*KNOWN_SOURCES)),
        (
            "date_mismatch",
            oid.isNotNull() & odate.isNotNull() & ((id_day == "") | (id_day != F.date_format(odate, "yyyyMMdd"))),
        ),
    ]


def with_reasons(orders: DataFrame) -> DataFrame:
    """Each row with the sorted names of the checks it fails."""
    names = [F.when(cond, F.lit(name)) for name, cond in order_checks()]
    reasons = F.array_sort(F.filter(F.array(*names), lambda x: x.isNotNull()))
    return orders.withColumn("reasons", reasons)


def quarantine_crm_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(validated rows, failing rows with their reasons)."""
    checked = with_reasons(orders)
    failing = checked.filter(F.size("reasons") > 0)
    passing = checked.filter(F.size("reasons") == 0).drop("reasons")
    return passing, failing


def crm_utm_consistency(orders: DataFrame) -> DataFrame:
    """Rows per stored (source, medium), with the medium the source implies."""
    counts = orders.groupBy("utm_source", "utm_medium").agg(F.count("*").alias("rows"))
    expected = fn.medium_for_source("utm_source")
    return counts.select(
        "utm_source",
        "utm_medium",
        expected.alias("expected_medium"),
        F.col("utm_medium").eqNullSafe(expected).alias("consistent"),
        "rows",
    )


def category_revenue_share(orders: DataFrame) -> DataFrame:
    """Monthly revenue and orders per cleaned product category, with each
    category's share of the month's revenue."""
    per = (
        orders.filter(F.col("order_date").isNotNull())
        .select(fn.month_start("order_date").alias("month"), fn.clean_text_key("product_category").alias("category"), "order_amount_rub", "order_id")
        .groupBy("month", "category")
        .agg(F.sum("order_amount_rub").cast(WIDE_RUB).alias("revenue"), F.count("order_id").alias("orders"))
    )
    totals = per.groupBy("month").agg(F.sum("revenue").alias("_total"))
    return per.join(totals, "month").select(
        "month", "category", "revenue", "orders", fn.ratio("revenue", "_total").alias("share")
    )


def daily_order_value_stats(orders: DataFrame) -> DataFrame:
    """Per order date: count, mean, minimum, maximum and sample standard
    deviation of the order amounts."""
    amount = F.col("order_amount_rub")
    return (
        orders.filter(F.col("order_date").isNotNull() & amount.isNotNull())
        .groupBy(F.col("order_date").alias("date"))
        .agg(
            F.count("*").alias("orders"),
            F.avg(amount.cast("double")).alias("mean_amount"),
            F.min(amount).alias("min_amount"),
            F.max(amount).alias("max_amount"),
            F.stddev_samp(amount.cast("double")).alias("std_amount"),
        )
    )


def approx_distinct_customers_daily(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per order date."""
    return (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy(F.col("order_date").alias("date"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))
    )


def approx_order_amount_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile order amounts per stored
    source (rank error about 1/accuracy of the group)."""
    q = F.percentile_approx(F.col("order_amount_rub").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per = orders.filter(F.col("order_amount_rub").isNotNull()).groupBy("utm_source").agg(q.alias("q"))
    return per.select("utm_source", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def source_daily_revenue_clean(orders: DataFrame) -> DataFrame:
    """Daily orders, revenue and distinct customers per cleaned source."""
    return (
        orders.filter(F.col("order_date").isNotNull())
        .select(F.col("order_date").alias("date"), fn.clean_source("utm_source").alias("source"), "order_id", "order_amount_rub", "customer_id")
        .groupBy("date", "source")
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("order_amount_rub").cast(WIDE_RUB).alias("revenue"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def current_orders(orders: DataFrame, *carried: str) -> DataFrame:
    """The dated orders as they stand, with their cleaned ``source`` and the columns
    named in ``carried``.

    Of each order id's exported versions the latest counts; versions exported
    together are ordered by amount, date, customer and source.  Rows without an
    order id have no versions, so each different one is an order.
    """
    cleaned = orders.withColumn("source", fn.clean_source("utm_source"))
    version = ["exported_at", "order_amount_rub", "order_date", "customer_id", "source", *carried]
    latest = (
        cleaned.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(F.struct(*version)).alias("latest"))
        .select("order_id", *(F.col("latest")[c].alias(c) for c in version))
    )
    single = orders.filter(F.col("order_id").isNull()).distinct().withColumn("source", fn.clean_source("utm_source"))
    return latest.unionByName(single.select("order_id", *version)).filter(F.col("order_date").isNotNull())


def net_revenue_daily(orders: DataFrame) -> DataFrame:
    """Per day and source: orders, sales, returns (as a positive number) and what
    is left of the sales.  A return counts on its own date."""
    amount = F.col("order_amount_rub")

    def total(rows: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, value)), F.lit(0)).cast(WIDE_RUB)

    daily = current_orders(orders).groupBy(F.col("order_date").alias("date"), "source").agg(
        F.count_if(amount.isNull() | (amount >= 0)).alias("orders"),
        total(amount > 0, amount).alias("sales"),
        total(amount < 0, -amount).alias("returns"),
    )
    return daily.withColumn("net_revenue", (F.col("sales") - F.col("returns")).cast(WIDE_RUB))


def attribute_orders(orders: DataFrame, rules=None) -> DataFrame:
    """Each CRM row with the campaign tag it is attributed to."""
    return orders.select(
        "order_id",
        "customer_id",
        "order_date",
        "utm_source",
        "product_category",
        fn.attributed_campaign("product_category", "utm_source", rules).alias("attributed_campaign"),
    )


def probable_double_orders(orders: DataFrame, guest: str, days: int = 3) -> DataFrame:
    """Orders that probably repeat an earlier one: same customer, amount and cleaned
    category under another id, at most ``days`` days after the order before it.

    ``guest`` is an account that many people share; its orders are left out.  Each
    order is compared with the one before it only, so n alike give n - 1 rows at most.
    """
    known = current_orders(orders, "product_category").filter(
        F.col("order_id").isNotNull() & (F.col("order_amount_rub") > 0) & (F.col("customer_id") != guest)
    )
    alike = Window.partitionBy("customer_id", "order_amount_rub", fn.clean_text_key("product_category")).orderBy("order_date", "order_id")
    paired = known.withColumns({"previous_order_id": F.lag("order_id").over(alike), "days_apart": F.datediff("order_date", F.lag("order_date").over(alike))})
    return paired.filter(F.col("days_apart") <= days).select(
        "order_id", "previous_order_id", "customer_id", "order_date", "days_apart", "order_amount_rub"
    )
