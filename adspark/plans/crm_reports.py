"""CRM jobs over a data folder: customer reports, order cleaning and validation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.operators import closing
from adspark.operators import customers as C
from adspark.operators import orders as O
from adspark.operators import sketches as S
from adspark.operators.payback import GUEST_CUSTOMER
from adspark.plans.loads import known_by
from adspark.plans.refresh import crm_orders
from adspark.plans.store import Warehouse, batch_dates
from adspark.specs import CUSTOMER_SKETCHES, MONTHLY_BOOKINGS

# The last day whose exports the estimate of late revenue has seen.
LATE_REVENUE_AS_OF = dt.date(2025, 12, 31)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, revenue, first and last order dates, first source."""
    return C.customer_summary(crm_orders(spark, data_dir))


def new_vs_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new and returning customers per traffic source."""
    return C.new_vs_returning_customers(crm_orders(spark, data_dir))


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of each first-order month ordering again in each later month."""
    return C.monthly_cohort_retention(crm_orders(spark, data_dir))


def customer_repeat_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers who order again, by the source of their first order."""
    return C.customer_repeat_rate_by_source(crm_orders(spark, data_dir))


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty customers with the highest total order revenue."""
    return C.top_customers_by_revenue(crm_orders(spark, data_dir), 20)


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per cleaned product category and its share of the month."""
    return O.category_revenue_share(crm_orders(spark, data_dir))


def daily_order_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count, mean, minimum, maximum and standard deviation of order amounts."""
    return O.daily_order_value_stats(crm_orders(spark, data_dir))


def approx_distinct_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers ordering each day."""
    return O.approx_distinct_customers_daily(crm_orders(spark, data_dir))


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order amounts per source."""
    return O.approx_order_amount_quantiles(crm_orders(spark, data_dir))


def crm_order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders exported more than once with different contents."""
    return O.crm_order_corrections(crm_orders(spark, data_dir))


def dedupe_crm_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per order id, the latest export winning."""
    return O.dedupe_crm_orders(crm_orders(spark, data_dir))


def net_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales, returns and net revenue per source, each order counted once
    in its latest version."""
    return O.net_revenue_daily(crm_orders(spark, data_dir))


def attribute_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CRM row with the campaign tag it is attributed to."""
    return O.attribute_orders(crm_orders(spark, data_dir))


def quarantine_crm_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates CRM rows: passing rows go to a validated table, failing rows
    with their reasons to a quarantine table, which is returned."""
    passing, failing = O.quarantine_crm_orders(crm_orders(spark, data_dir))
    wh = Warehouse.fresh(spark, "quarantine_crm_orders")
    passing.write.parquet(wh.path("crm_orders_validated"))
    failing.write.parquet(wh.path("crm_orders_quarantine"))
    return spark.read.schema(failing.schema).parquet(wh.path("crm_orders_quarantine"))


def crm_utm_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per source and medium, with the medium the source implies."""
    return O.crm_utm_consistency(crm_orders(spark, data_dir))


def source_daily_revenue_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders, revenue and customers per cleaned traffic source."""
    return O.source_daily_revenue_clean(crm_orders(spark, data_dir))


def probable_double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that were probably entered twice under different ids."""
    return O.probable_double_orders(crm_orders(spark, data_dir), GUEST_CUSTOMER)


def add_customer_sketches(wh: Warehouse, orders: DataFrame) -> None:
    """Adds orders to the stored daily sketches of customers.  Only the days that the
    orders carry are touched, and orders added twice count once."""
    new = S.daily_customer_sketches(orders)
    held = wh.read(CUSTOMER_SKETCHES, batch_dates(orders, "order_date"))
    wh.upsert(CUSTOMER_SKETCHES, S.merged_sketches(held, new), CUSTOMER_SKETCHES.key)


def customers_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per week and month, by source and in all, from
    stored daily sketches alone."""
    wh = Warehouse.fresh(spark, "customers_any_period")
    add_customer_sketches(wh, crm_orders(spark, data_dir))
    return S.customers_per_period(wh.read(CUSTOMER_SKETCHES))


def close_months(wh: Warehouse, orders: DataFrame, through: dt.date | None = None) -> None:
    """Writes the bookings of the months that ended by ``through`` (all exported ones
    if it is None) and are not closed yet; closed months are never written again.

    The months up to the last one with a booking are closed, so a month's exports must
    have landed before it is closed.  Only orders exported since then are looked at.
    """
    known = known_by(orders, "exported_at", through)
    closed = wh.latest_date(MONTHLY_BOOKINGS)
    if closed:
        new = known.filter(F.col("exported_at") >= F.lit(dt.datetime.combine(_next_month(closed), dt.time(), dt.timezone.utc)))
        touched = new.filter(F.col("order_id").isNotNull()).select("order_id").distinct()
        known = known.join(touched, "order_id", "left_semi").unionByName(new.filter(F.col("order_id").isNull()))
    bookings = closing.monthly_bookings(known)
    if closed:
        bookings = bookings.filter(F.col("booked_month") > F.lit(closed))
    if through:
        month = through.replace(day=1)
        ended = _next_month(month) == through + dt.timedelta(days=1)
        bookings = bookings.filter(F.col("booked_month") <= F.lit(month) if ended else F.col("booked_month") < F.lit(month))
    wh.upsert(MONTHLY_BOOKINGS, bookings, MONTHLY_BOOKINGS.key)


def _next_month(month: dt.date) -> dt.date:
    return (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def monthly_revenue_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each month booked when it was closed: new orders, and corrections and
    returns of earlier months' orders that became known in it."""
    wh = Warehouse.fresh(spark, "monthly_revenue_close")
    close_months(wh, crm_orders(spark, data_dir))
    return wh.read(MONTHLY_BOOKINGS)


def expected_final_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last weeks' revenue as exported so far, and once late exports have arrived."""
    return closing.expected_final_revenue(crm_orders(spark, data_dir), LATE_REVENUE_AS_OF)
