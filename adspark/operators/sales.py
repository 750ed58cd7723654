"""CRM orders to daily sales per source, medium and attributed campaign."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark import functions as fn
from adspark.specs import CRM_SALES_AGGREGATED, RUB


def filter_lookback(df: DataFrame, date_col: str, as_of, days: int | None = 7) -> DataFrame:
    """Rows dated on or after ``as_of - days`` (``days + 1`` calendar days up to
    ``as_of``, no upper bound).  ``days=None`` keeps every dated row."""
    c = F.col(date_col)
    if days is None:
        return df.filter(c.isNotNull())
    return df.filter(c >= F.lit(window_start(as_of, days)))


def window_start(as_of, days: int) -> dt.date:
    return _as_date(as_of) - dt.timedelta(days=days)


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def attribute_campaign(orders: DataFrame, rules=None, paid_sources=fn.PAID_SOURCES) -> DataFrame:
    """Each order row with the campaign tag it is attributed to
    (``attributed_campaign``): the first rule whose keyword the product
    category contains, for orders from a paid source only."""
    return orders.withColumn(
        "attributed_campaign", fn.attributed_campaign("product_category", "utm_source", rules, paid_sources)
    )


def _sales_measures():
    return [
        F.count("order_id").alias("orders"),
        F.sum("order_amount_rub").cast(RUB).alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    ]


def crm_daily_sales(orders: DataFrame, rules=None, paid_sources=fn.PAID_SOURCES) -> DataFrame:
    """Daily sales per (date, source, medium, attributed campaign).

    ``orders`` counts non-null order ids (repeats included), ``revenue`` sums
    amounts and ``customers`` counts distinct customers exactly.  Null keys
    form groups of their own.
    """
    tagged = orders.select(
        F.col("order_date").alias("date"),
        "utm_source",
        "utm_medium",
        fn.attributed_campaign("product_category", "utm_source", rules, paid_sources).alias("utm_campaign"),
        "order_id",
        "order_amount_rub",
        "customer_id",
    )
    out = tagged.groupBy("date", "utm_source", "utm_medium", "utm_campaign").agg(*_sales_measures())
    return out.select(*CRM_SALES_AGGREGATED.columns)


def crm_daily_sales_by_raw_tag(orders: DataFrame, rules=None, paid_sources=fn.PAID_SOURCES) -> DataFrame:
    """Daily sales grouped on the campaign tag as stored, each group labelled
    with the attributed campaign of its lowest order id."""
    tagged = orders.select(
        F.col("order_date").alias("date"),
        "utm_source",
        "utm_medium",
        F.col("utm_campaign").alias("raw_tag"),
        fn.attributed_campaign("product_category", "utm_source", rules, paid_sources).alias("attributed"),
        "order_id",
        "order_amount_rub",
        "customer_id",
    )
    # Rows with an order id sort first and by it; ties (a group of null ids)
    # take the least label, so the result is the same on every run.
    label_order = F.struct(F.col("order_id").isNull().alias("no_id"), F.col("order_id"), F.col("attributed"))
    out = tagged.groupBy("date", "utm_source", "utm_medium", "raw_tag").agg(
        F.min_by("attributed", label_order).alias("utm_campaign"), *_sales_measures()
    )
    return out.select(
        "date", "utm_source", "utm_medium", "raw_tag", "utm_campaign", "orders", "revenue", "customers"
    )


def sales_by_tag(sales: DataFrame) -> DataFrame:
    """Daily sales summed across mediums to the mart's join key.

    ``customers`` becomes an upper bound wherever two mediums share a tag.
    """
    return sales.groupBy("date", "utm_source", "utm_campaign").agg(
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("customers").alias("customers"),
    )
