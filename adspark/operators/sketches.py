"""Distinct customers of any period from small stored summaries.

Daily counts of customers can't be added up, since a customer may order on several
days.  A sketch of a day's customers can be merged with those of other days, and
the estimate of the merged sketch is that of all their customers together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark import functions as fn
from adspark.specs import CUSTOMER_SKETCHES

# Registers of a sketch, as a power of two: a standard error of 0.8 %, at most 16 KB.
REGISTERS = 14


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """One sketch of the distinct customers per order date and cleaned source."""
    known = orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
    return known.groupBy(F.col("order_date").alias("date"), fn.clean_source("utm_source").alias("source")).agg(
        F.hll_sketch_agg("customer_id", REGISTERS).alias("customers")
    )


def merged_sketches(*sketches: DataFrame) -> DataFrame:
    """One sketch per date and source from several tables of them.  Merging a sketch
    twice changes nothing."""
    rows = sketches[0]
    for more in sketches[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy("date", "source").agg(F.hll_union_agg("customers").alias("customers")).select(*CUSTOMER_SKETCHES.columns)


def customers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimated customers per week and month, of each source and of all together."""
    period = F.struct(F.lit("week").alias("period"), fn.week_start("date").alias("period_start"))
    month = F.struct(F.lit("month").alias("period"), fn.month_start("date").alias("period_start"))
    one = F.struct(F.lit(False).alias("all_sources"), F.col("source").alias("source"))
    every = F.struct(F.lit(True).alias("all_sources"), F.lit(None).cast("string").alias("source"))
    spread = sketches.select("customers", "source", F.inline(F.array(period, month)))
    spread = spread.select("customers", "period", "period_start", F.explode(F.array(one, every)).alias("part"))
    return spread.groupBy("period", "period_start", "part.all_sources", "part.source").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("customers_estimate")
    )
