"""The history of reported ad metrics: what was known of a day, and when.

Platforms restate their reports.  Every state of a day's metrics is kept with the
days on which it was the latest, so any past report can be repeated as it was seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adspark import functions as fn
from adspark.operators.audits import landed_rows
from adspark.operators.merge import latest_per_key
from adspark.specs import FEEDS, MONEY

KEY = ["source", "date", "campaign", "ad_group"]
METRICS = ["impressions", "clicks", "cost_rub", "conversions"]
ARRIVAL = ["landed_at", "batch_id", "position"]


def landed_metrics(landed: dict[str, DataFrame]) -> DataFrame:
    """All landed rows with a valid date: key, metrics with costs in roubles, and the
    columns that order a key's versions."""
    source = F.create_map(*[F.lit(v) for f in FEEDS for v in (f.feed, f.source)])
    in_dollars = F.col("feed").isin(*[f.feed for f in FEEDS if f.cost_kind == "usd"])
    return landed_rows(landed).filter("date IS NOT NULL").select(
        source[F.col("feed")].alias("source"), "date", "campaign", "ad_group", "impressions", "clicks",
        F.when(in_dollars, fn.to_rub("cost")).otherwise(fn.round_rub("cost")).alias("cost_rub"),
        F.col("conversions").cast(MONEY).alias("conversions"), *ARRIVAL,
    )


def metric_versions(landed: dict[str, DataFrame]) -> DataFrame:
    """One row per unbroken run of days on which a key's latest landed metrics were
    the same, from ``known_from`` to ``known_to`` (null for the state that still
    holds), costs in roubles.

    A key is (source, date, campaign, ad_group), null equal to null.  Its state on a
    UTC day is the last row that had landed by its end.  Landed rows without a valid
    date are left out.  The intervals of a key neither overlap nor leave a gap.
    """
    rows = landed_metrics(landed).withColumn("known_from", fn.utc_day("landed_at"))
    daily = latest_per_key(rows, [*KEY, "known_from"], ARRIVAL)
    days = Window.partitionBy(*KEY).orderBy("known_from")
    before, first = F.lag(F.struct(*METRICS)).over(days), F.row_number().over(days) == 1
    changed = daily.withColumn("new", first | ~F.struct(*METRICS).eqNullSafe(before)).filter("new")
    return changed.select(*KEY, "known_from", F.date_sub(F.lead("known_from").over(days), 1).alias("known_to"), *METRICS)


def known_on(versions: DataFrame, day: dt.date) -> DataFrame:
    """The metrics as the platforms had reported them by the end of a UTC day."""
    return versions.filter((F.col("known_from") <= F.lit(day)) & (F.col("known_to").isNull() | (F.col("known_to") >= F.lit(day))))


def as_known(questions: DataFrame, versions: DataFrame, day_col: str = "as_of") -> DataFrame:
    """Each row of ``questions`` (the columns of a key and a day) with the metrics as
    they stood on that day; null if nothing had been reported by then."""
    asked = questions.select(*[F.col(c).alias(f"_asked_{c}") for c in KEY], *[F.col(c) for c in questions.columns if c not in KEY])
    day = F.col(day_col)
    same = [F.col(f"_asked_{c}").eqNullSafe(versions[c]) for c in KEY]
    held = (versions["known_from"] <= day) & (versions["known_to"].isNull() | (versions["known_to"] >= day))
    joined = asked.join(versions, [*same, held], "left")
    return joined.select(*[F.col(f"_asked_{c}").alias(c) for c in KEY], *[c for c in questions.columns if c not in KEY], *METRICS)
