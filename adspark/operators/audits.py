"""Load audits of the feed tables and the landed report runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adspark import functions as fn
from adspark.sources import flatten_google_batches
from adspark.specs import FEEDS, MONEY, FeedSpec

AUDIT_COLUMNS = ["feed", "date", "campaign", "ad_group"]


def _keyed(df: DataFrame, feed: FeedSpec, label: str) -> DataFrame:
    """A feed table's rows with its key under common names and the whole row."""
    return df.select(
        F.lit(label).alias("feed"),
        "date",
        F.col(feed.campaign).alias("campaign"),
        F.col(feed.ad_group).alias("ad_group"),
        F.struct(*df.columns).alias("_row"),
    )


def duplicate_feed_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys occurring in more than one row of a feed table, with the number of
    rows and of distinct whole rows among them.  Copies are first counted per
    whole row, a map-side combined aggregate, so a much repeated key is
    reduced before it is shuffled."""
    parts = []
    for feed in FEEDS:
        keyed = _keyed(tables[feed.feed], feed, feed.table.name)
        per_version = keyed.groupBy(*AUDIT_COLUMNS, "_row").agg(F.count("*").alias("_n"))
        parts.append(
            per_version.groupBy(*AUDIT_COLUMNS).agg(
                F.sum("_n").alias("copies"), F.count("*").alias("distinct_versions")
            )
        )
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.filter(F.col("copies") > 1)


def feed_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per feed table, the plainest load audit."""
    parts = [tables[f.feed].select(F.lit(f.table.name).alias("feed")) for f in FEEDS if f.feed in tables]
    return reduce(lambda a, b: a.unionByName(b), parts).groupBy("feed").count().withColumnRenamed("count", "rows")


def feed_row_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per feed table: rows, distinct keys (null a value), date range and rows
    with a null campaign."""
    parts = []
    for feed in FEEDS:
        df = tables[feed.feed]
        key = F.struct("date", F.col(feed.campaign), F.col(feed.ad_group))
        parts.append(
            df.agg(
                F.count("*").alias("rows"),
                F.count_distinct(key).alias("distinct_keys"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
                F.sum(F.col(feed.campaign).isNull().cast("long")).alias("null_campaign_rows"),
            ).select(F.lit(feed.table.name).alias("feed"), "*")
        )
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.withColumn("null_campaign_rows", F.coalesce("null_campaign_rows", F.lit(0)))


def reporting_grid(series: DataFrame, step_days: int = 1) -> DataFrame:
    """Every calendar day (every ``step_days``) of each series' period, from
    ``first_date`` to ``last_date`` inclusive."""
    days = F.sequence("first_date", "last_date", F.expr(f"INTERVAL {int(step_days)} DAY"))
    return series.select(*[c for c in series.columns if c not in ("first_date", "last_date")], F.explode(days).alias("date"))


def reporting_grid_gaps(tables: dict[str, DataFrame]) -> DataFrame:
    """Days inside each (feed, campaign, ad group) series' active period with
    no row in the feed table.  The calendar of a series is bounded by its
    date span, never by its row count."""
    parts = []
    for feed in FEEDS:
        df = tables[feed.feed].select(
            F.lit(feed.table.name).alias("feed"),
            F.col(feed.campaign).alias("campaign"),
            F.col(feed.ad_group).alias("ad_group"),
            "date",
        ).filter(F.col("campaign").isNotNull() & F.col("ad_group").isNotNull() & F.col("date").isNotNull())
        parts.append(df)
    rows = reduce(lambda a, b: a.unionByName(b), parts)
    present = rows.distinct()
    series = rows.groupBy("feed", "campaign", "ad_group").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    grid = reporting_grid(series)
    return grid.join(present, ["feed", "campaign", "ad_group", "date"], "left_anti")


def landed_rows(landed: dict[str, DataFrame]) -> DataFrame:
    """All landed rows (Google: results) of the three feeds in one shape:
    feed, report unit (file or batch), date text and parsed date, key, clicks,
    impressions, cost in the feed's currency, conversions, landing order."""
    google = flatten_google_batches(landed["google"]).select(
        F.lit("google").alias("feed"),
        F.col("batch_id").cast("string").alias("unit"),
        "date_text",
        "date",
        F.col("campaign_name").alias("campaign"),
        F.col("ad_group_name").alias("ad_group"),
        "impressions",
        "clicks",
        F.col("cost_usd").cast(MONEY).alias("cost"),
        "conversions",
        "landed_at",
        "batch_id",
        "position",
    )
    parts = [google]
    for feed in FEEDS:
        if feed.feed == "google":
            continue
        df = landed[feed.feed]
        parts.append(
            df.select(
                F.lit(feed.feed).alias("feed"),
                F.col("report_file").alias("unit"),
                F.col("date").alias("date_text"),
                fn.parse_date("date").alias("date"),
                F.col(feed.campaign).alias("campaign"),
                F.col(feed.ad_group).alias("ad_group"),
                F.col(feed.impressions).alias("impressions"),
                F.col(feed.clicks).alias("clicks"),
                F.col(feed.cost).cast(MONEY).alias("cost"),
                F.col(feed.conversions).alias("conversions"),
                "landed_at",
                F.lit(None).cast("long").alias("batch_id"),
                F.lit(None).cast("int").alias("position"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


CHECKS = ["bad_date", "null_key", "null_metric", "clicks_over_impressions", "negative_cost", "duplicate_in_report"]


def _check_conditions() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("bad_date", c("date").isNull()),
        ("null_key", c("campaign").isNull() | c("ad_group").isNull()),
        ("null_metric", c("impressions").isNull() | c("clicks").isNull() | c("cost").isNull() | c("conversions").isNull()),
        ("clicks_over_impressions", c("clicks") > c("impressions")),
        ("negative_cost", c("cost") < 0),
        ("duplicate_in_report", c("_dups") > 1),
    ]


def checked_landed_rows(rows: DataFrame) -> DataFrame:
    """Landed rows with the names of the checks each fails.

    Repeats within a report are found by counting per (unit, date text, key)
    and joining the counts back, not by a window, so a key repeated very many
    times is counted map-side."""
    unit_key = ["feed", "unit", "date_text", "campaign", "ad_group"]
    counts = rows.groupBy(*unit_key).agg(F.count("*").alias("_dups"))
    counts = counts.select(*[F.col(k).alias(f"_k_{k}") for k in unit_key], "_dups")
    on = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in unit_key])
    joined = rows.join(counts, on, "left").drop(*[f"_k_{k}" for k in unit_key])
    names = [F.when(cond, F.lit(name)) for name, cond in _check_conditions()]
    return joined.withColumn("checks", F.filter(F.array(*names), lambda x: x.isNotNull())).drop("_dups")


def validate_feed_rows(checked: DataFrame) -> DataFrame:
    """Per feed and check: rows failing it (zeros included) and their share of
    the feed's landed rows."""
    sums = [F.sum(F.array_contains("checks", name).cast("long")).alias(name) for name in CHECKS]
    per_feed = checked.groupBy("feed").agg(F.count("*").alias("_total"), *sums)
    feeds = checked.sparkSession.createDataFrame([(f.feed,) for f in FEEDS], "feed string")
    every_feed = feeds.join(per_feed, "feed", "left")
    stack = ", ".join(f"'{n}', {n}" for n in CHECKS)
    out = every_feed.select("feed", "_total", F.expr(f"stack({len(CHECKS)}, {stack}) AS (check, rows)"))
    return out.select(
        "feed",
        "check",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.when(F.col("_total") > 0, F.col("rows") / F.col("_total")).alias("share"),
    )


def report_run_audit(rows: DataFrame) -> DataFrame:
    """Per feed and UTC landing day: rows, valid rows, covered dates, distinct
    keys among valid rows and first and last landing times."""
    valid = F.col("date").isNotNull()
    return rows.groupBy("feed", fn.utc_day("landed_at").alias("landing_day")).agg(
        F.count("*").alias("rows"),
        F.sum(valid.cast("long")).alias("valid_rows"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count_distinct(F.when(valid, F.struct("date", "campaign", "ad_group"))).alias("distinct_keys"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def late_ad_restatements(rows: DataFrame) -> DataFrame:
    """Per landed key with two or more versions whose first and last differ in
    clicks or cost: the number of versions and both values."""
    # Versions landed at the same instant are ordered by their values, so the
    # first and last chosen among them are the same on every run.
    order = F.struct("landed_at", "batch_id", "position", "clicks", "cost")
    per = (
        rows.filter(F.col("date").isNotNull())
        .groupBy("feed", "date", "campaign", "ad_group")
        .agg(
            F.count("*").alias("versions"),
            F.min_by(F.struct("clicks", "cost"), order).alias("_first"),
            F.max_by(F.struct("clicks", "cost"), order).alias("_last"),
        )
    )
    changed = ~F.col("_first.clicks").eqNullSafe(F.col("_last.clicks")) | ~F.col("_first.cost").eqNullSafe(F.col("_last.cost"))
    return per.filter((F.col("versions") >= 2) & changed).select(
        "feed",
        "date",
        "campaign",
        "ad_group",
        "versions",
        F.col("_first.clicks").alias("clicks_first"),
        F.col("_last.clicks").alias("clicks_last"),
        F.col("_first.cost").alias("cost_first"),
        F.col("_last.cost").alias("cost_last"),
    )
