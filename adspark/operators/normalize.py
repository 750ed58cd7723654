"""Ad feeds to one schema: ``marketing_ads_normalized``.

Each platform's columns are renamed onto the normalized schema, tagged with the
platform's source label and, for dollar feeds, converted to roubles at a fixed
rate.  The three feeds are then unioned; ``source`` is part of the key, so
their keys never collide.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark import functions as fn
from adspark.specs import FACEBOOK, GOOGLE, MARKETING_ADS_NORMALIZED, MONEY, YANDEX, FeedSpec


def normalize_feed(df: DataFrame, feed: FeedSpec, usd_rub=fn.USD_RUB) -> DataFrame:
    """Maps one feed's rows to the eleven normalized columns."""
    cost = fn.to_rub(feed.cost, usd_rub) if feed.cost_kind == "usd" else fn.round_rub(feed.cost)
    return df.select(
        F.col("date"),
        F.col(feed.campaign).alias("campaign"),
        F.col(feed.ad_group).alias("ad_group"),
        F.lit(feed.source).alias("source"),
        F.col(feed.impressions).cast("long").alias("impressions"),
        F.col(feed.clicks).cast("long").alias("clicks"),
        cost.alias("cost_rub"),
        F.col(feed.conversions).cast(MONEY).alias("conversions"),
        "utm_source",
        "utm_medium",
        "utm_campaign",
    )


def union_ad_feeds(*normalized: DataFrame) -> DataFrame:
    """``UNION ALL`` of normalized feeds, matched by column name."""
    return reduce(lambda a, b: a.unionByName(b), normalized)


def one_row_per_key(df: DataFrame, key: tuple[str, ...] | list[str]) -> DataFrame:
    """Collapses rows sharing a key (null matching null) to one deterministic row.

    Imported copies of a feed row are identical, so this keeps their content;
    the aggregate is combined map-side, so a key with many copies never lands
    whole in one task.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    collapsed = df.groupBy(*key).agg(F.max(F.struct(*rest)).alias("_row"))
    return collapsed.select(*key, *[F.col("_row")[c].alias(c) for c in rest]).select(*df.columns)


def normalized_ads(feeds: dict[str, DataFrame], usd_rub=fn.USD_RUB, deal_by: Sequence[str] = ("date", "source", "campaign")) -> DataFrame:
    """Normalized rows of the three feed tables, one per normalized key.

    ``feeds`` maps feed names (google, yandex, facebook) to feed-table rows.  Rows are
    dealt by campaign and day, so that what is grouped by these later, as the mart is,
    needs no shuffle of its own.  Dealt by date alone, they can be stored without one.
    """
    parts = [normalize_feed(feeds[f.feed], f, usd_rub) for f in (GOOGLE, YANDEX, FACEBOOK) if f.feed in feeds]
    return one_row_per_key(union_ad_feeds(*parts).repartition(*deal_by), MARKETING_ADS_NORMALIZED.key)
