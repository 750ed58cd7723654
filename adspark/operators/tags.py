"""Repair of campaign tags: a wrong tag is replaced by the right one it resembles.

A text resembles a tag if some part of it turns into the tag by few edits.  Only
different texts are compared, and only with tags it can resemble: cut into one
piece more than edits are allowed, a tag keeps one piece unharmed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adspark.operators.merge import null_safe_on
from adspark.specs import WIDE_RUB

KEY = ("source", "campaign", "utm_campaign")


def letters_and_digits(text: str | Column) -> Column:
    """A text in lower case without anything but letters and digits."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]", "")


def part_distance(text: Column, tag: Column, most: int) -> Column:
    """The fewest insertions, deletions and replacements of characters that turn
    some part of ``text`` into ``tag``; null if it takes more than ``most``."""
    lengths = F.sequence(F.greatest(F.length(tag) - most, F.lit(1)), F.length(tag) + most)
    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))

    def at(start: Column) -> Column:
        found = F.transform(lengths, lambda n: F.levenshtein(F.substring(text, start, n), tag, most))
        return F.array_min(F.filter(found, lambda edits: edits >= 0))

    return F.when(text.contains(tag), 0).otherwise(F.array_min(F.transform(starts, at)))


def best_tags(texts: DataFrame, tags: Sequence[str], most: int = 3) -> DataFrame:
    """``text``, ``tag`` and ``score`` for each text of a column ``text`` that
    resembles one tag more than any other, by ``most`` edits at most.  The score is
    one less the share of the tag's letters and digits that were edited."""
    known = []
    for tag in tags:
        short = "".join(c for c in tag.lower() if c.isalnum())
        cuts = [i * len(short) // (most + 1) for i in range(most + 2)]
        pieces = F.array(*[F.lit(short[a:b]) for a, b in zip(cuts, cuts[1:])])
        known.append(F.struct(F.lit(tag).alias("tag"), F.lit(short).alias("short"), pieces.alias("pieces")))
    # Different texts only, each cleaned once.
    plain = texts.filter("text IS NOT NULL").select("text", letters_and_digits("text").alias("plain")).distinct()
    pairs = plain.select("text", "plain", F.inline(F.array(*known))).filter(F.exists("pieces", lambda p: F.col("plain").contains(p)))
    edits = pairs.select("text", "tag", "short", part_distance(F.col("plain"), F.col("short"), most).alias("edits"))
    scored = edits.select("text", "tag", (1 - F.col("edits") / F.length("short")).alias("score")).filter("score IS NOT NULL")
    best = scored.groupBy("text").agg(F.max("score").alias("score"), F.collect_list(F.struct("score", "tag")).alias("all"))
    first = F.filter("all", lambda s: s["score"] == F.col("score"))
    return best.select("text", "score", first["tag"].alias("first")).filter("size(first) = 1").select("text", F.col("first")[0].alias("tag"), "score")


def tag_repairs(ads: DataFrame, tags: Sequence[str], most: int = 3) -> DataFrame:
    """One row per (source, campaign, utm_campaign) of normalized ads whose tag is not
    one of ``tags``: the tag to use instead, taken from the wrong tag or else from
    the campaign's name, how well it fits, and the number and cost of the ad rows."""
    wrong = ads.filter(F.col("utm_campaign").isNull() | ~F.col("utm_campaign").isin(*tags))
    wrong = wrong.groupBy(*KEY).agg(
        F.count("*").alias("ad_rows"), F.coalesce(F.sum("cost_rub"), F.lit(0)).cast(WIDE_RUB).alias("cost_rub")
    )
    texts = wrong.select(F.col("utm_campaign").alias("text")).union(wrong.select("campaign"))
    best = best_tags(texts, tags, most)
    by_tag, by_name = (best.select(F.col("text").alias(c), F.struct("tag", "score").alias(f"_{c}")) for c in ("utm_campaign", "campaign"))
    found = F.coalesce("_utm_campaign", "_campaign")
    return wrong.join(by_tag, "utm_campaign", "left").join(by_name, "campaign", "left").select(
        *KEY, found["tag"].alias("repaired_tag"), found["score"].alias("score"), "ad_rows", "cost_rub"
    )


def with_repaired_tags(ads: DataFrame, repairs: DataFrame) -> DataFrame:
    """``ads`` with every tag replaced that ``repairs`` has another for."""
    mended = repairs.filter("repaired_tag IS NOT NULL").select(*[F.col(c).alias(f"_{c}") for c in KEY], "repaired_tag")
    joined = ads.join(mended, null_safe_on(ads, mended, KEY, [f"_{c}" for c in KEY]), "left")
    return joined.withColumn("utm_campaign", F.coalesce("repaired_tag", "utm_campaign")).select(*ads.columns)
