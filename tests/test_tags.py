"""Repair of campaign tags against a plain edit distance, and on tags damaged on purpose."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from adspark.functions import CAMPAIGN_TAGS
from adspark.operators.tags import best_tags, tag_repairs, with_repaired_tags
from adspark.plans.refresh import crm_orders, window_normalized
from adspark.plans.repair import repair_tags_into
from adspark.plans.store import Warehouse
from adspark.specs import MARKETING_ADS_NORMALIZED


def part_distance(text: str, tag: str) -> int:
    """The fewest edits that turn some part of ``text`` into ``tag``, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, wanted in enumerate(tag, 1):
        above, row = row, [i]
        for j, had in enumerate(text, 1):
            row.append(min(row[j - 1] + 1, above[j] + 1, above[j - 1] + (had != wanted)))
    return min(row)


def plain_best(text: str):
    clean = lambda s: "".join(c for c in s.lower() if c.isalnum())
    scored = sorted(((1 - part_distance(clean(text), clean(t)) / len(clean(t)), t) for t in CAMPAIGN_TAGS), reverse=True)
    (score, tag), (second, _) = scored[:2]
    edits = part_distance(clean(text), clean(tag))
    return (tag, round(score, 9)) if edits <= 3 and score > second else None


def damaged(tag: str, edits: int, rng: random.Random) -> str:
    text = list(tag)
    for _ in range(edits):
        at = rng.randrange(len(text))
        text[at : at + 1] = rng.choice([[], ["x"], [text[at], "q"]])
    return rng.choice(["", "Promo ", "зима-"]) + "".join(text) + rng.choice(["", " 2025", "_000011_"])


def test_damaged_tags_are_found_as_by_a_plain_distance(spark):
    rng = random.Random(7)
    made = [(damaged(tag, edits, rng), tag, edits) for tag in CAMPAIGN_TAGS for edits in range(7) for _ in range(12)]
    texts = [t for t, _, _ in made] + ["", "solar", "BrightNest", "brightnest solar brightnest heating", "Отопление", "brightnest_s"]
    found = {r.text: (r.tag, round(r.score, 9)) for r in best_tags(spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string"), CAMPAIGN_TAGS).collect()}
    assert found == {t: best for t in texts if (best := plain_best(t))}
    light = [(found.get(t, (None,))[0], tag) for t, tag, edits in made if edits <= 3]
    assert all(got == tag for got, tag in light)


def test_repairs_take_the_tag_before_the_name_and_keep_the_rest(spark, sf0001):
    ads = window_normalized(spark, sf0001, days=None)
    repairs = tag_repairs(ads, CAMPAIGN_TAGS)
    rows = repairs.collect()
    wrong = ads.filter(F.col("utm_campaign").isNull() | ~F.col("utm_campaign").isin(*CAMPAIGN_TAGS))
    assert sum(r.ad_rows for r in rows) == wrong.count()
    assert sum(r.cost_rub for r in rows) == wrong.agg(F.sum("cost_rub")).first()[0]
    for r in rows:
        want = next((b for t in (r.utm_campaign, r.campaign) if t is not None and (b := plain_best(t))), (None, None))
        assert (r.repaired_tag, None if r.score is None else round(r.score, 9)) == want
    mended = with_repaired_tags(ads, repairs)
    assert mended.count() == ads.count()
    assert mended.drop("utm_campaign").exceptAll(ads.drop("utm_campaign")).isEmpty()
    left = mended.filter(F.col("utm_campaign").isNull() | ~F.col("utm_campaign").isin(*CAMPAIGN_TAGS)).count()
    assert left == sum(r.ad_rows for r in rows if r.repaired_tag is None) < wrong.count() / 10


def test_ads_are_computed_once_for_a_repair(spark, sf0001):
    ads = window_normalized(spark, sf0001, days=None).limit(50).checkpoint()
    ran = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            ran.add(batch.num_rows)
            yield batch

    wh = Warehouse.fresh(spark, "test_repair_tags")
    repair_tags_into(wh, ads.mapInArrow(count, ads.schema), crm_orders(spark, sf0001))
    assert ran.value == 50 == wh.read(MARKETING_ADS_NORMALIZED).count()
