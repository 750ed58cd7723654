"""Benchmark decontamination by spaced seeds.

A seed is a hash of some words of a short window; a fixed mask says which words
count and which are ignored.  Equal seeds of a document and a benchmark item mark
a place where the item may have leaked.  The two texts are then compared word by
word around that place, and a leak is a stretch of ``OVERLAP`` words (the whole
item if it is shorter) of which at least 80 percent agree.  The masks
are chosen so that such a stretch keeps a seed although some words were replaced:

* From 12 words on, two masks of five words do.
* Items of 5 to 11 words may have one word in five replaced, so four of some five
  neighbouring words agree.
* Shorter items must agree in every word.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.llm.shared import saved, table

# Places, within a window, of the words that count, and the lengths of the items
# that are looked for by them.
ANY = 2**31 - 1
MASKS = (
    ((0, 2, 3, 7, 8), 12, ANY),
    ((0, 2, 3, 4, 6), 12, ANY),
    ((0, 1, 2, 3), 4, 11),
    ((0, 1, 2, 4), 5, 11),
    ((0, 1, 3, 4), 5, 11),
    ((0, 2, 3, 4), 5, 11),
    ((0, 1, 2), 3, 3),
    ((0, 1), 2, 2),
    ((0,), 1, 1),
)
# Items up to this length have no word that may be replaced.
EXACT = 4
OVERLAP = 13
SIMILARITY = 0.8

# Benchmark seeds that are broadcast at a time, at about 40 bytes each; a larger
# benchmark is searched for in several blocks.
BLOCK_SEEDS = 2_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits, in lower case."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def seeds(rows: DataFrame, masks: list[int], of_items: bool = False) -> DataFrame:
    """The seeds of ``rows`` by some of the masks, with the place where each begins, in
    place of the column ``words``; items have seeds only by the masks for their length."""

    def of(number: int) -> Column:
        mask, shortest, longest = MASKS[number]
        inside = F.slice("words", 1, F.greatest(F.size("words") - mask[-1], F.lit(0)))
        found = F.transform(inside, lambda w, i: F.xxhash64(w, *(F.get("words", i + o) for o in mask[1:]), F.lit(number)))
        return F.when(F.size("words").between(shortest, longest), found) if of_items else found

    others = [c for c in rows.columns if c != "words"]
    by_mask = rows.select(*others, F.explode(F.array(*map(of, masks))).alias("seeds"))
    return by_mask.select(*others, F.posexplode("seeds").alias("place", "seed"))


def _overlap(words: Column, item: Column, shift: Column) -> Column:
    """The largest number of agreeing words in any stretch of the item, if the
    item's first word lies at ``shift`` in the text."""
    length = F.least(F.size(item), F.lit(OVERLAP))
    agree = F.transform(item, lambda w, i: F.when(F.get(words, i + shift) == w, 1).otherwise(0))
    starts = F.sequence(F.lit(1), F.size(item) - length + 1)
    return F.array_max(F.transform(starts, lambda s: F.aggregate(F.slice(agree, s, length), F.lit(0), lambda n, a: n + a)))


def leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """``id_col``, ``item_col`` and ``n_words``, the most words of a stretch that agree,
    for every document and benchmark item (``item_col``, ``text``) that leaked into it.

    Documents without a leak have no row.  Null and empty texts hold no leak, and
    items without a word leak nowhere.  Rows that repeat an id are one document;
    documents and items without an id are left out.
    """
    items = benchmark.select(F.col(item_col).alias("item"), word_hashes(F.col("text")).alias("item_words"))
    items = saved(items.filter(F.col("item").isNotNull() & (F.size("item_words") > 0)).distinct(), "benchmark-words")
    length = F.size("item_words")
    used = items.agg(*(F.max(length.between(*lengths)) for _, *lengths in MASKS)).first()
    masks = [number for number, some in enumerate(used) if some] or [0]
    item_seeds = seeds(items.select("item", (length <= EXACT).alias("exact"), F.col("item_words").alias("words")), masks, of_items=True)
    item_seeds = item_seeds.withColumnRenamed("place", "item_place")
    blocks = ceil(item_seeds.count() / BLOCK_SEEDS)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(F.col("id").isNotNull())
    doc_seeds = seeds(rows.select("id", word_hashes(F.col("text")).alias("words")), masks)
    hits = doc_seeds.sparkSession.createDataFrame([], f"id {rows.schema['id'].dataType.simpleString()}, item {items.schema['item'].dataType.simpleString()}, exact boolean, shift int")
    for block in range(blocks):
        part = item_seeds.filter(F.pmod("seed", F.lit(blocks)) == block)
        found = doc_seeds.join(F.broadcast(part), "seed")
        hits = hits.union(found.select("id", "item", "exact", (F.col("place") - F.col("item_place")).alias("shift")))
    # All places of an exact item agree alike, so one in each document will do.
    apart = F.when(~F.col("exact"), F.col("shift")).alias("apart")
    hits = saved(hits.groupBy("id", "item", apart).agg(F.min("shift").alias("shift")).drop("apart"), "seed-hits")

    compared = (
        rows.join(hits, "id")
        .select("id", "item", "shift", word_hashes(F.col("text")).alias("words"))
        .join(items, "item")
        .select("id", "item", F.size("item_words").alias("length"), _overlap(F.col("words"), F.col("item_words"), F.col("shift")).alias("n_words"))
    )
    return (
        compared.filter(F.col("n_words") >= F.ceil(SIMILARITY * F.least("length", F.lit(OVERLAP))))
        .groupBy("id", "item")
        .agg(F.max("n_words").alias("n_words"))
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "n_words")
    )


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item."""
    return leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
