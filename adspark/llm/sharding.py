"""Reproducible shuffling of a corpus into shards.

Rows are numbered in the order of their ids, and a Feistel network permutes the
numbers.  The permuted number gives a row's shard and its slot there, so the
place of any row can be computed without moving the others, and shards differ by
one row at most.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adspark.llm.shared import table

# Most steps out of the range of row numbers that a number is followed for.
WALK = 64


def permuted(number: Column, count: int, seed: int = 0, rounds: int = 3) -> Column:
    """A pseudo-random permutation of 0 .. ``count`` - 1 applied to ``number``.

    The network works on pairs (left, right) that cover slightly more numbers
    than ``count``; a result outside the range is permuted again until it falls
    inside (cycle walking).  The surplus is below the square root of ``count``,
    so ``WALK`` steps always suffice for up to 4,000 rows, and beyond that a
    longer walk has a chance below 1 in 10^100; it would raise an error.
    """
    lefts = isqrt(max(count - 1, 0)) + 1
    rights = max(1, -(-count // lefts))

    def step(state: Column, turn: Column) -> Column:
        left = F.pmod(state.left + F.pmod(F.xxhash64(state.right, turn, F.lit(seed)), F.lit(lefts)), F.lit(lefts))
        right = F.pmod(state.right + F.pmod(F.xxhash64(left, -turn, F.lit(seed)), F.lit(rights)), F.lit(rights))
        return F.struct(left.cast("bigint").alias("left"), right.cast("bigint").alias("right"))

    def network(n: Column) -> Column:
        start = F.struct(F.floor(n / rights).cast("bigint").alias("left"), F.pmod(n, F.lit(rights)).cast("bigint").alias("right"))
        turns = F.array(*(F.lit(t) for t in range(1, rounds + 1)))
        return F.aggregate(turns, start, step, lambda s: s.left * F.lit(rights).cast("bigint") + s.right)

    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(WALK)), network(number), lambda n, _: F.when(n < count, n).otherwise(network(n))
    )
    return F.when(walked < count, walked).otherwise(F.raise_error(F.lit("the walk back into the range was too long")).cast("bigint"))


def numbered(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """``rows`` with a gapless ``number`` from 0 in the given order, and their count.

    The sorted rows are checkpointed, which fixes the partition of each; only
    one count per partition is summed up in a single task.
    """
    sorted_rows = rows.orderBy(*order).checkpoint().withColumn("place", F.monotonically_increasing_id())
    part = F.shiftright("place", 33).alias("part")
    sizes = sorted_rows.groupBy(part).agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    count = sorted_rows.count()
    in_part = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    placed = sorted_rows.withColumn("part", part).join(F.broadcast(offsets), "part")
    return placed.withColumn("number", F.col("offset") + in_part).drop("part", "place", "offset"), count


def sharded(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text", seed: int = 0) -> DataFrame:
    """Columns ``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot``, one row per
    input row.

    ``size`` is the text's UTF-8 bytes plus one, as in a file of one text per
    line.  Null texts count as empty.  Rows that repeat an id get places of their
    own; rows with a null id are numbered first.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    rows, count = numbered(rows, ["id", "size", "text_crc32"])
    position = rows.withColumn("position", permuted(F.col("number"), count, seed))
    return position.select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        F.pmod("position", F.lit(n_shards)).cast("int").alias("shard"),
        F.floor(F.col("position") / n_shards).cast("bigint").alias("slot"),
    )


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """The shard and slot of every document.  ``law`` names what the assignment
    keeps even: the number of rows."""
    return sharded(table(spark, data_dir, "documents"), n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
