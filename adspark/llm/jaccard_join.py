"""Documents that share nearly all their n-grams, joined by a tree of count vectors.

A document's shingles are dealt into groups by their hash, and the numbers in
the groups make it a point.  Two documents share at most the sum, over all
groups, of the smaller of their two numbers; two nodes of the tree at most that
sum over their upper corners.  Pairs of nodes that can't share enough are dropped,
and what is left at the leaves is compared shingle by shingle.

Points spread too evenly for one tree over a whole corpus, so the documents are
first parted into cells.  For sets of n shingles that may differ in t, the range of
hashes is cut into t + 1 blocks: similar sets agree on one block entirely.
Documents that agree on a block, and those they are so connected with, form a cell,
and each cell gets a tree.  No similar pair lies across cells.

A cell may be of any size.  Large ones are dealt into parts that share some
documents, by which the parts' groups grow together.  What stays outside a cell's
largest group is then compared with all its parts.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.llm.components import component_roots
from adspark.llm.hash_filter import ODD, SCHEMA, empty_filter, filter_rows, holds, put, united
from adspark.llm.shared import saved, table

Batches = Iterator[pa.RecordBatch]

# Groups that shingles are dealt into: the dimensions of the points.
GROUPS = 128

# Documents in a leaf of the tree.
LEAF = 32

# Shingles that a task compares at a time (32 MB).
PART_SHINGLES = 4_000_000

# Set sizes at which the number of blocks changes.
SIZES = [1]
while SIZES[-1] < 1 << 40:
    SIZES.append(max(SIZES[-1] + 1, SIZES[-1] * 5 // 4))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * ODD
    return hashes ^ (hashes >> np.uint64(29))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The sorted hashes of a text's different shingles.  A-Z are lower-cased, words
    are parted by ASCII white space, and fewer words than a shingle's are one shingle."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    numbers = {w: i for i, w in enumerate(dict.fromkeys(found))}
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in numbers], np.uint64)[[numbers[w] for w in found]]
    length = min(words, len(found))
    rolled = np.full(len(found) - length + 1, length, np.uint64)
    for i in range(length):
        rolled = _mixed(rolled) + hashes[i : i + len(rolled)]
    return np.unique(_mixed(rolled))


def content_of(shingles: np.ndarray) -> int:
    """A number that stands for a set, as a long."""
    return xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63)


def _block_sums(shingles: np.ndarray, blocks: int) -> np.ndarray:
    """What a set holds in each block of hashes, as sums of hashes; 0 for nothing."""
    starts = np.searchsorted(shingles, np.array([(i << 64) // blocks for i in range(1, blocks)], np.uint64))
    totals = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_mixed(shingles))))
    return np.diff(totals[np.concatenate(([0], starts, [len(shingles)]))])


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets have one in common at least if ``percent`` of all their
    shingles are common to both and the sets are not equal.

    Blocks are cut for the size of the larger set, so a set has keys for every
    size its partners may have.  Empty blocks say nothing: each is taken together
    with every block of a second, independent cut.
    """
    n, keys = len(shingles), []
    for level in range(bisect_right(SIZES, n), bisect_right(SIZES, n * 100 // percent) + 1):
        differing = (SIZES[level] - 1) * (100 - percent) // percent
        if not differing:
            continue
        sums = _block_sums(shingles, differing + 1)
        salt = _mixed(np.arange(differing + 1, dtype=np.uint64) + np.uint64(level << 32))
        keys.append(_mixed(sums + salt)[sums != 0])
        if (empty := salt[sums == 0]).size:
            second = _block_sums(np.sort(_mixed(shingles)), differing + 1)
            keys.append(_mixed(_mixed(empty)[:, None] + _mixed(second + salt)[None, :]).ravel())
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int64)
    values = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return pa.LargeListArray.from_arrays(ends, values).cast(pa.list_(pa.int64()))


def _described(words: int, percent: int) -> Callable[[Batches], Batches]:
    """Size, content and keys of every text's set."""

    def describe(batches: Batches) -> Batches:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets = [shingle_set(t, words) for t in batch.column("text").to_pylist()]
                content = [content_of(s) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(map(len, sets), pa.int64()), pa.array(content, pa.int64()), _lists([signatures(s, percent) for s in sets])],
                    ["id", "n", "content", "keys"],
                )

    return describe


def _in_filter(batches: Batches) -> Batches:
    held = empty_filter()
    for batch in batches:
        put(held, batch.column("content").to_numpy().view(np.uint64))
    yield filter_rows(held)


def _sets(words: int, wanted) -> Callable[[Batches], Batches]:
    """The sets of the texts whose content ``wanted`` holds."""

    def build(batches: Batches) -> Batches:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                sets = [s for t in whole.column("text").slice(at, 500).to_pylist() if len(s := shingle_set(t, words))]
                content = np.array([content_of(s) for s in sets], np.int64)
                keep = np.flatnonzero(holds(wanted.value, content.view(np.uint64)))
                yield pa.RecordBatch.from_arrays([pa.array(content[keep]), _lists([sets[i] for i in keep])], ["content", "shingles"])

    return build


class Tree:
    """A node over ``order[start:stop]``: the upper corner of its points and the
    size of its smallest set.  Points are halved at the middle of their widest side."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, order: np.ndarray, start: int, stop: int) -> None:
        self.start, self.stop = start, stop
        here = order[start:stop]
        self.corner, self.least = points[here].max(axis=0), int(sizes[here].min())
        self.halves = []
        if stop - start > LEAF:
            side = points[here, np.ptp(points[here], axis=0).argmax()]
            order[start:stop] = here[np.argsort(side, kind="stable")]
            middle = (start + stop) // 2
            self.halves = [Tree(points, sizes, order, start, middle), Tree(points, sizes, order, middle, stop)]


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether ``percent`` of all shingles of two sets are common to both."""
    small, large = sorted((a, b), key=len)
    at = np.searchsorted(large, small)
    common = int((large[np.minimum(at, len(large) - 1)] == small).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def linked_sets(sets: list[np.ndarray], group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets.  Sets that share a ``group`` are
    connected already, and so are those that found links connect: such pairs are
    not compared, so that n near copies take about n comparisons."""
    sizes = np.array([len(s) for s in sets])
    points = np.stack([np.bincount((s & np.uint64(GROUPS - 1)).astype(np.intp), minlength=GROUPS) for s in sets]).astype(np.int32)
    order = np.arange(len(sets))
    root = Tree(points, sizes, order, 0, len(sets))
    points, sizes, group = points[order], sizes[order], np.unique(group[order], return_inverse=True)[1]
    links, waiting = [], [(root, root)]
    while waiting:
        a, b = waiting.pop()
        if (group[a.start : a.stop] == group[a.start]).all() and (group[b.start : b.stop] == group[a.start]).all():
            continue
        if (100 + percent) * int(np.minimum(a.corner, b.corner).sum()) < percent * (a.least + b.least):
            continue
        if a.halves or b.halves:
            left, right = a.halves or [a], b.halves or [b]
            waiting += [(x, y) for i, x in enumerate(left) for j, y in enumerate(right) if a is not b or i <= j]
            continue
        x, y = slice(a.start, a.stop), slice(b.start, b.stop)
        most = np.minimum(points[x, None], points[None, y]).sum(axis=2)
        enough = ((100 + percent) * most >= percent * (sizes[x, None] + sizes[None, y])) & (group[x, None] != group[None, y])
        for i, j in np.argwhere(np.triu(enough) if a is b else enough) + (a.start, b.start):
            if group[i] != group[j] and similar(sets[order[i]], sets[order[j]], percent):
                links.append((int(order[i]), int(order[j])))
                group[group == group[j]] = group[i]
    return links


def _part_links(percent: int) -> Callable[[Batches], Batches]:
    """The links of every part of the task, whose rows come one part after another."""

    def linked(held: list[tuple]) -> pa.RecordBatch:
        content, group, sets = zip(*held)
        links = linked_sets([s.view(np.uint64) for s in sets], np.array(group), percent)
        sides = [pa.array([content[pair[k]] for pair in links], pa.int64()) for k in (0, 1)]
        return pa.RecordBatch.from_arrays(sides, ["a", "b"])

    def join(batches: Batches) -> Batches:
        part, held = None, []
        for batch in batches:
            shingles = batch.column("shingles")
            rows = zip(*(batch.column(c).to_pylist() for c in ("cell", "part", "content", "label")))
            for i, (cell, number, content, label) in enumerate(rows):
                if (cell, number) != part:
                    if len(held) > 1:
                        yield linked(held)
                    part, held = (cell, number), []
                # A copy, so that the batch can be freed.
                held.append((content, label, shingles[i].values.to_numpy().copy()))
        if len(held) > 1:
            yield linked(held)

    return join


def _links(parts: DataFrame, percent: int) -> DataFrame:
    dealt = parts.select("cell", "part", "content", "label", "shingles").repartition("cell", "part").sortWithinPartitions("cell", "part")
    return dealt.mapInArrow(_part_links(percent), "a bigint, b bigint")


def _with_roots(nodes: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """``nodes`` with the root of each one's ``content`` among the links, or itself."""
    roots = component_roots(links).select(F.col("node").alias("content"), F.col("root").alias(name))
    return nodes.join(roots, "content", "left").withColumn(name, F.coalesce(name, "content"))


def _spread(rows: DataFrame, seed: int, parts: str) -> F.Column:
    return F.pmod(F.xxhash64("content", F.lit(seed)), F.col(parts))


def similarity_links(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the contents of all similar sets.  ``docs``:
    texts; ``sets``: the size ``n`` and ``keys`` of every different ``content``."""
    keyed = sets.select("content", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("content").alias("b"), F.max("content").alias("last")).filter("b < last")
    near = keyed.join(shared, "key").filter("content != b").select(F.col("content").alias("a"), "b")
    roots = saved(component_roots(near), "cells")
    members = roots.select(F.col("node").alias("content"), F.col("root").alias("cell"))
    members = members.union(roots.select("root", "root").distinct())

    wanted = united(members.select("content").mapInArrow(_in_filter, SCHEMA))
    shared_filter = docs.sparkSession.sparkContext.broadcast(wanted)
    built = docs.select("text").mapInArrow(_sets(words, shared_filter), "content bigint, shingles array<bigint>")
    built = built.dropDuplicates(["content"]).join(members, "content").withColumn("n", F.size("shingles"))
    weights = members.join(sets.select("content", "n"), "content").groupBy("cell").agg(F.sum("n").alias("weight"))
    weights = weights.withColumn("parts", F.ceil(F.col("weight") / PART_SHINGLES))
    cells = saved(built.join(weights, "cell"), "sets")

    # A fixed share of a large cell, a quarter of a part, is in all its parts.
    everywhere = F.pmod(F.xxhash64("content", F.lit(1)), F.col("weight")) < PART_SHINGLES // 4
    places = F.when((F.col("parts") > 1) & everywhere, F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).otherwise(F.array(_spread(cells, 2, "parts")))
    links = saved(_links(cells.withColumns({"label": F.col("content"), "part": F.explode(places)}), percent), "similar")
    large = cells.filter("parts > 1")
    if large.isEmpty():
        return links

    grouped = saved(_with_roots(large.select("content", "cell", "n"), links, "label"), "parts")
    counts = grouped.groupBy("cell", "label").agg(F.count("*").alias("rows"))
    main = counts.groupBy("cell").agg(F.max_by("label", F.struct("rows", "label")).alias("main"))
    outside = grouped.join(main, "cell").withColumn("outside", F.col("label") != F.col("main"))
    blocks = outside.filter("outside").groupBy("cell").agg(F.ceil(F.sum("n") / PART_SHINGLES).alias("blocks"))
    rows = large.join(outside.select("content", "label", "outside"), "content").join(blocks, "cell")
    # Part i * blocks + j holds the i-th part of the cell and the j-th block of what is outside.
    here = F.expr("sequence(0L, blocks - 1)")
    inside_at = F.transform(here, lambda j: _spread(rows, 2, "parts") * F.col("blocks") + j)
    outside_at = F.transform(F.expr("sequence(0L, parts - 1)"), lambda i: i * F.col("blocks") + _spread(rows, 3, "blocks"))
    at = F.when(F.col("outside"), F.array_union(inside_at, outside_at)).otherwise(inside_at)
    return links.union(saved(_links(rows.withColumn("part", F.explode(at)), percent), "similar"))


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, percent: int = 90
) -> DataFrame:
    """Columns ``id_col``, ``n_shingles`` (different shingles of ``words`` words) and
    ``component_id``, the smallest id reachable over links, itself included.

    Two documents are linked if ``percent`` of the shingles that either has are
    common to both.  One row per input row.  Texts without words, null ones too,
    are linked with nothing.  Rows that repeat an id are grouped each by its own
    text.  A null id is never the smallest; a group without any id has a null
    ``component_id``.  An empty table gives no rows.  Texts of any length are
    compared whole.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, n bigint, content bigint, keys array<bigint>"
    described = saved(texts.mapInArrow(_described(words, percent), schema), "shingles")
    sets = described.filter("content IS NOT NULL").groupBy("content").agg(F.min("id").alias("first"), F.first("n").alias("n"), F.first("keys").alias("keys"))
    links = similarity_links(texts, sets, words, percent)
    rooted = _with_roots(sets.select("content", "first"), links, "root")
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(named, "root").select("content", "component_id")
    return described.join(groups, "content", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("content").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and group of every document, by three-word shingles of which nine in ten agree."""
    return similar_documents(table(spark, data_dir, "documents"))
