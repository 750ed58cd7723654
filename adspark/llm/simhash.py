"""SimHash near-duplicate detection by a self-join of binary tries.

A document's fingerprint holds, bit by bit, the majority of its shingles'
hashes.  Fingerprints within ``max_bits`` differing bits are linked, and linked
fingerprints form groups.

The join traverses pairs of trie nodes together, adds up the bits in which they
differ and drops a pair once they exceed ``max_bits``.  To spread the trie over
tasks, the 64 bits are divided into ``max_bits + 1`` blocks: two fingerprints
within ``max_bits`` bits agree on one block at least, so each block in turn is
rotated to the top of the trie, and only node pairs that agree on it are
followed.  Copies of a text, and all texts of one fingerprint, enter the join as
a single fingerprint of eight bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.llm.components import component_roots
from adspark.llm.shared import each_batch, saved, table

HASH_SEED = 42

# Shingles whose hashes are held at a time while a text's bits are counted.
COUNTED_SHINGLES = 1 << 16

# Node pairs that are expanded at a time.
NODE_PAIRS = 1 << 20


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as an unsigned integer; 0 without words.

    A-Z are lower-cased, words are parted by ASCII white space, and a text of
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    stops = (ends[shingle_words - 1 :] - 1).tolist() or [len(joined)]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(stops), COUNTED_SHINGLES):
        hashes = np.array(
            [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts[i : i + COUNTED_SHINGLES], stops[i : i + COUNTED_SHINGLES])],
            "<u8",
        )
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    majority = np.packbits(2 * counts > len(stops), bitorder="little")
    return int(majority.view("<u8")[0])


def _fingerprints(shingle_words: int) -> Callable[[pa.Array], pa.Array]:
    def of(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint_of(t, shingle_words) for t in texts.to_pylist()], np.uint64)
        return pa.array(found.view(np.int64))

    return of


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint of a text column, as the long with the same bits."""
    return F.arrow_udf(each_batch(_fingerprints(shingle_words)), "bigint")(text)


def _rotated(keys: np.ndarray, bits: int) -> np.ndarray:
    return keys if bits % 64 == 0 else (keys << np.uint64(bits % 64)) | (keys >> np.uint64(64 - bits % 64))


def _swept(keys: np.ndarray, bucket: np.ndarray, max_bits: int) -> np.ndarray:
    """A first grouping: in several orders, neighbours within ``max_bits`` bits
    take the least label of their run, until nothing changes.  It makes one
    group of most near copies before any pairs are followed."""
    label = np.arange(len(keys))
    orders = []
    for bits in range(0, 64, 8):
        order = np.lexsort((_rotated(keys, bits), bucket))
        k, b = keys[order], bucket[order]
        apart = (np.bitwise_count(k[1:] ^ k[:-1]) > max_bits) | (b[1:] != b[:-1])
        orders.append((order, np.concatenate(([0], np.flatnonzero(apart) + 1))))
    while True:
        before = label.copy()
        for order, starts in orders:
            lowest = np.minimum.reduceat(label[order], starts)
            label[order] = np.repeat(lowest, np.diff(np.append(starts, len(keys))))
        if (label == before).all():
            return label


def linked_keys(keys: np.ndarray, top_bits: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all keys which agree in their ``top_bits`` top bits and
    differ in ``max_bits`` others at most.

    Pairs already connected by other links are left out, so a group of n near
    copies gives about n links, not n * n.  ``keys``: distinct unsigned integers.
    """
    keys = np.sort(keys)
    n, bucket = len(keys), keys >> np.uint64(64 - top_bits)
    if n < 2:
        return keys[:0], keys[:0]
    label = _swept(keys, bucket, max_bits)
    found = [(np.flatnonzero(label != np.arange(n)), label[label != np.arange(n)])]
    # A node is a range of sorted keys.  changes[b - 1] == changes[a] if all keys
    # in [a, b) are in one group.
    changes = np.concatenate(([0], np.cumsum(label[1:] != label[:-1])))
    starts = np.concatenate(([0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1))
    ends = np.append(starts[1:], n)
    zeros: dict[int, np.ndarray] = {}

    def middle(lo: np.ndarray, hi: np.ndarray, depth: int) -> np.ndarray:
        """Where the keys with the next bit set begin in each node."""
        if depth not in zeros:
            unset = (keys >> np.uint64(63 - depth)) & np.uint64(1) == 0
            zeros[depth] = np.concatenate(([0], np.cumsum(unset)))
        return lo + zeros[depth][hi] - zeros[depth][lo]

    waiting = [(top_bits, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while waiting:
        depth, pairs = waiting.pop()
        a, b, c, d, _ = pairs
        connected = (changes[b - 1] == changes[a]) & (changes[d - 1] == changes[c]) & (label[a] == label[c])
        pairs = pairs[:, ~connected]
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        i, j = pairs[0, single], pairs[2, single]
        near = np.bitwise_count(keys[i] ^ keys[j]) <= max_bits
        if near.any():
            # One link for each pair of groups is enough.
            groups = np.stack([label[i[near]], label[j[near]]])
            found.append(tuple(np.unique(groups, axis=1)))
        pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            continue
        if pairs.shape[1] > NODE_PAIRS:
            waiting += [(depth, part) for part in np.array_split(pairs, pairs.shape[1] // NODE_PAIRS + 1, axis=1)]
            continue
        a, b, c, d, bits = pairs
        m, k = middle(a, b, depth), middle(c, d, depth)
        other = a != c
        children = np.concatenate(
            [
                np.stack([a, m, c, k, bits]),
                np.stack([m, b, k, d, bits]),
                np.stack([a, m, k, d, bits + 1]),
                np.stack([m, b, c, k, bits + 1])[:, other],
            ],
            axis=1,
        )
        alive = (children[1] > children[0]) & (children[3] > children[2]) & (children[4] <= max_bits)
        waiting.append((depth + 1, children[:, alive]))
    i, j = (np.concatenate(side) for side in zip(*found))
    return keys[i], keys[j]


def _trie_links(blocks: int, max_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = [(b.column("block").to_numpy(), b.column("fingerprint").to_numpy()) for b in batches]
        if not received:
            return
        block, keys = (np.concatenate(side) for side in zip(*received))
        for r in np.unique(block):
            turn = int(r) * 64 // blocks
            links = linked_keys(_rotated(keys[block == r].view(np.uint64), turn), 64 // blocks, max_bits)
            a, b = (_rotated(side, 64 - turn).view(np.int64) for side in links)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return join


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (one long
    column) which differ in ``max_bits`` bits at most."""
    blocks = max_bits + 1
    width = 64 // blocks
    value = F.col("fingerprint")
    top = [F.shiftrightunsigned(F.shiftleft(value, r * 64 // blocks), 64 - width) for r in range(blocks)]
    spread = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*top)).alias("block", "bits")
    ).repartition("block", "bits")
    return spread.select("block", "fingerprint").mapInArrow(_trie_links(blocks, max_bits), "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Columns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id reachable over links of ``max_bits`` differing bits at most.

    One row per input row.  Null and empty texts have fingerprint zero and are
    linked like any other.  Fingerprints link rows, ids do not: rows that repeat
    an id are grouped each by its own text.  A null id is never the smallest; a
    group without any id has a null ``component_id``.
    """
    marked = saved(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = component_roots(fingerprint_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))
