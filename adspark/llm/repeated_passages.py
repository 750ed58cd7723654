"""Removal of passages that an earlier document already holds.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id.  Strings are compared by sorting suffixes, as in a
suffix array, with two savings that lose nothing:

* Every string of ``LENGTH`` bytes is assigned to one anchor inside it, the run of
  ``LEAD`` bytes with the lowest hash.  Equal strings have equal anchors, so only
  about one position in eighteen is an anchor, and neighbouring strings travel
  together as one snippet.
* Anchors that occur in one document only cannot lie in a repeated string.  A
  bitmap of fixed size marks the others; where it marks too many, more is sorted
  and the result stays the same.

Snippets are dealt by a hash of the bytes that lead at their anchor; equal strings
therefore meet in one partition and no comparison crosses a boundary.  Within a
partition their strings are sorted by multikey quicksort, eight bytes at a time,
going on only where strings tie.  Where a frequent phrase leads too many snippets
to hold at once, their single strings are shuffled by their whole content instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.llm.shared import saved, table

LENGTH = 50
LEAD = 16

# Bits of an anchor's hash that are compared when repeated anchors are looked
# for, and the bits that choose its place in the bitmap (2^27 places, 16 MB).
HASH_BITS = 40
MAP_BITS = 27
SLICE_BITS = 20

# Bytes of text that are hashed together; longer texts are cut into pieces that
# share LENGTH - 1 bytes, so that no string is lost.  A piece's arrays fit into a
# processor's cache, which makes them about three times as fast.
PIECE = 1 << 18

# Texts that are taken apart together.
GROUPED_TEXTS = 1_000

# Snippets that are sorted together.  If one lead has more, they are passed on.
SORTED_SNIPPETS = 100_000

Batches = Iterator[pa.RecordBatch]


def in_groups(batches: Batches) -> Batches:
    """The batches in groups of few texts, which bounds the copies held at a time."""
    for batch in batches:
        for start in range(0, len(batch), GROUPED_TEXTS):
            yield batch.slice(start, GROUPED_TEXTS)


def lead_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``LEAD`` bytes from each position on."""
    hashes, factor, width = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while width < LEAD:
        hashes = hashes[:-width] + hashes[width:] * np.uint64(factor)
        factor, width = factor * factor % (1 << 64), 2 * width
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each position on."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def snippets(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """For texts taken together, a piece at a time: the bytes and, for each run of
    strings with one anchor, the number of the text, the run's place in it, first
    and last byte, the anchor, and the anchor's hash of ``HASH_BITS``."""
    pieces = [
        (i, at, t[at : at + PIECE + LENGTH - 1]) for i, t in enumerate(texts) for at in range(0, max(1, len(t) - LENGTH + 1), PIECE)
    ]
    while pieces:
        group, size = [], 0
        while pieces and size < PIECE:
            group.append(pieces.pop())
            size += len(group[-1][2])
        if size < LENGTH:
            continue
        data = np.frombuffer(b"".join(p for _, _, p in group), np.uint8)
        lengths = np.array([len(p) for _, _, p in group])
        ends = np.cumsum(lengths)
        owner = np.repeat(np.arange(len(group)), lengths)[: size - LENGTH + 1]
        # The hash above, the position below, so that the least value names its place.
        place_bits = np.uint64(24)
        hashes = lead_hashes(data) >> np.uint64(64 - HASH_BITS)
        keyed = (hashes << place_bits) | np.arange(len(hashes), dtype=np.uint64)
        anchor = (lowest(keyed, LENGTH - LEAD + 1) & np.uint64((1 << 24) - 1)).astype(np.int64)
        whole = np.flatnonzero(np.arange(len(anchor)) + LENGTH <= ends[owner])
        if not len(whole):
            continue
        new = np.ones(len(whole), bool)
        new[1:] = (anchor[whole[1:]] != anchor[whole[:-1]]) | (owner[whole[1:]] != owner[whole[:-1]])
        first = whole[new]
        last = whole[np.append(np.flatnonzero(new)[1:] - 1, len(whole) - 1)]
        of = owner[first]
        texts_of, offsets = (np.array([p[k] for p in group])[of] for k in (0, 1))
        starts = ends - lengths
        yield data, texts_of, offsets + first - starts[of], first, last + LENGTH, anchor[first], hashes[anchor[first]]


def _anchor_hashes(batches: Batches) -> Batches:
    """Each text's anchor hashes, once each."""
    for batch in in_groups(batches):
        for _, text, _, _, _, _, hashes in snippets(batch.column("data").to_pylist()):
            order = np.lexsort((hashes, text))
            text, hashes = text[order], hashes[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(hashes[new].astype(np.int64))], ["hash"])


def _slice_bits(rows: pa.Table) -> pa.Table:
    marked = np.zeros(1 << SLICE_BITS, bool)
    marked[rows.column("place").to_numpy() & ((1 << SLICE_BITS) - 1)] = True
    part = rows.column("slice")[0].as_py()
    return pa.table({"slice": pa.array([part], pa.int64()), "bits": pa.array([np.packbits(marked).tobytes()], pa.binary())})


def repeated_anchors(texts: DataFrame) -> np.ndarray:
    """The bitmap, as bytes, of anchors that several texts hold.  Its size does
    not depend on the data, and it reaches the driver in slices."""
    place = F.shiftright("hash", HASH_BITS - MAP_BITS)
    repeated = texts.select("data").mapInArrow(_anchor_hashes, "hash bigint").groupBy("hash").count().filter("count > 1")
    slices = (
        repeated.select(place.alias("place"), F.shiftright(place, SLICE_BITS).alias("slice"))
        .groupBy("slice")
        .applyInArrow(_slice_bits, "slice bigint, bits binary")
    )
    bitmap = np.zeros((1 << (MAP_BITS - SLICE_BITS), (1 << SLICE_BITS) // 8), np.uint8)
    for row in slices.collect():
        bitmap[row.slice] = np.frombuffer(row.bits, np.uint8)
    return bitmap.reshape(-1)


def _candidates(repeated: Broadcast) -> Callable[[Batches], Batches]:
    """Snippets at anchors that the bitmap marks."""

    def find(batches: Batches) -> Batches:
        bitmap = repeated.value
        for batch in in_groups(batches):
            for data, text, at, first, end, anchor, hashes in snippets(batch.column("data").to_pylist()):
                place = (hashes >> np.uint64(HASH_BITS - MAP_BITS)).astype(np.int64)
                chosen = np.flatnonzero(bitmap[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1)
                whole = data.tobytes()
                cut = [whole[a:b] for a, b in zip(first[chosen].tolist(), end[chosen].tolist())]
                rows = pa.array(text[chosen])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(rows),
                        batch.column("text_hash").take(rows),
                        pa.array(at[chosen]),
                        pa.array((anchor - first)[chosen]),
                        pa.array(cut, pa.binary()),
                    ],
                    ["id", "text_hash", "at", "anchor", "snippet"],
                )

    return find


def _combined(batches: Batches) -> Batches:
    """One row for the copies of a snippet in a batch, with their least and greatest id."""
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        least = rows.group_by(["snippet", "lead_hash"]).aggregate([("id", "min"), ("id", "max")])
        yield from least.rename_columns(["snippet", "lead_hash", "first_id", "last_id"]).to_batches()


def equal_strings(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for each string of ``LENGTH`` bytes, equal for equal strings, by
    multikey quicksort: strings are ordered by eight bytes, and those that tie by
    the next eight."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    number = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    for offset in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        words = np.zeros(len(tied), np.uint64)
        for k in range(8):
            words = (words << np.uint64(8)) | padded[starts[tied] + offset + k]
        order = np.lexsort((words, number[tied]))
        tied, words = tied[order], words[order]
        new = np.ones(len(tied), bool)
        new[1:] = (words[1:] != words[:-1]) | (number[tied[1:]] != number[tied[:-1]])
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(tied)))
        # A group is numbered by one of its members, which no other group can be.
        number[tied] = np.repeat(tied[heads], sizes) + len(starts) * (offset // 8 + 1)
        tied = tied[np.repeat(sizes > 1, sizes)]
    return number


def _earlier(snippet: list[bytes], first_id: np.ndarray) -> list[list[dict]]:
    """For each snippet, the ranges of bytes in strings that a document before its
    own first one holds."""
    lengths = np.array([len(s) for s in snippet])
    counts = lengths - LENGTH + 1
    owner = np.repeat(np.arange(len(snippet)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = (np.cumsum(lengths) - lengths)[owner] + within
    _, group = np.unique(equal_strings(np.frombuffer(b"".join(snippet), np.uint8), starts), return_inverse=True)
    order = np.argsort(group, kind="stable")
    heads = np.flatnonzero(np.diff(group[order], prepend=-1))
    least = np.minimum.reduceat(first_id[owner[order]], heads)
    before = np.flatnonzero(least[group] < first_id[owner])
    ranges: list[list[dict]] = [[] for _ in snippet]
    breaks = np.flatnonzero((np.diff(before) != 1) | (owner[before[1:]] != owner[before[:-1]])) + 1
    for run in np.split(before, breaks) if len(before) else []:
        ranges[owner[run[0]]].append({"start": int(within[run[0]]), "end": int(within[run[-1]]) + LENGTH})
    return ranges


def _compare(limit: int) -> Callable[[Batches], Batches]:
    """Compares the sorted snippets of a partition, a group of leads at a time.  The
    snippets of a lead that has ``limit`` or more are returned uncompared."""
    kept = ("snippet_hash", "lead_hash", "first_id", "last_id")
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def result(rows: pa.Table, earlier: pa.Array, snippet: pa.Array) -> pa.RecordBatch:
        columns = [*(rows.column(c).combine_chunks() for c in kept), earlier, snippet]
        return pa.RecordBatch.from_arrays(columns, [*kept, "earlier", "snippet"])

    def compared(rows: pa.Table) -> pa.RecordBatch:
        ranges = _earlier(rows.column("snippet").to_pylist(), rows.column("first_id").to_numpy())
        return result(rows, pa.array(ranges, kind), pa.nulls(len(rows), pa.binary()))

    def passed_on(rows: pa.Table) -> pa.RecordBatch:
        return result(rows, pa.nulls(len(rows), kind), rows.column("snippet").combine_chunks())

    def compare(batches: Batches) -> Batches:
        waiting: pa.Table | None = None
        frequent = None
        for batch in batches:
            part = pa.Table.from_batches([batch])
            if frequent is not None and len(part):
                others = np.flatnonzero(part.column("lead_hash").to_numpy() != frequent)
                more = int(others[0]) if len(others) else len(part)
                if more:
                    yield passed_on(part.slice(0, more))
                    part = part.slice(more)
                if len(part):
                    frequent = None
            waiting = part if waiting is None else pa.concat_tables([waiting, part])
            if len(waiting) >= limit:
                lead = waiting.column("lead_hash").to_numpy()
                others = np.flatnonzero(lead != lead[-1])
                if len(others):
                    yield compared(waiting.slice(0, others[-1] + 1))
                    waiting = waiting.slice(others[-1] + 1)
                if len(waiting) >= limit:
                    yield passed_on(waiting)
                    waiting, frequent = None, lead[-1]
        if waiting is not None and len(waiting):
            yield compared(waiting)

    return compare


def _by_content(snippets: DataFrame) -> DataFrame:
    """Verdicts on snippets that were passed on: every string meets its equals in a
    shuffle, and an aggregation finds the first document that holds it."""
    places = F.sequence(F.lit(0), F.octet_length("snippet") - LENGTH)
    strings = snippets.select(
        "snippet_hash", "lead_hash", "first_id", "last_id",
        F.posexplode(F.transform(places, lambda p: F.substring(F.col("snippet"), p + 1, F.lit(LENGTH)))).alias("start", "string"),
    )
    least = strings.groupBy("string").agg(F.min("first_id").alias("least"))
    found = F.when(F.col("least") < F.col("first_id"), F.struct("start", (F.col("start") + LENGTH).alias("end")))
    return strings.join(least, "string").groupBy("snippet_hash", "lead_hash", "first_id", "last_id").agg(F.collect_list(found).alias("earlier"))


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """``id``, ``text_hash`` and ``removed``, the ranges of bytes (``start``, ``end``) to
    remove, for texts (``id``, ``text_hash``, ``data``) with something to remove."""
    repeated = texts.sparkSession.sparkContext.broadcast(repeated_anchors(texts))
    id_type = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(
        _candidates(repeated), f"id {id_type}, text_hash bigint, at bigint, anchor bigint, snippet binary"
    )
    lead = F.substring("snippet", F.col("anchor") + 1, F.lit(LEAD))
    keyed = found.withColumn("lead_hash", F.xxhash64(lead))
    # Copies of a snippet are combined before the shuffle and after it; the second
    # time they lie in one partition already.
    copies = ["snippet", "lead_hash"]
    combined = keyed.select("id", *copies).mapInArrow(
        _combined, f"snippet binary, lead_hash bigint, first_id {id_type}, last_id {id_type}"
    )
    distinct = combined.repartition("lead_hash").groupBy(*copies).agg(F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"))
    snippet_hash = F.xxhash64("snippet").alias("snippet_hash")
    ordered = distinct.sortWithinPartitions("lead_hash")
    verdicts = ordered.select("snippet", snippet_hash, "lead_hash", "first_id", "last_id").mapInArrow(
        _compare(SORTED_SNIPPETS),
        f"snippet_hash bigint, lead_hash bigint, first_id {id_type}, last_id {id_type}, earlier array<struct<start: int, end: int>>, snippet binary",
    )
    needed = F.col("snippet").isNotNull() | (F.col("last_id") > F.col("first_id")) | (F.size("earlier") > 0)
    verdicts = saved(verdicts.filter(needed), "snippet-verdicts")
    verdicts = verdicts.filter("snippet is null").drop("snippet").unionByName(_by_content(verdicts.filter("snippet is not null")))
    verdicts = verdicts.filter((F.col("last_id") > F.col("first_id")) | (F.size("earlier") > 0)).drop("last_id")

    places = keyed.select(snippet_hash, "lead_hash", "id", "text_hash", "at", F.octet_length("snippet").alias("length"))
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("length").alias("end")))
    ranges = places.join(verdicts, ["snippet_hash", "lead_hash"]).select(
        "id", "text_hash", "at", F.explode(F.when(F.col("id") > F.col("first_id"), whole).otherwise(F.col("earlier"))).alias("range")
    )
    return ranges.groupBy("id", "text_hash").agg(
        F.collect_list(F.struct((F.col("at") + F.col("range.start")).alias("start"), (F.col("at") + F.col("range.end")).alias("end"))).alias("removed")
    )


def _cut(data: pa.Array, removed: pa.Array) -> pa.Array:
    out = []
    for text, ranges in zip(data.to_pylist(), removed.to_pylist()):
        kept, spans, end = [], [], 0
        for r in sorted(ranges or [], key=lambda r: r["start"]):
            if spans and r["start"] <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], r["end"])
            else:
                spans.append(dict(r))
        for span in spans:
            kept.append(text[end : span["start"]])
            end = span["end"]
        out.append({"kept": b"".join([*kept, text[end:]]), "spans": spans})
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.array(out, pa.struct([("kept", pa.binary()), ("spans", pa.list_(span))]))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes``, ``kept`` (the remaining bytes) and ``spans``, the
    maximal removed runs, one row per input row.

    Strings are judged on the texts as given, and never cross documents.  Null texts
    are empty.  Rows that repeat an id take nothing from each other, and rows
    without an id are returned whole and take nothing from others.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(data).alias("text_hash"), data.alias("data"))
    removed = repeated_ranges(texts.filter(F.col("id").isNotNull()))
    cut = F.arrow_udf(_cut, "struct<kept: binary, spans: array<struct<start: bigint, end: bigint>>>")
    return (
        texts.join(removed, ["id", "text_hash"], "left")
        .select("id", F.octet_length("data").cast("bigint").alias("n_bytes"), cut("data", "removed").alias("cut"))
        .select(F.col("id").alias(id_col), "n_bytes", "cut.kept", "cut.spans")
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    cut = without_repeats(table(spark, data_dir, "documents"))
    n_removed: Column = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s.end - s.start)
    return cut.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
