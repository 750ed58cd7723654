"""Collocations: phrases whose words stand together more often than chance.

Frequent phrases are found in two passes.  The first counts hashes: texts are taken
in shards that fit in memory, each passes on its phrases as short hashes with their
counts, packed by ranges of hashes, and the counts of a range are added up in one
task.  What it passes on grows with the text and not with the number of shards.  The
second pass counts the phrases behind the frequent hashes exactly, by their words.

The frequent hashes reach the counting tasks as a filter of fixed size, so there may
be any number of them; a phrase that passes by chance is counted like the others and
falls short of the support.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adspark.llm.hash_filter import ODD, SCHEMA, empty_filter, filter_rows, holds, put, united
from adspark.llm.shared import saved, table

Batches = Iterator[pa.RecordBatch]

# Bytes of text whose phrases are counted together.
SHARD_BYTES = 24_000_000

# Bits of a hash that tell phrases of one range apart in the first pass.
KEY_BITS = 24

# Lower-cases A-Z, ends a piece at punctuation and line breaks, parts words at tabs and spaces.
PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 10 + b" ")


class Shard:
    """The words of one language in one shard, as numbers; 0 parts pieces."""

    def __init__(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers[b"\n"], self.numbers[b""]
        self.texts: list[np.ndarray] = []

    def add(self, text: str) -> None:
        words = text.encode().translate(PIECES).replace(b"\n", b" \n ").split(b" ")
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words))
        self.texts += [numbers[numbers != 1], np.zeros(1, np.int32)]

    def phrases(self, lang: str, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """All phrases of up to ``longest`` words, a length at a time: their hashes,
        which differ between languages, and their places."""
        self.words = np.concatenate(self.texts)
        self.names = list(self.numbers)
        seed = zlib.crc32(lang.encode())
        hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in self.names], np.uint64)
        start = np.flatnonzero(self.words).astype(np.int32)
        so_far = hashes[self.words[start]]
        for length in range(1, longest + 1):
            if length > 1:
                inside = self.words[start + (length - 1)] != 0
                start, so_far = start[inside], so_far[inside]
                so_far ^= so_far >> np.uint64(29)
                so_far *= ODD
                so_far += hashes[self.words[start + (length - 1)]]
            yield length, so_far, start

    def text(self, place: int, length: int) -> bytes:
        return b" ".join([self.names[w] for w in self.words[place : place + length].tolist()])


def _shards(batches: Batches) -> Iterator[dict[str, Shard]]:
    """The task's texts by language, in shards of bounded size."""
    shards: defaultdict[str, Shard] = defaultdict(Shard)
    held = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            text = text.as_py()
            shards[lang.as_py()].add(text)
            held += len(text)
            if held > 2 * SHARD_BYTES:
                yield shards
                shards, held = defaultdict(Shard), 0
    if shards:
        yield shards


def _keys(hashes: np.ndarray, range_bits: int) -> np.ndarray:
    """The leading bits of hashes: their range, then what tells them apart in it."""
    return hashes >> np.uint64(64 - range_bits - KEY_BITS)


def _packed(support: int, longest: int, range_bits: int) -> Callable[[Batches], Batches]:
    """The keys of each shard's phrases and how often they occur, a row for each range
    and length.  Keys are in order, so their low 16 bits and the number of keys with
    each higher part hold them.  Counts end at the support, which decides no less."""
    kind = np.min_scalar_type(support)

    def pack(batches: Batches) -> Batches:
        edges = np.arange((1 << range_bits) + 1, dtype=np.uint64) << np.uint64(KEY_BITS)
        for shards in _shards(batches):
            for lang, shard in shards.items():
                for _, hashes, _ in shard.phrases(lang, longest):
                    keys, counts = np.unique(_keys(hashes, range_bits), return_counts=True)
                    counts = np.minimum(counts, support).astype(kind)
                    bounds = np.searchsorted(keys, edges)
                    rows = []
                    for part in np.flatnonzero(np.diff(bounds)).tolist():
                        here = slice(bounds[part], bounds[part + 1])
                        high = (keys[here] >> np.uint64(16)).astype(np.int64) & ((1 << KEY_BITS - 16) - 1)
                        sizes = np.bincount(high, minlength=1 << KEY_BITS - 16).astype(np.int32)
                        rows.append((part, sizes.tobytes(), keys[here].astype(np.uint16).tobytes(), counts[here].tobytes()))
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))], ["part", "sizes", "low", "counts"])

    return pack


def _frequent(support: int) -> Callable[[Batches], Batches]:
    """The filter's words that hold the keys which all shards together have ``support``
    times or more.  A task gets all rows of its ranges."""
    kind = np.min_scalar_type(support)

    def add(batches: Batches) -> Batches:
        totals: defaultdict[int, np.ndarray] = defaultdict(lambda: np.zeros(1 << KEY_BITS, np.uint32))
        for batch in batches:
            for part, sizes, low, counts in zip(*(batch.column(c) for c in ("part", "sizes", "low", "counts"))):
                high = np.repeat(np.arange(1 << KEY_BITS - 16) << 16, np.frombuffer(sizes.as_buffer(), np.int32))
                totals[part.as_py()][high | np.frombuffer(low.as_buffer(), np.uint16)] += np.frombuffer(counts.as_buffer(), kind)
        for part, total in totals.items():
            found = empty_filter()
            put(found, (np.flatnonzero(total >= support) + (part << KEY_BITS)).astype(np.uint64))
            yield filter_rows(found)

    return add


def _counted(candidates: np.ndarray, longest: int, range_bits: int) -> Callable[[Batches], Batches]:
    """How often each candidate occurs in a shard.  The empty phrase stands for all words."""

    def count(batches: Batches) -> Batches:
        for shards in _shards(batches):
            for lang, shard in shards.items():
                for length, hashes, places in shard.phrases(lang, longest):
                    if length == 1:
                        yield _counts(lang, 0, [b""], np.array([len(hashes)]))
                    chosen = np.flatnonzero(holds(candidates, _keys(hashes, range_bits)))
                    _, first, counts = np.unique(hashes[chosen], return_index=True, return_counts=True)
                    places = places[chosen[first]]
                    for at in range(0, len(places), 50_000):
                        part = slice(at, at + 50_000)
                        yield _counts(lang, length, [shard.text(p, length) for p in places[part].tolist()], counts[part])

    return count


def _counts(lang: str, length: int, phrases: list[bytes], counts: np.ndarray) -> pa.RecordBatch:
    n = len(phrases)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * n, pa.string()), pa.array([length] * n, pa.int32()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
        ["lang", "words", "phrase", "n"],
    )


def frequent_phrases(texts: DataFrame, support: int, longest: int) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and ``n``, its exact number of occurrences, for
    all phrases of ``longest`` words at most that a language has ``support`` times or
    more; and a row of no words with the language's number of words."""
    whole = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Small partitions are taken together: the fewer shards, the fewer copies of a phrase.
    sharded = texts.coalesce(whole // SHARD_BYTES + 1)
    # 256 ranges serve from some 100 MB to 100 GB of text.
    range_bits = max(3, min(8, whole.bit_length() - 20), whole.bit_length() - 28)
    packed = sharded.mapInArrow(_packed(support, longest, range_bits), "part int, sizes binary, low binary, counts binary")
    candidates = united(packed.repartitionById(1 << range_bits, "part").mapInArrow(_frequent(support), SCHEMA))
    shared = texts.sparkSession.sparkContext.broadcast(candidates)

    def count(batches: Batches) -> Batches:
        return _counted(shared.value, longest, range_bits)(batches)

    counts = sharded.mapInArrow(count, "lang string, words int, phrase string, n bigint")
    return counts.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).filter((F.col("n") >= support) | (F.col("words") == 0))


def _scored(frequent: DataFrame) -> DataFrame:
    """Every phrase of two words or more with its weakest cut: the one at which its
    two parts, ``l`` and ``r`` times in the corpus, meet least more often than chance."""
    words = frequent.filter("words = 0").select("lang", F.col("n").alias("all"))
    cuts = frequent.filter("words > 1").select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - words)")})
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    # Products of counts can pass 64 bits; decimals hold them exactly.
    cuts = cuts.join(F.broadcast(words), "lang").withColumn(
        "score",
        F.expr("(CAST(1000 AS DECIMAL(4, 0)) * CAST(a AS DECIMAL(16, 0)) * CAST(all AS DECIMAL(16, 0))) DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))"),
    )
    weakest = cuts.groupBy("lang", "phrase", "a", "all").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("all").alias("n"), "cut.score")


def _without_parts(phrases: DataFrame) -> DataFrame:
    """Leaves out phrases that never occur but inside one longer phrase.  As a phrase
    is at least as frequent as any longer one around it, those one word longer tell."""
    longer = phrases.filter("phrase LIKE '% % %'")
    parts = [longer.select("lang", F.expr(cut).alias("phrase"), F.col("a").alias("around")) for cut in (
        "substring(phrase, instr(phrase, ' ') + 1)",
        "substring(phrase, 1, length(phrase) - length(substring_index(phrase, ' ', -1)) - 1)",
    )]
    around = parts[0].union(parts[1]).groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    return phrases.join(around, ["lang", "phrase"], "left").filter("around IS NULL OR around < a").drop("around")


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", support: int = 100, longest: int = 5, top: int = 2000
) -> DataFrame:
    """The ``top`` collocations of each language: ``lang``, ``rank``, ``phrase``, ``a``
    (its occurrences), ``l`` and ``r`` (those of its two parts), ``n`` (all words of
    the language) and ``score``, 1000 * a * n / (l * r) rounded down.

    Phrases have two to ``longest`` words, do not cross punctuation or line breaks,
    and occur ``support`` times or more.  Of equal scores the more frequent phrase
    ranks first, then the one that sorts first.  Phrases that only occur inside one
    longer phrase are left out.

    Null and empty texts have no words.  A null language is ``und``.  Repeated rows
    count each.  An empty table gives no rows.  Languages are few: their sizes are
    held on the driver.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    frequent = saved(frequent_phrases(texts, support, longest), "phrases")
    ranked = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = _without_parts(_scored(frequent)).withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top)
    return found.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the documents."""
    return collocations(table(spark, data_dir, "documents"))
