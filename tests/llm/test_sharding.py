"""The permutation behind the shards, and the shards themselves."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adspark.llm import sharding
from tests.llm.conftest import ODD_TEXTS


@pytest.mark.parametrize("count", [1, 2, 3, 7, 100, 4099])
def test_every_number_is_hit_once(spark, count):
    numbers = spark.range(count).select(sharding.permuted(F.col("id"), count, seed=4)).collect()
    assert sorted(r[0] for r in numbers) == list(range(count))


def test_shards_are_even_gapless_and_repeatable(odd_docs):
    first, again = (sorted(map(str, sharding.sharded(odd_docs, 4).collect())) for _ in range(2))
    assert first == again
    slots = defaultdict(list)
    for r in sharding.sharded(odd_docs, 4).collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_sizes_and_checksums(odd_docs):
    got = [(r.doc_id, r["size"], r.text_crc32) for r in sharding.sharded(odd_docs, 4).collect()]
    expected = [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in ODD_TEXTS]
    assert sorted(map(str, got)) == sorted(map(str, expected))


def test_empty_table(no_docs):
    assert sharding.sharded(no_docs, 4).count() == 0
