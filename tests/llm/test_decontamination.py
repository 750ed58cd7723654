"""Leaks of benchmark items, whole and with replaced words."""

from __future__ import annotations

from itertools import combinations
from math import ceil

from adspark.llm import decontamination
from tests.llm.conftest import PROSE, documents

ITEM = [f"word{i}" for i in range(15)]


def leaked(docs, items):
    return sorted((r.doc_id, r.item_id) for r in decontamination.leaks(docs, items).collect())


def test_leaks_with_replaced_words_are_found(spark):
    items = spark.createDataFrame([(1, " ".join(ITEM)), (2, "too short"), (3, None), (4, "")], "item_id int, text string")
    texts = {0: PROSE, 1: PROSE + ", ".join(ITEM).upper() + PROSE, 2: None}
    for n, places in enumerate([(0, 14), (4, 9), (6, 7), (3, 8)], start=10):
        texts[n] = " ".join("other" if i in places else w for i, w in enumerate(ITEM))
    texts[20] = " ".join("other" if i % 3 == 0 else w for i, w in enumerate(ITEM))
    texts[21] = " ".join(ITEM[:7])
    assert leaked(documents(spark, texts.items()), items) == [(i, 1) for i in (1, 10, 11, 12, 13)]


def test_items_of_every_length_are_found_with_every_allowed_replacement(spark):
    items, texts, expected = [], {}, []
    for length in range(1, 14):
        words = [f"item{length}word{i}" for i in range(length)]
        items.append((length, " ".join(words)))
        allowed = length - ceil(0.8 * length)
        for n in range(allowed + 2):
            for places in combinations(range(length), n):
                doc = len(texts)
                texts[doc] = PROSE + " ".join("other" if i in places else w for i, w in enumerate(words)) + " " + PROSE
                if n <= allowed:
                    expected.append((doc, length))
    assert leaked(documents(spark, texts.items()), spark.createDataFrame(items, "item_id int, text string")) == expected


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, PROSE), (1, PROSE), (None, PROSE)], "item_id int, text string")
    assert leaked(odd_docs, items) == [(5, 1), (6, 1)]
    assert leaked(no_docs, items) == []
    assert leaked(odd_docs, items.limit(0)) == []
