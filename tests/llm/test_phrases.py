"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from adspark.llm import hash_filter, phrases
from adspark.llm.shared import table
from tests.llm.conftest import SCHEMA, documents


def plain(rows, support, longest=5, top=2000):
    """All (lang, rank, phrase, a, l, r, n, score) rows of (lang, text) pairs."""
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            piece = re.findall("[^ \t]+", piece)
            words[lang] += len(piece)
            for k in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(piece[i : i + k]) for i in range(len(piece) - k + 1))
    out = []
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        inside = {
            p[i : i + k] for p, a in kept.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= f[p[i : i + k]]
        }
        found = []
        for p, a in kept.items():
            if p not in inside:
                cuts = [(int(Fraction(1000 * a * words[lang], f[p[:k]] * f[p[k:]])), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), left, right))
        found.sort()
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(found[:top], 1)]
    return sorted(out)


def given(docs):
    return [(r.lang, r.text) for r in docs.select("lang", "text").collect()]


@pytest.mark.parametrize("folder,support", [("sf0001", 100), ("odd", 20)])
def test_matches_a_plain_count(spark, request, folder, support):
    docs = table(spark, request.getfixturevalue(folder), "documents")
    found = sorted(map(tuple, phrases.collocations(docs, support=support).collect()))
    assert found == plain(given(docs), support) and found


def test_many_small_shards_and_a_crowded_filter_give_the_same(spark, monkeypatch):
    rng = random.Random(4)
    words = ["New", "york", "is", "a", "big", "city,", "été", "x\x0by", "of", "the", "a.b", "\t", " "]
    rows = [(rng.choice(["en", "fr", None, "und"]), " ".join(rng.choices(words, k=rng.randrange(40)))) for _ in range(400)]
    rows += [("en", "one two three four five six " * 30), ("en", None), (None, ""), ("de", "")]
    docs = spark.createDataFrame([(i, t, lang, None, None) for i, (lang, t) in enumerate(rows)], SCHEMA).repartition(7)
    want = plain(rows, 12, top=50)
    # The tasks get these values with the functions that read them.
    monkeypatch.setattr(phrases, "SHARD_BYTES", 3_000)
    monkeypatch.setattr(hash_filter, "FILTER_BITS", 1 << 10)
    assert sorted(map(tuple, phrases.collocations(docs, support=12, top=50).collect())) == want


def test_products_beyond_64_bits(spark):
    big = 4 * 10**12
    frequent = spark.createDataFrame([("en", 0, "", 9 * big), ("en", 1, "a", big + 1), ("en", 1, "b", big), ("en", 2, "a b", big - 1)], "lang string, words int, phrase string, n bigint")
    row = phrases._scored(frequent).first()
    assert row.score == 1000 * (big - 1) * 9 * big // ((big + 1) * big)


def test_odd_rows(odd_docs, no_docs, spark):
    found = phrases.collocations(odd_docs, support=4).collect()
    assert sorted(map(tuple, found)) == plain(given(odd_docs), 4)
    assert phrases.collocations(no_docs).collect() == []
    assert phrases.collocations(documents(spark, [(1, None)])).collect() == []


def test_rare_phrases_are_no_candidates_however_many_shards(spark, monkeypatch):
    rng = random.Random(5)
    rows = [("en", "north wind " + " ".join(str(rng.randrange(10**9)) for _ in range(20))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, lang, None, None) for i, (lang, t) in enumerate(rows)], SCHEMA).repartition(20)
    marked = []
    monkeypatch.setattr(phrases, "SHARD_BYTES", 1_000)
    monkeypatch.setattr(phrases, "united", lambda found: marked.append(hash_filter.united(found)) or marked[-1])
    assert sorted(map(tuple, phrases.collocations(docs, support=100).collect())) == plain(rows, 100)
    assert sum(int(word).bit_count() for word in marked[0]) == 3
