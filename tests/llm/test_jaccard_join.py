"""The join of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from adspark.llm import jaccard_join
from adspark.llm.shared import table
from tests.llm.conftest import documents
from tests.llm.test_simhash import groups


def plain(rows, words=3, percent=90):
    """Sorted (id, number of shingles, group) of (id, text) pairs with different ids."""
    sets = {}
    for i, text in rows:
        found = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    near, holders = set(), {}
    for i, shingles in sets.items():
        shared = {}
        for s in shingles:
            for j in holders.setdefault(s, []):
                shared[j] = shared.get(j, 0) + 1
            holders[s].append(i)
        near |= {(i, j) for j, n in shared.items() if 100 * n >= percent * (len(shingles) + len(sets[j]) - n)}
    lowest = groups(sorted(sets), near)
    return sorted((i, len(s), lowest[i]) for i, s in sets.items())


def found(docs, **options):
    return sorted(map(tuple, jaccard_join.similar_documents(docs, **options).collect()))


def near_copies(count, length, changes, seed):
    """Made-up texts of one family: each replaces some words of one text."""
    rng = random.Random(seed)
    words = [f"w{rng.randrange(10**6)}" for _ in range(length)]
    for _ in range(count):
        text = list(words)
        for at in rng.sample(range(length), rng.randrange(changes)):
            text[at] = f"x{rng.randrange(10**6)}"
        yield " ".join(text)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_all_pairs(spark, request, folder):
    docs = table(spark, request.getfixturevalue(folder), "documents")
    want = plain([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    assert found(docs) == want and any(i != c for i, _, c in want)


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_sets_that_barely_are_similar_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(1, 60), 100, 700]:
        for _ in range(20):
            both = rng.integers(0, 2**64, size, np.uint64)
            most = size * (100 - percent) // percent
            extra = rng.integers(0, 2**64, most, np.uint64)
            cut = rng.integers(0, most + 1)
            a, b = (np.unique(np.concatenate([both, part])) for part in (extra[:cut], extra[cut:]))
            assert jaccard_join.similar(a, b, percent)
            if most:
                assert np.intersect1d(jaccard_join.signatures(a, percent), jaccard_join.signatures(b, percent)).size


def test_a_large_family_in_small_parts(spark, monkeypatch):
    texts = [*near_copies(150, 60, 4, 1), *near_copies(80, 200, 14, 2), *near_copies(60, 12, 2, 3), "alone here " * 9]
    rows = list(enumerate(texts))
    want = plain(rows)
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", 900)
    assert found(documents(spark, rows)) == want
    assert 3 < len({c for _, _, c in want}) < len(rows) - 100


def test_odd_rows(odd_docs, no_docs):
    got = jaccard_join.similar_documents(odd_docs).collect()
    assert len(got) == odd_docs.count()
    by_id = {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None}
    assert [by_id[i] for i in range(4)] == [(0, 0), (0, 1), (0, 2), (1, 3)]
    # The text of 5 and 6 repeats that of the row without an id once more.
    assert by_id[5] == by_id[6] and by_id[5][1] == 5
    assert (None, 0, None) in map(tuple, got)
    assert jaccard_join.similar_documents(no_docs).collect() == []
