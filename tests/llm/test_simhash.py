"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from adspark.llm import simhash
from adspark.llm.components import component_roots
from tests.llm.conftest import PROSE, documents


def groups(nodes, links):
    """The lowest member of each node's component, by union of sets."""
    lowest = {n: n for n in nodes}
    for _ in nodes:
        before = dict(lowest)
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if lowest == before:
            return lowest
    return lowest


def test_links_connect_exactly_the_near_fingerprints(spark):
    rng = np.random.default_rng(3)
    keys = set(rng.integers(0, 2**63, 150).tolist())
    for key in list(keys)[:80]:
        for _ in range(int(rng.integers(1, 12))):
            for bit in rng.integers(0, 63, int(rng.integers(1, 4))):
                key ^= 1 << int(bit)
            keys.add(key)
    keys = sorted(keys)
    near = [(a, b) for a in keys for b in keys if a < b and (a ^ b).bit_count() <= 4]
    found = simhash.fingerprint_links(spark.createDataFrame([(k,) for k in keys], "fingerprint bigint")).collect()
    assert all(0 < (r.a ^ r.b).bit_count() for r in found)
    assert groups(keys, [(r.a, r.b) for r in found]) == groups(keys, near)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)]
    roots = dict(map(tuple, component_roots(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert roots == {i: 100 for i in range(101, 161)} | {i: 5 for i in range(200, 260)}


def test_odd_rows(odd_docs):
    found = [(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(odd_docs).collect()]
    assert len(found) == odd_docs.count()
    zero = "0" * 16
    assert sorted(f for f in found if f[0] in (0, 1, 2)) == [(i, zero, 0) for i in range(3)]
    assert (None, zero, 0) in found
    assert {c for i, _, c in found if i in (5, 6)} == {5}


def test_near_copies_share_a_group_and_others_do_not(spark):
    long = " ".join(f"{PROSE.split()[i % 18]}{i}" for i in range(600))
    docs = documents(spark, [(9, long), (4, long.replace("old10", "new")), (7, PROSE)])
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {9: 4, 4: 4, 7: 7}


def test_empty_table(no_docs):
    assert simhash.near_duplicates(no_docs).count() == 0
