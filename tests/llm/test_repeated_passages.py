"""Removal of repeated passages against a dictionary of all strings."""

from __future__ import annotations

import random

import pyarrow as pa

from adspark.llm import repeated_passages
from tests.llm.conftest import ODD_TEXTS, documents


def expected(texts):
    """What remains of each text when every string is looked up."""
    first: dict[bytes, int] = {}
    data = [(i, (t or "").encode()) for i, t in texts]
    for i, t in data:
        for p in range(len(t) - 49) if i is not None else ():
            first[t[p : p + 50]] = min(i, first.get(t[p : p + 50], i))
    out = []
    for i, t in data:
        removed = bytearray(len(t))
        for p in range(len(t) - 49) if i is not None else ():
            if first[t[p : p + 50]] < i:
                removed[p : p + 50] = b"\1" * 50
        out.append((i, bytes(c for c, r in zip(t, removed) if not r)))
    return sorted(out, key=str)


def remaining(docs):
    return sorted(((r.doc_id, bytes(r.kept)) for r in repeated_passages.without_repeats(docs).collect()), key=str)


def test_passages_that_overlap_and_differ_at_their_ends(spark):
    rng = random.Random(8)
    source = "".join(rng.choices("abcd é", k=3000))
    texts = []
    for i in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            a = rng.randint(0, 2900)
            parts += [source[a : a + rng.randint(30, 200)], "".join(rng.choices("xyz", k=rng.randint(0, 60)))]
        texts.append((i, "".join(parts)))
    assert remaining(documents(spark, texts)) == expected(texts)


def test_odd_and_empty_tables(odd_docs, no_docs):
    assert remaining(odd_docs) == expected(ODD_TEXTS)
    assert remaining(no_docs) == []


def test_texts_longer_than_a_piece_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PIECE", 100)
    texts = [b"".join(random.Random(s).choices([b"a", b"b", b"c"], k=700)) for s in (1, 2)]
    found = {p for _, text, at, first, end, *_ in repeated_passages.snippets(texts) for t, a, n in zip(text, at, end - first) for p in ((t, a + k) for k in range(n - 49))}
    assert found == {(t, p) for t in range(2) for p in range(651)}


def test_a_phrase_in_very_many_surroundings(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SORTED_SNIPPETS", 20)
    passed_on, by_content = [], repeated_passages._by_content
    monkeypatch.setattr(repeated_passages, "_by_content", lambda rows: passed_on.append(rows.count()) or by_content(rows))
    rng = random.Random(3)
    phrase = "nobody in the village remembered who had built it"
    texts = [(i, "".join(rng.choices("abc", k=60)) + phrase + "".join(rng.choices("ab", k=3)) + "".join(rng.choices("xyz", k=60))) for i in range(200)]
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(rows)
    spark.conf.set(rows, 10)
    try:
        assert remaining(documents(spark, texts)) == expected(texts)
    finally:
        spark.conf.set(rows, before)
    assert passed_on[0] >= 20


def test_snippets_of_one_lead_are_not_all_held():
    taken = []

    def batches():
        for i in range(10):
            taken.append(i)
            columns = {"snippet": [b"%050d" % i] * 10, "snippet_hash": [i] * 10, "lead_hash": [7] * 10, "first_id": [i] * 10, "last_id": [i] * 10}
            yield pa.RecordBatch.from_pydict(columns)

    out = repeated_passages._compare(20)(batches())
    assert len(next(out)) == 20 and len(taken) == 2
    assert sum(map(len, out)) == 80


def test_snippets_are_cut_out_once_to_be_compared(spark, monkeypatch):
    # Splitters for ranges would be sampled from the snippets, which computes them twice.
    plans, saved = [], repeated_passages.saved
    monkeypatch.setattr(repeated_passages, "saved", lambda df, label: plans.append(df._jdf.queryExecution().executedPlan().toString()) or saved(df, label))
    remaining(documents(spark, [(1, "a passage that is held twice " * 3), (2, "a passage that is held twice " * 3)]))
    assert len(plans) == 1 and "rangepartitioning" not in plans[0] and plans[0].count("Exchange hashpartitioning") == 1
