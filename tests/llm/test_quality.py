"""Quality rules against a plain computation, and the classifier on held-out rows."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np

from adspark.llm import quality_model, quality_rules
from tests.llm.conftest import ODD_TEXTS, PROSE, documents

WORD = r"[^\x20\x09-\x0D]+"


def measures(text):
    words, windows = re.findall(WORD, text or ""), defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures(spark, odd_docs):
    more = [(8, "a b c\n\na b c\r\na b c\n# $ é a b"), (9, "x x x x"), (10, PROSE + "\n" + PROSE)]
    rows = quality_rules.quality_verdicts(documents(spark, [*ODD_TEXTS, *more])).collect()
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows]
    assert sorted(map(str, got)) == sorted(str((i, *measures(t))) for i, t in [*ODD_TEXTS, *more])


def test_a_bad_host_condemns_its_documents_and_a_small_one_does_not(spark):
    rows = [("bad", True)] * 95 + [("bad", False)] * 5 + [("small", True)] + [(f"good{i % 20}", False) for i in range(400)] + [(None, True)]
    verdicts = quality_rules.host_verdicts(spark.createDataFrame(rows, "host string, base_failed boolean")).collect()
    assert {r.host for r in verdicts if r.host_failed} == {"bad"}
    assert {r.host for r in verdicts} == {"bad", "small", *(f"good{i}" for i in range(20))}


def test_classifier_on_held_out_rows():
    rng = np.random.default_rng(5)
    features = rng.random((3000, 4))
    # The label needs a single feature and a pair of others.
    labels = ((features[:, 0] > 0.8) | ((features[:, 1] > 0.5) ^ (features[:, 2] > 0.5))).astype(float)
    model = quality_model.fit_additive(features[:2000], labels[:2000])
    assert ((model.scores(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_classifier_learns_from_rows_that_are_not_held_out(spark, odd_docs, no_docs):
    texts = [(i, PROSE * 3 if i % 2 else "BUY!! NOW!! " * 30) for i in range(200)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    model = quality_model.train(docs, labels)
    scored = docs.select("doc_id", quality_model.quality_score(docs.text, model).alias("s")).collect()
    assert all((r.s > 0.5) == bool(r.doc_id % 2) for r in scored)
    odd = [r[0] for r in odd_docs.select(quality_model.quality_score(odd_docs.text, model)).collect()]
    assert all(0 <= s <= 1 for s in odd)
    unlearned = quality_model.train(no_docs, labels)
    assert {r[0] for r in docs.select(quality_model.quality_score(docs.text, unlearned)).collect()} == {0.5}
