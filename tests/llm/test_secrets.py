"""Secret scanning on texts with made-up credentials."""

from __future__ import annotations

import random
import string
import time

from pyspark.sql import functions as F

from adspark.llm import secrets
from tests.llm.conftest import PROSE, documents


def made_up(n: int, seed: int) -> str:
    """A random string that stands for a credential in these tests."""
    return "".join(random.Random(seed).choices("0123456789abcdefABCDEFGHJKMNPQRSTVWXYZ", k=n))


def identifier(seed: int) -> str:
    """An ordinary long identifier: words run together."""
    words = "river mill village nobody remembered built past old who why had ran the and or".split()
    return "_".join(random.Random(seed).choices(words, k=6))


def found(docs, ratios=None):
    rows = docs.select("doc_id", secrets.secret_spans(F.col("text"), ratios).alias("found")).collect()
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in rows}


def test_patterns(spark):
    # All credentials here are made up.
    docs = documents(spark, [
        (1, 'é Password: "abc123"'),
        (2, "token=short api_key=token:abcdefgh"),
        (3, "AKIA" + "A" * 16 + " AKIA" + "B" * 15),
        (4, "x" + "0123456789abcdef" * 2 + "g"),
    ])
    assert found(docs) == {1: [("assign", 2, 19)], 2: [], 3: [("access", 0, 20)], 4: [("hex", 1, 33)]}


def test_model_finds_random_strings_and_leaves_words(spark):
    # The labelled secrets and the one to find are made up.
    labelled = [(i, f"{PROSE} secret = {made_up(40, i)} {identifier(i)}") for i in range(50)]
    hidden = made_up(40, 99)
    docs = documents(spark, [*labelled, (100, f"see {hidden} there"), (101, f"the {identifier(99)}")])
    spans = found(docs, secrets.train(docs))
    assert spans[100] == [("random", 4, 44)]
    assert spans[101] == []
    assert all([kind for kind, *_ in spans[i]] == ["assign"] for i, _ in labelled)


def test_model_knows_keys_that_the_patterns_of_a_corpus_lack(spark):
    # All credentials here are made up; the patterns find only the hex strings.
    letters = string.ascii_letters + string.digits
    hexes = [(i, f"{PROSE} {random.Random(i).getrandbits(128):032x} {identifier(i)}") for i in range(50)]
    forms = [("", 20), ("", 40), ("ghp_", 36), ("sk_live_", 24)] * 25
    keys = [prefix + "".join(random.Random(i).choices(letters, k=n)) for i, (prefix, n) in enumerate(forms)]
    others = ["-" * 16, "=" * 40 + "Results", "2024-01-15T10-20-30", "/usr/local/share/images/river", "getUserNameFromDatabase", "4929348385146306"]
    docs = documents(spark, [*hexes, *((100 + i, f"see {s} there") for i, s in enumerate([*keys, *others]))])
    spans = found(docs, secrets.train(docs))
    assert sum(spans[100 + i] == [("random", 4, 4 + len(k))] for i, k in enumerate(keys)) >= 95
    assert all(spans[200 + i] == [] for i in range(len(others)))


def test_model_needs_no_pattern_match(spark):
    # The key is made up.
    docs = documents(spark, [(1, PROSE), (2, f"see {made_up(40, 7)} there")])
    assert found(docs, secrets.train(docs)) == {1: [], 2: [("random", 4, 44)]}


def test_identifiers_beside_many_matches():
    # The credentials are made up.
    text = " ".join(f"{i:032x} name_of_a_river_{i} token={i:08}_and_more_letters" for i in range(20_000))
    begun = time.process_time()
    long = [m[0] for m in secrets.identifiers(text, secrets.base_matches(text))]
    assert long == [f"name_of_a_river_{i}" for i in range(20_000)]
    assert time.process_time() - begun < 5


def test_redaction_joins_overlapping_spans(spark):
    docs = documents(spark, [(1, "a token=" + "0123456789abcdef" * 2 + " b"), (2, None), (3, "plain")])
    out = docs.select("doc_id", secrets.redacted(F.col("text"), secrets.secret_spans(F.col("text"), None)))
    assert dict(map(tuple, out.collect())) == {1: "a [secret] b", 2: None, 3: "plain"}


def test_odd_and_empty_tables(odd_docs, no_docs):
    assert secrets.train(odd_docs) is None and secrets.train(no_docs) is None
    assert all(spans == [] for spans in found(odd_docs).values())
