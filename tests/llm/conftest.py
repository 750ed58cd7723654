"""Small document tables that the tests of the corpus operators share."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

PROSE = "The river ran past the old mill, and nobody in the village remembered who had built it or why. "
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts):
    """A table like ``documents`` from (id, text) pairs, with further columns named
    like those that the operators return."""
    rows = [(i, t, "en", "site", len(t) if t else None) for i, t in texts]
    extra = {c: F.lit("extra") for c in ("n_tokens", "fingerprint", "component_id", "key", "spans", "shard", "score", "kept", "row", "id", "words")}
    return spark.createDataFrame(rows, SCHEMA).withColumns(extra)


ODD_TEXTS = [
    (0, None),
    (1, ""),
    (2, " \n\t"),
    (3, "one"),
    (4, "Ünïcode “quotes” — 東京 𝒳²  <|endoftext|> don't"),
    (5, PROSE * 2),
    (5, PROSE * 2),
    (6, PROSE * 2),
    (None, PROSE),
    (None, None),
    (7, "ab " * 30_000 + "x" * 30_000),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, very long and repeated texts, and null and repeated ids."""
    return documents(spark, ODD_TEXTS).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
