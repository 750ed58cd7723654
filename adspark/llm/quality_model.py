"""Quality classifier: a generalised additive model with pairwise interactions.

The model adds one learned table per text feature and one per chosen pair of
features.  Tables are built by boosting shallow trees, each of which sees only
its own feature or pair, in turn.  A score is a sum of table look-ups, so every
feature's part in it can be read off.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.llm.boosting import bin_edges, binned, grow, probability, values
from adspark.llm.shared import chosen_by_hash, each_batch, table

FEATURES = (
    "log of words",
    "mean word length",
    "share of distinct words",
    "share of words equal to the one before",
    "share of the most frequent word",
    "share of lines seen before",
    "share of upper case among letters",
    "share of digits",
    "share of sentence marks",
    "share of symbols",
)
UPPER, LOWER, DIGITS = range(0x41, 0x5B), range(0x61, 0x7B), range(0x30, 0x3A)
SENTENCE_MARKS = list(b"!?.,;:")
SYMBOLS = list(b"#$%&*+/<=>@\\^_`{|}~")


def text_features(text: str | None) -> list[float]:
    """The values of ``FEATURES``; all zero for a text without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    chars = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    counts = Counter(words)
    lines = [line for line in data.split(b"\n") if line]
    upper, size, n = chars[UPPER].sum(), len(data), len(words)
    return [
        float(np.log(n)),
        sum(map(len, words)) / n,
        len(counts) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        max(counts.values()) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        upper / max(1, upper + chars[LOWER].sum()),
        chars[DIGITS].sum() / size,
        chars[SENTENCE_MARKS].sum() / size,
        chars[SYMBOLS].sum() / size,
    ]


def quality_features(text: Column) -> Column:
    """``FEATURES`` of a text column, as an array of doubles."""

    def of(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    return F.arrow_udf(each_batch(of), "array<double>")(text)


@dataclass
class AdditiveModel:
    """Log odds by look-up: ``tables[j][bin]`` and ``pairs[j, k][bin, bin]``."""

    edges: list[np.ndarray]
    intercept: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        bins = binned(features, self.edges)
        odds = np.full(len(bins), self.intercept)
        for j, part in enumerate(self.tables):
            odds += part[bins[:, j]]
        for (j, k), part in self.pairs.items():
            odds += part[bins[:, j], bins[:, k]]
        return probability(odds)


def fit_additive(
    features: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 60, pair_rounds: int = 20, n_pairs: int = 6, rate: float = 0.2
) -> AdditiveModel:
    """Boosts the tables of single features in turn, then those of the
    ``n_pairs`` pairs that explain most of what is left.  Without rows, or with one
    label only, the model gives every text the same score."""
    width = features.shape[1]
    edges = bin_edges(features, bins) if len(features) else [np.zeros(0)] * width
    sizes = [len(e) + 1 for e in edges]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(s) for s in sizes], {})
    if len(np.unique(labels)) < 2:
        return model
    rows = binned(features, edges)
    odds = np.full(len(rows), model.intercept)

    def step(of: tuple[int, ...], depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The next tree on the features ``of``: its values by bin and by row."""
        p = probability(odds)
        tree = grow(rows, labels - p, p * (1 - p), list(of), depth)
        grid = np.zeros((int(np.prod([sizes[j] for j in of])), width), np.int64)
        grid[:, of] = np.indices([sizes[j] for j in of]).reshape(len(of), -1).T
        return values(tree, grid).reshape([sizes[j] for j in of]), values(tree, rows)

    for _ in range(rounds):
        for j in range(width):
            by_bin, by_row = step((j,), 2)
            model.tables[j] += rate * by_bin
            odds += rate * by_row
    residual = labels - probability(odds)
    gains = {pair: float(step(pair, 3)[1] @ residual) for pair in combinations(range(width), 2)}
    model.pairs = {pair: np.zeros([sizes[j] for j in pair]) for pair in sorted(gains, key=gains.get, reverse=True)[:n_pairs]}
    for _ in range(pair_rounds):
        for pair, part in model.pairs.items():
            by_bin, by_row = step(pair, 3)
            part += rate * by_bin
            odds += rate * by_row
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring the model: one in five, by its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fits the model on documents (``doc_id``, ``text``) with a ``quality`` label of
    0 or 1 that are not held out.  About ``max_rows`` of them, chosen by a hash of
    their ids, are brought to the driver, as features; features of others are never
    computed.  Rows without an id or a label are left out, and an id counts once."""
    known = labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")).filter("label IN (0, 1)")
    chosen = chosen_by_hash(known.filter(~held_out(F.col("id"))), "id", max_rows)
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text")).join(F.broadcast(chosen), "id")
    rows = (
        texts.select("id", "label", quality_features(F.col("text")).alias("features"))
        .groupBy("id", "label")
        .agg(F.min("features").alias("features"))
        .orderBy("id", "label")
        .select("features", "label")
        .collect()
    )
    features = np.array([r.features for r in rows]).reshape(len(rows), len(FEATURES))
    return fit_additive(features, np.array([r.label for r in rows], float))


def _scorer(model: AdditiveModel) -> Callable[[pa.Array], pa.Array]:
    def score(texts: pa.Array) -> pa.Array:
        features = np.array([text_features(t) for t in texts.to_pylist()]).reshape(len(texts), len(FEATURES))
        return pa.array(model.scores(features))

    return score


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """The probability that a text is of good quality; null and empty texts get
    the score of a text without words."""
    return F.arrow_udf(each_batch(_scorer(model)), "double")(text)


def document_quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document and whether it reaches ``threshold``."""
    docs = table(spark, data_dir, "documents")
    model = train(docs, table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
