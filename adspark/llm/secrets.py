"""Secret scanning: fixed patterns, and a model that tells random strings from
ordinary identifiers.

Two character Markov models are compared.  One learns from the common forms of
keys and from the strings that the patterns find, the other from all other words
of the corpus and from common forms of names, paths, dates and dividers.  A
string is taken for a secret when its likelihood under the first is at least
``min_odds`` times that under the second.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.llm.shared import each_batch, table

# Kinds of pattern matches, in the order in which spans at one place are listed.
BASE_KINDS = ("assign", "access", "hex")
RANDOM = "random"

# Matches begin with one of a few letters, which is quick to look for.
ASSIGN = re.compile(
    r"""(?=[pPsStTaA])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{24,}")
IDENTIFIER = re.compile("[A-Za-z0-9+/_=-]{16,}")

MIN_ODDS = 10_000

# A random string of 16 characters has more different ones; dividers have not.
FEW_CHARACTERS = 4

# Character pairs are counted over ASCII, a line feed standing for both ends.
CHARACTERS = 128
# Turns all other characters of a text into line feeds.
OUTSIDE = bytes(c if re.match(rb"[A-Za-z0-9+/_=-]", bytes([c])) else 10 for c in range(256))

# Forms of keys: what they begin with, and the characters drawn after that.
MIXED = string.ascii_letters + string.digits
KEY_FORMS = (
    *[("", MIXED)] * 4,
    ("", MIXED + "+/"),
    ("", MIXED + "-_"),
    ("", string.ascii_lowercase + string.digits),
    ("", string.ascii_uppercase + string.digits),
    ("", "0123456789ABCDEF"),
    *((prefix, MIXED) for prefix in ("ghp_", "gho_", "github_pat_", "glpat-", "sk_live_", "sk_test_", "rk_live_", "sk-", "xoxb-", "xoxp-", "AIza", "npm_", "hf_")),
)
KEY_LENGTH = 32
# The weight of a corpus's own secrets and words beside the known forms, and the
# number of characters that the known forms count as.
CORPUS_SECRETS, CORPUS_WORDS, SAMPLE = 0.05, 2, 100_000

# Words of which names and paths are made.
NAME_WORDS = (
    "get set user name file path data index value list item type id key string number count time date default "
    "config handler request response server client message error test build version update create delete find "
    "with from to by is has on in of for and not all new old first last main content image page html http url "
    "project source library local home src lib bin usr var docs model view service manager factory controller "
    "abstract object class function module package process thread connection database table column query"
).split()
SPAN = "struct<kind: string, start: int, end: int>"


def base_matches(text: str) -> list[tuple[str, int, int, str]]:
    """Pattern matches as (kind, start, end, secret value), kind by kind."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]


def identifiers(text: str, taken: list[tuple[str, int, int, str]]) -> Iterator[re.Match]:
    """Identifiers of 16 characters or more that touch no pattern match, without
    dividers, which consist of ``FEW_CHARACTERS`` different ones at most."""
    spans = sorted((start, end) for _, start, end, _ in taken)
    passed = reached = 0
    for m in IDENTIFIER.finditer(text):
        while passed < len(spans) and spans[passed][0] < m.end():
            reached = max(reached, spans[passed][1])
            passed += 1
        if reached <= m.start() and len(set(m[0])) > FEW_CHARACTERS:
            yield m


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(f"\n{text}\n".encode("ascii", "replace").translate(OUTSIDE), np.uint8).astype(np.int64)


def _pairs(text: str) -> np.ndarray:
    """How often one character follows another."""
    codes = _codes(text)
    return np.bincount(codes[:-1] * CHARACTERS + codes[1:], minlength=CHARACTERS**2)


def _key_pairs() -> np.ndarray:
    """The pairs to expect in one key of each form."""
    counts = np.zeros((CHARACTERS, CHARACTERS))
    for prefix, alphabet in KEY_FORMS:
        begin, drawn = _codes(prefix)[:-1], _codes(alphabet)[1:-1]
        np.add.at(counts, (begin[:-1], begin[1:]), 1)
        counts[begin[-1], drawn] += 1 / len(drawn)
        counts[np.ix_(drawn, drawn)] += (KEY_LENGTH - 1) / len(drawn) ** 2
        counts[drawn, ord("\n")] += 1 / len(drawn)
    return counts


def _name_pairs() -> np.ndarray:
    """The pairs in names, paths, numbers, dates and dividers."""
    words = [*NAME_WORDS, *NAME_WORDS[::-1], *NAME_WORDS[::2], *NAME_WORDS[1::2]]
    dates = [f"{year}{a}{month:02}{a}{5 * month // 2:02}{b}{2 * month - 1:02}{c}{4 * month:02}{c}00"
             for year in range(1990, 2030) for month in range(1, 13) for a, b, c in (("-", "T", "-"), ("/", "/", "/"), ("", "_", ""))]
    names = [joint.join(words[i : i + 4]) for joint in "_-/" for i in range(len(words))]
    names += ["".join(w.title() for w in words[i : i + 4]) for i in range(len(words))]
    names += [words[i] + "".join(w.title() for w in words[i + 1 : i + 4]) for i in range(len(words))]
    names += ["_".join(words[i : i + 4]).upper() for i in range(len(words))]
    names += [f"/{a}/{b}{n}" for n, (a, b) in enumerate(zip(words, words[1:]))]
    dividers = [c * 40 + word for c in "-=_/+" for word in ("", *NAME_WORDS[:5])]
    # Each pair of digits, as in long numbers, where any digit follows any other.
    numbers = [f"{a}{b}" * 10 for a in range(10) for b in range(10)] * 2
    return _pairs("\n".join([*dates[::4], *names, *numbers, *dividers])).reshape(CHARACTERS, CHARACTERS).astype(float)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often one character follows another in secrets (label 0) and in all other
    words (1), and the number of long identifiers to judge (2)."""
    counts = np.zeros((3, CHARACTERS * CHARACTERS), np.int64)
    # Keys that no pattern finds must not pass for words, so what the known forms
    # alone reveal is left out.
    known = log_ratios(*np.zeros((2, CHARACTERS, CHARACTERS)))
    for batch in batches:
        for text in filter(None, batch.column("text").to_pylist()):
            found = base_matches(text)
            long = list(identifiers(text, found))
            counts[2, 0] += len(long)
            if found:
                counts[0] += _pairs("\n".join(value for *_, value in found))
            keys = [(start, end) for _, start, end, _ in found] + [m.span() for m in long if log_odds(m[0], known) >= np.log(MIN_ODDS)]
            if keys:
                text = redact(text, sorted(keys), "\n")
            counts[1] += _pairs(text)
    label, pair = counts.nonzero()
    yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(pair), pa.array(counts[label, pair])], ["label", "pair", "n"])


def train(docs: DataFrame, text_col: str = "text") -> np.ndarray | None:
    """For each pair of characters, the log of how much likelier it is in random
    strings than in ordinary words; None if the texts hold no identifiers to
    judge.  Only a few counts per pair of characters reach the driver."""
    counts = np.zeros((3, CHARACTERS, CHARACTERS))
    pairs = docs.select(F.col(text_col).alias("text")).mapInArrow(_count_pairs, "label bigint, pair bigint, n bigint")
    for label, pair, n in pairs.groupBy("label", "pair").agg(F.sum("n")).collect():
        counts[label, pair // CHARACTERS, pair % CHARACTERS] += n
    return log_ratios(*counts[:2]) if counts[2].any() else None


def log_ratios(secrets: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The model from the pairs of characters in a corpus's secrets and other words."""
    counts = np.stack((secrets, words))
    # Line feeds next to each other lie between words.
    counts[:, ord("\n"), ord("\n")] = 0
    # Shares, so that neither the size of a corpus nor many secrets of one form
    # outweigh the forms of keys and names that it lacks.
    shares = counts / np.maximum(counts.sum((1, 2), keepdims=True), 1)
    known = np.stack((_key_pairs(), _name_pairs()))
    known /= known.sum((1, 2), keepdims=True)
    counts = SAMPLE * (known + np.array([CORPUS_SECRETS, CORPUS_WORDS])[:, None, None] * shares)
    # Half of a pair's weight comes from how common its second character is at all,
    # which covers pairs never seen.
    single = counts.sum(1, keepdims=True) + 0.5
    pairs = (counts + single / single.sum(2, keepdims=True)) / (counts.sum(2, keepdims=True) + 1)
    random, ordinary = np.log(pairs / 2 + single / single.sum(2, keepdims=True) / 2)
    return random - ordinary


def log_odds(identifier: str, ratios: np.ndarray) -> float:
    """The log of how much likelier an identifier is as a random string than as words."""
    codes = _codes(identifier)
    return ratios[codes[:-1], codes[1:]].sum()


def _scanner(ratios: np.ndarray | None, min_odds: float) -> Callable[[pa.Array], pa.Array]:
    order = {kind: i for i, kind in enumerate((*BASE_KINDS, RANDOM))}
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def spans(text: str) -> list[dict]:
        found = base_matches(text)
        if ratios is not None:
            for m in list(identifiers(text, found)):
                if log_odds(m[0], ratios) >= np.log(min_odds):
                    found.append((RANDOM, m.start(), m.end(), m[0]))
        found.sort(key=lambda s: (s[1], order[s[0]]))
        return [{"kind": kind, "start": start, "end": end} for kind, start, end, _ in found]

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([spans(t or "") for t in texts.to_pylist()], pa.list_(span))

    return scan


def secret_spans(text: Column, ratios: np.ndarray | None, min_odds: float = MIN_ODDS) -> Column:
    """The secrets of a text column as an array of (kind, start, end), by start;
    positions are code points and ends exclusive.  Null and empty texts have none,
    equal texts have equal ones, and the time grows with a text's length only.  The
    model judges identifiers of 16 characters or more; shorter ones only match patterns.
    ``ratios`` comes from :func:`train`; without it only the patterns count."""
    return F.arrow_udf(each_batch(_scanner(ratios, min_odds)), f"array<{SPAN}>")(text)


def redact(text: str, places: list[tuple[int, int]], mark: str) -> str:
    """The text with the places (start, end), in order, replaced by ``mark``."""
    kept, end = [], 0
    for start, stop in places:
        if start >= end:
            kept += [text[end:start], mark]
        end = max(end, stop)
    return "".join([*kept, text[end:]])


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, overlapping ones together, replaced by ``mark``."""

    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for t, places in zip(texts.to_pylist(), found.to_pylist()):
            out.append(redact(t, [(p["start"], p["end"]) for p in places], mark) if places else t)
        return pa.array(out, pa.string())

    return F.arrow_udf(cut, "string")(text, spans)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts of pattern matches by kind, a digest of
    their places, and all places as ``kind:start:end``."""
    docs = table(spark, data_dir, "documents")
    found = docs.select("doc_id", secret_spans(F.col("text"), train(docs)).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("found", lambda s: s.kind.isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(of_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
