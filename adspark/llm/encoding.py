"""BPE encoding of texts and decoding of token ids.

A byte pair that occurs inside no vocabulary entry can never be merged over,
so it marks a certain cut.  Each word is split at its certain cuts, the
fragments are encoded independently and the ids concatenated; the result is
that of encoding the word whole.  Only a word's last fragment carries the
vocabulary's end-of-word mark.

Ids are packed as little-endian unsigned 32-bit integers, the layout training
jobs read.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from adspark.llm.pretokens import WORD_END, added_pattern, added_tokens, patterns, splitter
from adspark.llm.shared import each_batch, table, tokenizer_json

# Code points that Unicode composition leaves alone and whose lower case does
# not depend on their neighbours: Latin, and common punctuation and currency.
PLAIN = "\x00-˿‐-‧‰-⁞₠-₿"

# Bytes of words and ids that a task remembers before it starts afresh, and what
# an entry takes besides them.
REMEMBERED_BYTES = 80_000_000
ENTRY_BYTES = 200

# Texts of a batch that are held as Python objects at a time.
TEXTS_AT_ONCE = 200


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary:
    itself where it prints, else the next unused one from U+0100 on."""
    printing = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printing]
    return {b: chr(b) for b in printing} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Ids of single words, by forced-boundary splitting."""

    def __init__(self, tokenizer: str):
        model = json.loads(tokenizer)["model"]
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.end = model["end_of_word_suffix"] or ""
        self.last = models.BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=self.end)
        self.inner = models.BPE(vocab=model["vocab"], merges=merges)
        self.byte_chars = byte_characters()
        self.joined = {t[i : i + 2] for t in model["vocab"] for i in range(len(t) - 1)}
        self.joined |= {t[i : i + 2] for t in (v.removesuffix(self.end) for v in model["vocab"]) for i in range(len(t) - 1)}
        self.known: dict[str, bytes] = {}
        self.remembered = 0

    def fragments(self, word: str) -> list[str]:
        """A word, as byte characters, split at its certain cuts."""
        chars = word.encode().decode("latin-1").translate(self.byte_chars)
        if self.joined.issuperset(map(add, chars, chars[1:])):
            return [chars]
        cuts = [0, *(i for i in range(1, len(chars)) if chars[i - 1 : i + 1] not in self.joined), len(chars)]
        return [chars[a:b] for a, b in zip(cuts, cuts[1:])]

    def __call__(self, word: str) -> bytes:
        packed = self.known.get(word)
        if packed is None:
            *inner, last = self.fragments(word)
            ids = [t.id for f in inner for t in self.inner.tokenize(f)] + [t.id for t in self.last.tokenize(last)]
            packed = struct.pack(f"<{len(ids)}I", *ids)
            self.remembered += len(word) + len(packed) + ENTRY_BYTES
            if self.remembered > REMEMBERED_BYTES:
                self.known.clear()
                self.remembered = len(word) + len(packed) + ENTRY_BYTES
            self.known[word] = packed
        return packed


def _text_encoder(tokenizer: str) -> Callable[[str | None], bytes]:
    """The packed ids of a text."""
    ids_of, words = WordEncoder(tokenizer), splitter(patterns(WORD_END))
    added = added_tokens(tokenizer)
    special = added_pattern(added)
    packed = {token: struct.pack("<I", i) for token, i in added.items()}
    unusual = re.compile(f"[^{PLAIN}]")
    normalizer = Tokenizer.from_str(tokenizer).normalizer

    def ids(text: str | None) -> bytes:
        out = []
        for i, part in enumerate(special.split(text or "")):
            if i % 2:
                out.append(packed[part])
            else:
                folded = normalizer.normalize_str(part) if unusual.search(part) else part.lower()
                out.extend(map(ids_of, words(folded)))
        return b"".join(out)

    return ids


def _text_decoder(tokenizer: str) -> Callable[[bytes | None], str]:
    """The text of packed ids."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    decoder = Tokenizer.from_str(tokenizer)
    return lambda ids: decoder.decode(np.frombuffer(ids or b"", "<u4").tolist(), skip_special_tokens=False)


def _encode_then_decode(tokenizer: str) -> Callable[[str | None], dict]:
    ids_of, text_of = _text_encoder(tokenizer), _text_decoder(tokenizer)

    def both(text: str | None) -> dict:
        ids = ids_of(text)
        return {"token_ids": ids, "decoded": text_of(ids)}

    return both


def _for_each(prepare: Callable, tokenizer: str, kind: pa.DataType) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """Applies what ``prepare`` makes of the tokenizer, once a task, to every value."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = prepare(tokenizer)

        def converted(batch: pa.Array) -> pa.Array:
            parts = [pa.array(map(convert, batch.slice(at, TEXTS_AT_ONCE).to_pylist()), kind) for at in range(0, len(batch), TEXTS_AT_ONCE)]
            return pa.concat_arrays(parts) if parts else pa.array([], kind)

        yield from each_batch(converted)(batches)

    return apply


def encode(text: Column, tokenizer: str) -> Column:
    """The token ids of a text column, packed as binary.

    ``tokenizer`` is the JSON text of a word-end BPE tokenizer with lower-casing
    and composing normalizer.  Its added tokens are recognised inside texts, and
    none are put around them.  Null and empty texts give no ids (empty binary).
    """
    return F.arrow_udf(_for_each(_text_encoder, tokenizer, pa.binary()), "binary")(text)


def decode(token_ids: Column, tokenizer: str) -> Column:
    """The text of packed token ids, added tokens included; null and no ids give
    an empty text."""
    return F.arrow_udf(_for_each(_text_decoder, tokenizer, pa.string()), "string")(token_ids)


def encode_and_decode(text: Column, tokenizer: str) -> Column:
    """``token_ids`` and ``decoded``, as :func:`encode` and :func:`decode` give them,
    from one pass, so that a task needs a single Python worker for both."""
    kind = pa.struct([("token_ids", pa.binary()), ("decoded", pa.string())])
    return F.arrow_udf(_for_each(_encode_then_decode, tokenizer, kind), "token_ids binary, decoded string")(text)


def encoded_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id_col``, ``n_tokens`` and ``token_ids``, one row per input row."""
    return docs.select(id_col, encode(F.col(text_col), tokenizer).alias("token_ids")).select(
        id_col, (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids"
    )


def document_encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the
    text they decode to, so that two encodings can be compared without storing them."""
    docs = table(spark, data_dir, "documents")
    both = docs.select("doc_id", encode_and_decode(F.col("text"), tokenizer_json("word_bpe_49k.json")).alias("both"))
    return both.select(
        "doc_id",
        (F.octet_length("both.token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("both.token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("both.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
