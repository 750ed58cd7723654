"""Token counts and BPE encoding against the tokenizers library itself."""

from __future__ import annotations

import struct
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adspark.llm import encoding, token_counts
from adspark.llm.shared import table
from tests.llm.conftest import ODD_TEXTS


@pytest.mark.parametrize("max_common", [0, 1000])
def test_counts_match_the_library(odd_docs, tokenizer_dir, max_common):
    path = tokenizer_dir / "byte_bpe_50k.json"
    library = Tokenizer.from_file(str(path))
    counts = token_counts.count_tokens(odd_docs, path.read_text(), max_common=max_common)
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in ODD_TEXTS]
    assert sorted(map(str, map(tuple, counts.collect()))) == sorted(map(str, expected))


def test_encoding_and_decoding_match_the_library(odd_docs, tokenizer_dir):
    path = tokenizer_dir / "word_bpe_49k.json"
    library, text = Tokenizer.from_file(str(path)), path.read_text()
    encoded = odd_docs.select("text", encoding.encode(F.col("text"), text).alias("packed"))
    for row in encoded.select("*", encoding.decode(F.col("packed"), text).alias("decoded")).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert bytes(row.packed) == struct.pack(f"<{len(ids)}I", *ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_digests_of_documents_match_the_library(spark, odd, tokenizer_dir, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", str(tokenizer_dir))
    library = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    want = []
    for row in table(spark, odd, "documents").select("doc_id", "text").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        want.append((row.doc_id, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), sha256(decoded).hexdigest()))
    assert sorted(map(tuple, encoding.document_encoding_digests(spark, odd).collect())) == sorted(want)


def test_words_are_cut_only_where_no_token_crosses(tokenizer_dir):
    encoder = encoding.WordEncoder((tokenizer_dir / "word_bpe_49k.json").read_text())
    fragments = encoder.fragments("thnttionwhqzxj")
    assert len(fragments) > 1 and "".join(fragments) == "thnttionwhqzxj"
    assert all(a[-1] + b[0] not in encoder.joined for a, b in zip(fragments, fragments[1:]))


def test_empty_tables(no_docs, tokenizer_dir):
    assert token_counts.count_tokens(no_docs, (tokenizer_dir / "byte_bpe_50k.json").read_text()).count() == 0
    assert encoding.encoded_documents(no_docs, (tokenizer_dir / "word_bpe_49k.json").read_text()).count() == 0
