"""Token counts of documents without encoding them.

Byte-level BPE never merges across pre-tokens, so a text's token count is the
sum, over its distinct pre-tokens, of frequency times the pre-token's number of
pieces.  Pieces are counted once for each distinct pre-token of the corpus and
joined to the per-document frequencies; token ids are never made.

Most frequencies belong to few pre-tokens.  A dictionary of at most
``max_common`` of them, found in a sample of texts, is joined inside the tasks
that split the texts; only the other frequencies are shuffled.  The choice of
dictionary changes the amount shuffled, never a count.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from adspark.llm.pretokens import BYTE_LEVEL, added_pattern, added_tokens, patterns, splitter
from adspark.llm.shared import saved, table, tokenizer_json

Batches = Iterator[pa.RecordBatch]


def _frequencies(pattern: tuple[str, str], added: dict[str, int], known: dict[str, int]) -> Callable[[Batches], Batches]:
    """Per text: the tokens of pre-tokens in ``known`` and of added tokens, and
    the frequencies of all other pre-tokens."""

    def split(batches: Batches) -> Batches:
        pretokens, special = splitter(pattern), added_pattern(added)
        for batch in batches:
            counted, others = [], []
            for text in batch.column("text").to_pylist():
                parts = special.split(text)
                counts: Counter[str] = Counter()
                for part in parts[::2]:
                    counts.update(pretokens(part))
                counted.append(len(parts) // 2 + sum(n * known[p] for p, n in counts.items() if p in known))
                others.append([{"pretoken": p, "n": n} for p, n in counts.items() if p not in known])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("n_bytes"),
                    pa.array(counted, pa.int64()),
                    pa.array(others, pa.list_(pa.struct([("pretoken", pa.string()), ("n", pa.int64())]))),
                ],
                ["id", "n_bytes", "n_known", "others"],
            )

    return split


def _pieces(tokenizer: str) -> Callable[[Batches], Batches]:
    """The number of BPE pieces of each pre-token."""

    def count(batches: Batches) -> Batches:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Tokenizer.from_str(tokenizer)
        encoder.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        for batch in batches:
            encoded = encoder.encode_batch_fast(batch.column("pretoken").to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("pretoken"), pa.array([len(e) for e in encoded], pa.int64())], ["pretoken", "pieces"]
            )

    return count


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = 20_000,
    max_common: int = 400_000,
) -> DataFrame:
    """Columns ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens``, one row per input row.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer without a
    normalizer.  Its added tokens count as one token wherever a text holds
    them.  Null and empty texts have no tokens; repeated rows and repeated or
    null ids are counted each on their own; an empty table gives an empty result.
    """
    pattern, added = patterns(BYTE_LEVEL), added_tokens(tokenizer)
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    split_schema = f"id {id_type}, n_bytes bigint, n_known bigint, others array<struct<pretoken: string, n: bigint>>"
    piece_schema = "pretoken string, pieces bigint"

    common = (
        texts.sample(min(1.0, sample_rows / max(1, docs.count())), seed=0)
        .mapInArrow(_frequencies(pattern, added, {}), split_schema)
        .select(F.inline("others"))
        .groupBy("pretoken")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "pretoken")
        .limit(max_common)
        .select("pretoken")
        .mapInArrow(_pieces(tokenizer), piece_schema)
    )
    known = {r.pretoken: r.pieces for r in common.collect()}

    # Row numbers stay the same only once they are written.
    split = saved(
        texts.mapInArrow(_frequencies(pattern, added, known), split_schema).withColumn("row", F.monotonically_increasing_id()),
        "pretoken-counts",
    )
    others = split.select("row", F.inline("others"))
    pieces = others.select("pretoken").distinct().mapInArrow(_pieces(tokenizer), piece_schema)
    n_others = others.join(pieces, "pretoken").groupBy("row").agg(F.sum(F.col("n") * F.col("pieces")).alias("n_others"))
    return split.select("row", "id", "n_bytes", "n_known").join(n_others, "row", "left").select(
        F.col("id").alias(id_col),
        "n_bytes",
        (F.col("n_known") + F.coalesce("n_others", F.lit(0))).alias("n_tokens"),
    )


def document_token_counts(spark: SparkSession, data_dir: str, max_tokens: int = 1024) -> DataFrame:
    """Size and token count of every document, and whether it is longer than a
    context of ``max_tokens``."""
    counts = count_tokens(table(spark, data_dir, "documents"), tokenizer_json("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)
