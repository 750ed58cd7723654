"""From raw documents to token ids for training a language model.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)`` and
returns the documents it lets through, with the columns it was given; the last
returns token ids.  Every step judges rows by their own text, so null or
repeated ids never mix documents up, and further columns pass through unread.
Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.llm import decontamination, encoding, quality_model, secrets, simhash
from adspark.llm.shared import saved, table, tokenizer_json, unused_name

# Words of a benchmark item that a document must hold to be dropped.  Shorter items,
# such as one-word answers, occur in ordinary texts.
LEAKED_WORDS = 8


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier scores below 0.3."""
    model = quality_model.train(docs, table(spark, data_dir, "labels"))
    return docs.filter(quality_model.quality_score(F.col("text"), model) >= 0.3)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates,
    one row of it if rows are repeated; rows without an id come last."""
    key = unused_name(docs, "key")
    keyed = docs.withColumn(
        key, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    )
    groups = simhash.near_duplicates(keyed, id_col=key)
    kept = groups.filter(F.col(key) == F.col("component_id")).select(key)
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents into which ``LEAKED_WORDS`` words or more of a benchmark item leaked."""
    key = unused_name(docs, "key")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    leaks = decontamination.leaks(keyed, table(spark, data_dir, "benchmark"), id_col=key)
    return keyed.join(leaks.filter(F.col("n_words") >= LEAKED_WORDS).select(key).distinct(), key, "left_anti").drop(key)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets inside the texts and corrects ``n_chars`` where a text changed."""
    spans = unused_name(docs, "spans")
    found = docs.withColumn(spans, secrets.secret_spans(F.col("text"), secrets.train(docs)))
    text = found.withColumn("text", secrets.redacted(F.col("text"), F.col(spans)))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size(spans) > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
        text = text.withColumn("n_chars", n_chars)
    return text.drop(spans)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` of every document that is left."""
    return encoding.encoded_documents(docs, tokenizer_json("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("secret scan", without_secrets),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next reads it."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
