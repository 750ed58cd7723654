"""Quality rules for documents and for the hosts they come from.

Each document is tested by fixed rules.  Failures are then counted by host, and
each host's failure rate is shrunk towards the rate of all hosts by a beta prior
fitted to the hosts themselves, so that a few bad documents do not condemn a
small host.  Documents of a host whose rate stays too high are not kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.llm.shared import saved, table

SPACE = r"[\x20\x09-\x0D]"
SYMBOL = "[#*$%&|<>]"

# Documents that the prior weighs at least, however much hosts differ, so that a
# host is never condemned by a handful of its own.
MIN_PRIOR = 10.0


def text_measures(text: Column) -> dict[str, Column]:
    """Simple measures of a text that is not null."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "word_chars": (F.length(text) - F.regexp_count(text, F.lit(SPACE))).cast("bigint"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("bigint"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
    }


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``id``, ``host`` and the measures of every row; null texts have no words."""
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    words = F.array_remove(F.split("text", SPACE + "+"), "")
    split = rows.select("id", "host", *(c.alias(n) for n, c in text_measures(F.col("text")).items()), words.alias("words"))
    hashes = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    windows = split.select(
        "*",
        F.size("words").cast("bigint").alias("n_words"),
        F.slice(hashes, 1, F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"),
    ).drop("words")
    # Only texts that repeat a window need theirs sorted, equal ones side by side.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    repeating = windows.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))

    def same(window: Column, i: Column) -> Column:
        return F.coalesce(F.get("placed", i).hash == window.hash, F.lit(False))

    repeats = F.transform(F.filter("placed", lambda w, i: same(w, i - 1) | same(w, i + 1)), lambda w: w["at"])
    covered = F.array_distinct(F.flatten(F.transform(repeats, lambda i: F.array(i, i + 1, i + 2))))
    return repeating.withColumn("n_repeat_words", F.coalesce(F.size(covered), F.lit(0)).cast("bigint")).drop("windows", "placed")


def host_verdicts(tested: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """``host``, ``failure_rate`` (shrunk) and ``host_failed``, from rows with
    ``host`` and ``base_failed``.  Null hosts get no verdict."""
    hosts = tested.filter(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("int")).alias("failed")
    )
    hosts = saved(hosts, "host-failures")
    # Moments of the hosts' rates; the binomial noise of each rate is taken out
    # of their variance before the prior is fitted.
    rate = F.col("failed") / F.col("n")
    overall = hosts.agg(F.sum("failed") / F.sum("n")).first()[0] or 0.0
    noise = overall * (1 - overall) / F.col("n")
    spread = hosts.agg(F.sum(F.col("n") * ((rate - overall) ** 2 - noise)) / F.sum("n")).first()[0] or 0.0
    strength = max(MIN_PRIOR, overall * (1 - overall) / max(spread, 1e-6) - 1)
    shrunk = (F.col("failed") + overall * strength) / (F.col("n") + strength)
    return hosts.select("host", shrunk.alias("failure_rate"), (shrunk > max_failure_rate).alias("host_failed"))


def quality_verdicts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """One row per input row: ``id_col``, the measures, ``base_failed``, ``kept`` and
    ``host_failure_rate``.

    A document fails with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` percent of its words in repeated windows.  It is kept
    if neither it nor its host fails.  A null host condemns nobody.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    tested = saved(measured(docs, id_col, text_col, host_col).withColumn("base_failed", failed), "quality-measures")
    return tested.join(host_verdicts(tested), "host", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False))).alias("kept"),
        F.col("failure_rate").alias("host_failure_rate"),
    )


def document_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, its source being its host."""
    return quality_verdicts(table(spark, data_dir, "documents"))
