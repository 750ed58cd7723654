"""Helpers of the corpus operators: reading tables and cutting lineage."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.plans.store import shared_root


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read back.

    Later steps read the written table, so a lost executor costs only the tasks
    it ran, and nothing upstream is computed twice.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/adspark/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def each_batch(convert: Callable[[pa.Array], pa.Array]) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """``convert`` for all batches of a task.  What they took is given back to the system
    at the end: Python workers outlive their tasks, and later steps need the memory."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield convert(batch)
            del batch
        pa.default_memory_pool().release_unused()

    return apply


def chosen_by_hash(rows: DataFrame, column: str, n: int) -> DataFrame:
    """About ``n`` of the rows, or all if there are fewer, chosen by a hash of a
    column.  Nothing is sorted or collected, so each task passes on its share only."""
    share = n / max(n, rows.count())
    return rows.filter(F.pmod(F.xxhash64(column), F.lit(1 << 30)) < int(share * (1 << 30)))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file, read where the job is started and sent to
    the tasks; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")
