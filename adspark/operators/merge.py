"""Keyed merges as pure DataFrame functions.

* :func:`upsert_update` - insert new keys; matched keys take the batch's values
  for the columns it carries (nulls included) and keep every other column.
* :func:`upsert_replace` - a matched key has its whole row replaced.
* :func:`differing_rows` - the rows of a batch that a merge would change or add.
* :func:`latest_per_key` - one row per key, the greatest ordering winning.

Keys match null-safely.  Every target copy of a matched key is updated, so
repeated rows stay repeated.  Nothing here collects data to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Tells the new keys among merged rows.
INSERTED = "_inserted"


class DuplicateKeyError(ValueError):
    """A batch holds a key more than once."""


def null_safe_on(left: DataFrame, right: DataFrame, left_keys, right_keys) -> Column:
    conds = [left[a].eqNullSafe(right[b]) for a, b in zip(left_keys, right_keys)]
    return reduce(lambda x, y: x & y, conds)


def latest_per_key(df: DataFrame, key, order_by: list[str]) -> DataFrame:
    """One row per key (null matching null): the row with the greatest
    ``order_by`` values, compared left to right, then the greatest content.

    Implemented as a max of a struct, an aggregate Spark combines map-side, so
    a key repeated across many rows is reduced before the shuffle.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key and c not in order_by]
    winner = F.max(F.struct(*[F.col(c) for c in order_by], F.struct(*rest).alias("_payload"))).alias("_w")
    out = df.groupBy(*key).agg(winner)
    cols = [F.col(k) for k in key]
    cols += [F.col("_w")[c].alias(c) for c in order_by]
    cols += [F.col("_w")["_payload"][c].alias(c) for c in rest]
    return out.select(*cols).select(*df.columns)


def duplicate_keys(df: DataFrame, key) -> DataFrame:
    """Keys that occur more than once, null matching null, with their counts."""
    return df.groupBy(*key).count().filter(F.col("count") > 1)


def merge_update(target: DataFrame, batch: DataFrame, key, update_columns: list[str] | None = None) -> DataFrame:
    """:func:`upsert_update` with a further column, ``INSERTED``, that tells new
    keys from rows the target already had.  Both sides are read once."""
    key = list(key)
    update_columns = [c for c in (update_columns or batch.columns) if c not in key]
    held = target.select(*[F.col(c).alias(f"_t_{c}") for c in target.columns], F.lit(True).alias("_held"))
    given = batch.select(*[F.col(c).alias(f"_b_{c}") for c in batch.columns], F.lit(True).alias("_given"))
    on = null_safe_on(held, given, [f"_t_{k}" for k in key], [f"_b_{k}" for k in key])

    def value(c: str) -> Column:
        if c in key:
            return F.when(F.col("_held"), F.col(f"_t_{c}")).otherwise(F.col(f"_b_{c}"))
        if c in update_columns:
            return F.when(F.col("_given"), F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}"))
        new = F.col(f"_b_{c}") if c in batch.columns else F.lit(None).cast(target.schema[c].dataType)
        return F.when(F.col("_held"), F.col(f"_t_{c}")).otherwise(new)

    merged = held.join(given, on, "full_outer")
    return merged.select(*[value(c).alias(c) for c in target.columns], F.col("_held").isNull().alias(INSERTED))


def upsert_update(target: DataFrame, batch: DataFrame, key, update_columns: list[str] | None = None) -> DataFrame:
    """Merges ``batch`` into ``target`` the way ``INSERT ... ON CONFLICT DO UPDATE`` does.

    New keys are added with the target's other columns null.  Every target row
    whose key is in the batch takes the batch's ``update_columns`` (default:
    all non-key columns the batch has), nulls included; columns absent from
    the batch keep their old values.  Other target rows are unchanged.
    ``batch`` must hold each key once.
    """
    return merge_update(target, batch, key, update_columns).drop(INSERTED)


def upsert_replace(target: DataFrame, batch: DataFrame, key) -> DataFrame:
    """Merges ``batch`` into ``target`` the way ``INSERT OR REPLACE`` does: a
    matched key has its whole row replaced and other rows stay.  ``batch``
    must hold each key once (see :func:`latest_per_key`)."""
    key = list(key)
    batch_keys = batch.select(*key)
    kept = target.join(batch_keys, null_safe_on(target, batch_keys, key, key), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def differing_rows(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Rows of ``batch`` that ``target`` does not hold with the same values in all of
    the batch's columns, null equal to null."""
    held = target.select(*batch.columns)
    return batch.join(held, null_safe_on(batch, held, batch.columns, batch.columns), "left_anti")
