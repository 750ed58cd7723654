"""Keyed merges, persisted writes and column functions on hand-built rows:
null keys, partial batches, repeated target rows, duplicate batch keys, the
null date partition and reruns."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adspark import functions as fn
from adspark.operators.audits import feed_row_counts, reporting_grid
from adspark.operators.merge import (
    DuplicateKeyError,
    duplicate_keys,
    latest_per_key,
    upsert_replace,
    upsert_update,
)
from adspark.operators.sales import attribute_campaign
from adspark.plans.loads import high_water_mark
from adspark.plans import store
from adspark.plans.store import Warehouse, staged_dates, write_keyed
from adspark.sources import order_by_date
from adspark.specs import CRM_SALES_AGGREGATED, MARKETING_ADS_CRM_DAILY

D1, D2, D3 = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)
TARGET = "date date, k string, v bigint, extra string"
BATCH = "date date, k string, v bigint"


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_update_keeps_absent_columns_and_every_copy(spark):
    target = spark.createDataFrame(
        [(D1, "a", 1, "x"), (D1, "a", 1, "x"), (D1, None, 2, "n"), (D2, "b", 3, "y")], TARGET
    )
    batch = spark.createDataFrame([(D1, "a", None), (D1, None, 20), (D3, "c", 30)], BATCH)
    got = _sorted(upsert_update(target, batch, ["date", "k"]).collect())
    assert got == _sorted(
        [(D1, "a", None, "x"), (D1, "a", None, "x"), (D1, None, 20, "n"), (D2, "b", 3, "y"), (D3, "c", 30, None)]
    )


def test_replace_swaps_whole_rows_null_keys_included(spark):
    target = spark.createDataFrame([(D1, "a", 1, "x"), (D1, None, 2, "n"), (D2, "b", 3, "y")], TARGET)
    batch = spark.createDataFrame([(D1, None, 20, None), (D2, "c", 4, "z")], TARGET)
    got = _sorted(upsert_replace(target, batch, ["date", "k"]).collect())
    assert got == _sorted([(D1, "a", 1, "x"), (D1, None, 20, None), (D2, "b", 3, "y"), (D2, "c", 4, "z")])


def test_latest_per_key_and_duplicates(spark):
    rows = spark.createDataFrame(
        [(D1, "a", 1, "old"), (D2, "a", 2, "new"), (D1, None, 3, "p"), (D2, None, 4, "q")],
        "t date, k string, v bigint, note string",
    )
    got = _sorted(latest_per_key(rows, ["k"], ["t"]).collect())
    assert got == _sorted([(D2, "a", 2, "new"), (D2, None, 4, "q")])
    dups = _sorted(duplicate_keys(rows, ["k"]).collect())
    assert dups == _sorted([("a", 2), (None, 2)])
    with pytest.raises(DuplicateKeyError):
        staged_dates(rows, None, ["k"])


def test_write_keyed_rerun_and_untouched_partitions(spark):
    wh = Warehouse.fresh(spark, "test_write_keyed")
    spec = CRM_SALES_AGGREGATED
    first = spark.createDataFrame(
        [(D1, "google", "cpc", "t", 1, Decimal("10.00"), 1), (D2, "google", "cpc", None, 2, Decimal("20.00"), 2),
         (None, "direct", None, None, 3, None, 1)],
        spec.schema,
    )
    write_keyed(wh, first, spec)
    batch = spark.createDataFrame(
        [(D2, "google", "cpc", None, 5, Decimal("50.00"), 4), (None, "direct", None, None, 7, Decimal("1.00"), 2)],
        spec.schema,
    )
    write_keyed(wh, batch, spec)
    once = _sorted(wh.read(spec).collect())
    write_keyed(wh, batch, spec)
    assert _sorted(wh.read(spec).collect()) == once
    assert once == _sorted(
        [(D1, "google", "cpc", "t", 1, Decimal("10.00"), 1), (D2, "google", "cpc", None, 5, Decimal("50.00"), 4),
         (None, "direct", None, None, 7, Decimal("1.00"), 2)]
    )
    write_keyed(wh, spark.createDataFrame([], spec.schema), spec)
    assert _sorted(wh.read(spec).collect()) == once
    assert wh.latest_date(spec) == D2


def test_update_refuses_duplicate_batch_keys(spark):
    from adspark.specs import YANDEX_DIRECT_DATA

    wh = Warehouse.fresh(spark, "test_dup_batch")
    row = ("c", "g", D1, 1, 1, Decimal("1"), Decimal("0"), "yandex", "cpc", "t", "mobile")
    write_keyed(wh, spark.createDataFrame([row], YANDEX_DIRECT_DATA.schema), YANDEX_DIRECT_DATA)
    before = _sorted(wh.read(YANDEX_DIRECT_DATA).collect())
    batch = spark.createDataFrame(
        [("c", "g", D1, 2, 2, Decimal("2"), Decimal("0"), "yandex", "cpc", "t"),
         ("c", "g", D1, 3, 3, Decimal("3"), Decimal("0"), "yandex", "cpc", "t")],
        "campaign_title string, banner_group string, date date, shows bigint, clicks_count bigint, "
        "spend_rub decimal(18,6), leads decimal(18,6), utm_source string, utm_medium string, utm_campaign string",
    )
    with pytest.raises(DuplicateKeyError):
        wh.upsert(YANDEX_DIRECT_DATA, batch, YANDEX_DIRECT_DATA.merge_key, mode="update")
    assert _sorted(wh.read(YANDEX_DIRECT_DATA).collect()) == before


def test_high_water_mark_of_empty_table_is_null(spark):
    assert high_water_mark(spark.createDataFrame([], BATCH)) is None
    assert high_water_mark(spark.createDataFrame([(D1, "a", 1), (None, "b", 2)], BATCH)) == D1


def test_scalar_functions(spark):
    row = spark.createDataFrame(
        [("2025-01-05", "05.01.2025", "2025-02-30", 1234567, 7, 300, Decimal("1.005"), "My Solar Campaign")],
        "iso string, dotted string, bad string, micros long, clicks long, impressions long, usd decimal(18,6), name string",
    ).select(
        fn.parse_date("iso").alias("iso"),
        fn.parse_date("dotted").alias("dotted"),
        fn.parse_date("bad").alias("bad"),
        fn.format_date(fn.parse_date("iso")).alias("text"),
        fn.micros_to_units("micros").alias("units"),
        fn.to_rub("usd").alias("rub"),
        fn.ctr_percent("clicks", "impressions").alias("ctr"),
        fn.ctr_percent("clicks", F.lit(0)).alias("ctr_zero"),
        fn.utm_slug("name").alias("slug"),
        fn.medium_for_source(F.lit("facebook")).alias("medium"),
    ).first()
    assert row.iso == dt.date(2025, 1, 5) and row.dotted is None and row.bad is None
    assert row.text == "2025-01-05"
    assert row.units == Decimal("1.234567")
    assert row.rub == Decimal("90.45")
    assert row.ctr == Decimal("2.33") and row.ctr_zero is None
    assert row.slug == "my_solar_campaign"
    assert row.medium == "paid_social"


def test_attribution_rules(spark):
    orders = spark.createDataFrame(
        [
            ("Smart Solar Kit", "google"),
            ("HEATING equipment", "yandex"),
            ("Smart Home Devices", "facebook"),
            ("Solar Panel Kits", "Google"),
            ("Solar Panel Kits", "direct"),
            ("Accessories", "google"),
            (None, "google"),
        ],
        "product_category string, utm_source string",
    )
    got = [r.attributed_campaign for r in attribute_campaign(orders).collect()]
    assert got == ["brightnest_solar", "brightnest_heating", "brightnest_smarthome", None, None, None, None]


def test_grid_counts_and_order(spark):
    series = spark.createDataFrame([("c", D1, D3)], "campaign string, first_date date, last_date date")
    assert [r.date for r in reporting_grid(series).collect()] == [D1, D2, D3]
    tables = {
        "google": spark.createDataFrame([(1,), (2,)], "x int"),
        "facebook": spark.createDataFrame([(1,)], "x int"),
    }
    assert _sorted(feed_row_counts(tables).collect()) == _sorted([("google_ads_data", 2), ("fb_ads_data", 1)])
    dated = spark.createDataFrame([(D3,), (None,), (D1,), (D2,)], "date date")
    assert [r.date for r in order_by_date(dated).collect()] == [D1, D2, D3, None]


def test_tables_can_be_queried_with_sql(spark):
    wh = Warehouse.fresh(spark, "test_views")
    spec = CRM_SALES_AGGREGATED
    write_keyed(wh, spark.createDataFrame([(D1, "google", "cpc", "t", 2, Decimal("5.00"), 1)], spec.schema), spec)
    assert wh.register_views(spec, MARKETING_ADS_CRM_DAILY) == [spec.name]
    got = spark.sql(f"SELECT utm_campaign, orders FROM {spec.name} WHERE date = DATE'2025-01-01'").collect()
    assert [tuple(r) for r in got] == [("t", 2)]


def test_repeated_keys_are_looked_for_without_shuffling_their_texts(spark, monkeypatch):
    day = dt.date(2025, 1, 1)
    rows = spark.createDataFrame([(day, "a", None), (day, None, "a"), (day, "b", "a"), (None, "a", None)], "date date, k string, l string")
    key = ["date", "k", "l"]
    counted = store.rows_per_key(rows, "date", key)
    assert [t for _, t in counted.dtypes] == ["date", "bigint", "bigint"] and counted.count() == 4
    # Keys that share a hash are told apart by their values.
    monkeypatch.setattr(store.F, "xxhash64", lambda *columns: store.F.lit(1).cast("bigint"))
    assert staged_dates(rows, "date", key) == {day: 3, None: 1}
    with pytest.raises(DuplicateKeyError):
        staged_dates(rows.union(rows.filter("k is null")), "date", key)
