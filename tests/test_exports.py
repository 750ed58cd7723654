"""CSV exports read back exactly, odd text included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from adspark.plans.store import Warehouse
from adspark.sources import export_csv, read_feed_csv
from adspark.specs import FB_ADS_DATA


def test_odd_text_survives(spark):
    rows = [
        ('Camp, "quoted"', "set\nwith newline", dt.date(2025, 1, 2), 1, 2, Decimal("0.000001"), Decimal("1.5"), 0.1 + 0.2, "facebook", "paid_social", " trailing ", None),
        ("Кампания ", "ad set", dt.date(2025, 1, 3), None, None, None, None, None, "facebook", "cpm", None, "feed"),
    ]
    df = spark.createDataFrame(rows, FB_ADS_DATA.schema)
    path = Warehouse.fresh(spark, "test_csv").path("out")
    export_csv(df, path)
    back = read_feed_csv(spark, FB_ADS_DATA, path).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)
