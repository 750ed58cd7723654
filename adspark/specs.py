"""Declared schemas, keys and feed mappings.

Every table this library reads or writes has an explicit schema here; nothing
is inferred from the data.  The three ad platforms report the same facts under
different column names, so one :class:`FeedSpec` per platform drives a single
code path for normalizing, loading and streaming.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 6)  # feed money and conversions: micros fit exactly
RUB = T.DecimalType(14, 2)  # stored rouble amounts
WIDE_RUB = T.DecimalType(24, 2)  # report totals over many rows


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its schema, its key and the column it is partitioned on.

    ``key`` may be empty for tables that allow repeated rows (the raw feed
    history keeps imported copies).  ``merge_key`` is the key a load upserts on.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    partition_by: str | None = "date"
    merge_key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


GOOGLE_ADS_DATA = TableSpec(
    "google_ads_data",
    _schema(
        ("campaign_name", T.StringType()),
        ("ad_group_name", T.StringType()),
        ("date", T.DateType()),
        ("impressions", T.LongType()),
        ("clicks", T.LongType()),
        ("cost_usd", MONEY),
        ("conversions", MONEY),
        ("utm_source", T.StringType()),
        ("utm_medium", T.StringType()),
        ("utm_campaign", T.StringType()),
        ("device", T.StringType()),
    ),
    merge_key=("date", "campaign_name", "ad_group_name"),
)

YANDEX_DIRECT_DATA = TableSpec(
    "yandex_direct_data",
    _schema(
        ("campaign_title", T.StringType()),
        ("banner_group", T.StringType()),
        ("date", T.DateType()),
        ("shows", T.LongType()),
        ("clicks_count", T.LongType()),
        ("spend_rub", MONEY),
        ("leads", MONEY),
        ("utm_source", T.StringType()),
        ("utm_medium", T.StringType()),
        ("utm_campaign", T.StringType()),
        ("device_type", T.StringType()),
    ),
    merge_key=("date", "campaign_title", "banner_group"),
)

FB_ADS_DATA = TableSpec(
    "fb_ads_data",
    _schema(
        ("campaign", T.StringType()),
        ("ad_set", T.StringType()),
        ("date", T.DateType()),
        ("impr", T.LongType()),
        ("clk", T.LongType()),
        ("spent_usd", MONEY),
        ("actions", MONEY),
        ("ctr", T.DoubleType()),
        ("utm_source", T.StringType()),
        ("utm_medium", T.StringType()),
        ("utm_campaign", T.StringType()),
        ("placement", T.StringType()),
    ),
    merge_key=("date", "campaign", "ad_set"),
)

GOOGLE_RESULT = T.StructType(
    [
        T.StructField("campaign", _schema(("name", T.StringType()))),
        T.StructField("ad_group", _schema(("name", T.StringType()))),
        T.StructField(
            "metrics",
            _schema(
                ("impressions", T.LongType()),
                ("clicks", T.LongType()),
                ("cost_micros", T.LongType()),
                ("conversions", MONEY),
            ),
        ),
        T.StructField("segments", _schema(("date", T.StringType()))),
    ]
)

GOOGLE_ADS_BATCHES = TableSpec(
    "google_ads_batches",
    _schema(
        ("batch_id", T.LongType()),
        ("account_id", T.StringType()),
        ("query_start", T.StringType()),
        ("query_end", T.StringType()),
        ("landed_at", T.TimestampType()),
        ("results", T.ArrayType(GOOGLE_RESULT)),
    ),
    key=("batch_id",),
    partition_by=None,
)


def _report_schema(feed: TableSpec) -> T.StructType:
    """Landed report rows: date as text, the ten batch columns, file and landing time."""
    batch = [f for f in feed.schema.fields if f.name in _batch_columns(feed)]
    fields = [T.StructField("date", T.StringType())]
    fields += [f for f in batch if f.name != "date"]
    fields += [T.StructField("report_file", T.StringType()), T.StructField("landed_at", T.TimestampType())]
    return T.StructType(fields)


def _batch_columns(feed: TableSpec) -> list[str]:
    extras = {"device", "device_type", "ctr", "placement"}
    return [c for c in feed.columns if c not in extras]


YANDEX_DIRECT_REPORTS = TableSpec("yandex_direct_reports", _report_schema(YANDEX_DIRECT_DATA), partition_by=None)
FB_ADS_REPORTS = TableSpec("fb_ads_reports", _report_schema(FB_ADS_DATA), partition_by=None)

CRM_ORDERS_DATA = TableSpec(
    "crm_orders_data",
    _schema(
        ("order_id", T.StringType()),
        ("customer_id", T.StringType()),
        ("order_date", T.DateType()),
        ("order_amount_rub", RUB),
        ("product_category", T.StringType()),
        ("utm_source", T.StringType()),
        ("utm_medium", T.StringType()),
        ("utm_campaign", T.StringType()),
        ("exported_at", T.TimestampType()),
    ),
    partition_by=None,
)

MARKETING_ADS_NORMALIZED = TableSpec(
    "marketing_ads_normalized",
    _schema(
        ("date", T.DateType()),
        ("campaign", T.StringType()),
        ("ad_group", T.StringType()),
        ("source", T.StringType()),
        ("impressions", T.LongType()),
        ("clicks", T.LongType()),
        ("cost_rub", RUB),
        ("conversions", MONEY),
        ("utm_source", T.StringType()),
        ("utm_medium", T.StringType()),
        ("utm_campaign", T.StringType()),
    ),
    key=("date", "campaign", "ad_group", "source"),
)

CRM_SALES_AGGREGATED = TableSpec(
    "crm_sales_aggregated",
    _schema(
        ("date", T.DateType()),
        ("utm_source", T.StringType()),
        ("utm_medium", T.StringType()),
        ("utm_campaign", T.StringType()),
        ("orders", T.LongType()),
        ("revenue", RUB),
        ("customers", T.LongType()),
    ),
    key=("date", "utm_source", "utm_medium", "utm_campaign"),
)

MARKETING_ADS_CRM_DAILY = TableSpec(
    "marketing_ads_crm_daily",
    _schema(
        ("date", T.DateType()),
        ("source", T.StringType()),
        ("campaign", T.StringType()),
        ("impressions", T.LongType()),
        ("clicks", T.LongType()),
        ("cost_rub", RUB),
        ("conversions", MONEY),
        ("orders", T.LongType()),
        ("revenue", RUB),
        ("customers", T.LongType()),
    ),
    key=("date", "source", "campaign"),
)

CUSTOMER_SKETCHES = TableSpec(
    "customer_sketches",
    _schema(("date", T.DateType()), ("source", T.StringType()), ("customers", T.BinaryType())),
    key=("date", "source"),
)

MONTHLY_BOOKINGS = TableSpec(
    "monthly_bookings",
    _schema(
        ("booked_month", T.DateType()),
        ("order_month", T.DateType()),
        ("source", T.StringType()),
        ("orders_booked", T.LongType()),
        ("revenue_booked", WIDE_RUB),
    ),
    key=("booked_month", "order_month", "source"),
    partition_by="booked_month",
)


@dataclass(frozen=True)
class FeedSpec:
    """How one ad platform's columns map onto the normalized schema.

    ``cost_kind`` is ``"usd"`` when the feed reports dollars (converted at the
    configured rate) and ``"rub"`` when it already reports roubles.
    ``keep_on_update`` lists target columns a load never overwrites (the
    landed reports do not carry them).
    """

    feed: str
    table: TableSpec
    source: str
    utm_source: str
    utm_medium: str
    campaign: str
    ad_group: str
    impressions: str
    clicks: str
    cost: str
    cost_kind: str
    conversions: str
    keep_on_update: tuple[str, ...]
    landed: TableSpec
    batch_columns: tuple[str, ...] = field(default=())

    @property
    def key(self) -> tuple[str, ...]:
        return ("date", self.campaign, self.ad_group)

    @property
    def update_columns(self) -> list[str]:
        return [c for c in self.table.columns if c not in self.key and c not in self.keep_on_update]


GOOGLE = FeedSpec(
    feed="google",
    table=GOOGLE_ADS_DATA,
    source="google_ads",
    utm_source="google",
    utm_medium="cpc",
    campaign="campaign_name",
    ad_group="ad_group_name",
    impressions="impressions",
    clicks="clicks",
    cost="cost_usd",
    cost_kind="usd",
    conversions="conversions",
    keep_on_update=("device",),
    landed=GOOGLE_ADS_BATCHES,
    batch_columns=tuple(_batch_columns(GOOGLE_ADS_DATA)),
)

YANDEX = FeedSpec(
    feed="yandex",
    table=YANDEX_DIRECT_DATA,
    source="yandex_direct",
    utm_source="yandex",
    utm_medium="cpc",
    campaign="campaign_title",
    ad_group="banner_group",
    impressions="shows",
    clicks="clicks_count",
    cost="spend_rub",
    cost_kind="rub",
    conversions="leads",
    keep_on_update=("device_type",),
    landed=YANDEX_DIRECT_REPORTS,
    batch_columns=tuple(_batch_columns(YANDEX_DIRECT_DATA)),
)

FACEBOOK = FeedSpec(
    feed="facebook",
    table=FB_ADS_DATA,
    source="facebook_ads",
    utm_source="facebook",
    utm_medium="paid_social",
    campaign="campaign",
    ad_group="ad_set",
    impressions="impr",
    clicks="clk",
    cost="spent_usd",
    cost_kind="usd",
    conversions="actions",
    keep_on_update=("ctr", "placement"),
    landed=FB_ADS_REPORTS,
    batch_columns=tuple(_batch_columns(FB_ADS_DATA)),
)

FEEDS: tuple[FeedSpec, ...] = (GOOGLE, YANDEX, FACEBOOK)
FEEDS_BY_NAME = {f.feed: f for f in FEEDS}

RAW_TABLES = {
    t.name: t
    for t in (
        GOOGLE_ADS_DATA,
        YANDEX_DIRECT_DATA,
        FB_ADS_DATA,
        GOOGLE_ADS_BATCHES,
        YANDEX_DIRECT_REPORTS,
        FB_ADS_REPORTS,
        CRM_ORDERS_DATA,
    )
}
DERIVED_TABLES = {t.name: t for t in (MARKETING_ADS_NORMALIZED, CRM_SALES_AGGREGATED, MARKETING_ADS_CRM_DAILY)}
