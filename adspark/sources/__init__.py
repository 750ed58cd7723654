"""Readers and writers at the edges of the jobs.

* typed Parquet scans of raw and derived tables (declared schema, never inferred);
* the landed ad-platform reports: Google response batches flattened to one row
  per result, Yandex and Facebook report rows with their date text parsed;
* headered CSV export and import for the dashboard and for feed exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark import functions as fn
from adspark.specs import GOOGLE, RAW_TABLES, FeedSpec, TableSpec


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table in a data folder (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Scans a raw or derived table under its declared schema, columns in spec
    order; a date-partitioned folder is read with its partition column, so
    date filters prune partitions."""
    return spark.read.schema(spec.schema).parquet(path).select(*spec.columns)


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scans one of the raw tables of a data folder."""
    return scan_table(spark, table_path(data_dir, name), RAW_TABLES[name])


def flatten_google_batches(batches: DataFrame) -> DataFrame:
    """One row per result of every landed Google Ads response batch.

    Keeps the batch id, landing time and 0-based position, the campaign and ad
    group names, the four metrics with cost converted from micros to dollars,
    the date text as landed and that text parsed strictly.  Empty result
    arrays give no rows; a null nested struct gives null fields.
    """
    r = F.col("r")
    return batches.select("batch_id", "landed_at", F.posexplode("results").alias("position", "r")).select(
        "batch_id",
        "landed_at",
        F.col("position").cast("int").alias("position"),
        r["campaign"]["name"].alias("campaign_name"),
        r["ad_group"]["name"].alias("ad_group_name"),
        r["metrics"]["impressions"].alias("impressions"),
        r["metrics"]["clicks"].alias("clicks"),
        fn.micros_to_units(r["metrics"]["cost_micros"]).alias("cost_usd"),
        r["metrics"]["conversions"].alias("conversions"),
        r["segments"]["date"].alias("date_text"),
        fn.parse_date(r["segments"]["date"]).alias("date"),
    )


def google_candidates(flat: DataFrame, utm_campaign: Column | None = None) -> DataFrame:
    """Flattened Google results in the ten-column loader shape, plus the
    ordering columns (landed_at, batch_id, position) that pick a key's winner.

    Results carry no UTM tags, so the feed's source and medium are stamped and
    the campaign tag is the campaign name's slug unless one is given.
    """
    tag = fn.utm_slug("campaign_name") if utm_campaign is None else utm_campaign
    stamped = stamp_utm(flat, GOOGLE.utm_source, GOOGLE.utm_medium, tag)
    return stamped.select(
        *GOOGLE.batch_columns, "date_text", "landed_at", "batch_id", "position"
    )


def stamp_utm(df: DataFrame, source: str, medium: str, campaign: Column | str | None = None) -> DataFrame:
    """Adds UTM columns to rows that have none; the campaign tag defaults to the
    slug of the campaign name."""
    tag = fn.utm_slug("campaign_name") if campaign is None else (F.lit(campaign) if isinstance(campaign, str) else campaign)
    return df.withColumns({"utm_source": F.lit(source), "utm_medium": F.lit(medium), "utm_campaign": tag})


def report_candidates(reports: DataFrame, feed: FeedSpec) -> DataFrame:
    """Landed Yandex or Facebook report rows in the ten-column loader shape with
    the date parsed strictly, keeping the date text and landing time."""
    cols = [c for c in feed.batch_columns if c != "date"]
    return reports.select(
        fn.parse_date("date").alias("date"),
        *cols,
        F.col("date").alias("date_text"),
        "landed_at",
        "report_file",
    )


def landed_to_candidates(landed: DataFrame, feed: FeedSpec) -> DataFrame:
    if feed.feed == "google":
        return google_candidates(flatten_google_batches(landed))
    return report_candidates(landed, feed)


def split_rejects(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a valid date, rows whose date text is null or not strict YYYY-MM-DD)."""
    return candidates.filter(F.col("date").isNotNull()), candidates.filter(F.col("date").isNull())


def filter_date_range(df: DataFrame, start, end, date_col: str = "date") -> DataFrame:
    """Rows dated from ``start`` to ``end``, both ends included."""
    c = F.col(date_col)
    return df.filter((c >= F.lit(start).cast("date")) & (c <= F.lit(end).cast("date")))


def candidates_in_range(landed: DataFrame, feed: FeedSpec, start, end) -> DataFrame:
    """Landed rows with a valid date from ``start`` to ``end``, as load candidates.

    Report rows are also filtered on their date text, which the scan can skip
    files and row groups by; ISO dates sort as text.
    """
    if feed.feed != "google":
        landed = landed.filter(F.col("date").between(F.lit(str(start)), F.lit(str(end))))
    valid, _ = split_rejects(landed_to_candidates(landed, feed))
    return filter_date_range(valid, start, end)


def order_by_date(df: DataFrame, date_col: str = "date") -> DataFrame:
    """A report ordered by date, ascending (ties in no particular order)."""
    return df.orderBy(F.col(date_col).asc_nulls_last())


CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Writes headered CSV: ISO dates, plain decimals, null as an empty field,
    text kept exactly (quotes doubled, surrounding spaces kept)."""
    out = df.select(
        *[
            F.col(f.name).cast("string").alias(f.name) if f.dataType.typeName() == "decimal" else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    out.write.mode("errorifexists").options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)


def read_feed_csv(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Reads headered CSV under a declared schema, failing on any malformed field."""
    return (
        spark.read.schema(spec.schema)
        .options(**CSV_OPTIONS)
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .csv(path)
        .select(*spec.columns)
    )
