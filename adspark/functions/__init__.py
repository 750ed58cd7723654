"""Scalar column expressions shared by every job.

All of these build JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from adspark.specs import MONEY, RUB

# Fixed exchange rate the ad-spend reports are converted at (roubles per dollar).
USD_RUB = 90

# Paid traffic sources whose orders can be attributed to an ad campaign.
PAID_SOURCES = ("google", "yandex", "facebook")

# Product-category keywords and the campaign tag they attribute to, in matching
# order: the first keyword contained in the category wins.
CATEGORY_RULES = (("solar", "brightnest_solar"), ("smart", "brightnest_smarthome"), ("heating", "brightnest_heating"))

# The tags that sales are attributed to.
CAMPAIGN_TAGS = tuple(tag for _, tag in CATEGORY_RULES)

# Traffic medium implied by each source.
SOURCE_MEDIUMS = (("google", "cpc"), ("yandex", "cpc"), ("facebook", "paid_social"))

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """Strict ``YYYY-MM-DD`` text to a date; anything else (``DD.MM.YYYY``,
    ``2025-1-5``, ``2025-02-30``, null) gives null."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def format_date(c: str | Column) -> Column:
    """A date as ``YYYY-MM-DD`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def utc_day(c: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), _col(c).cast("timestamp_ntz")))


def micros_to_units(c: str | Column) -> Column:
    """Micros of a currency unit to units, exactly (six decimal places)."""
    return (_col(c).cast("decimal(20,0)") * F.lit(Decimal("0.000001"))).cast(MONEY)


def to_rub(c: str | Column, rate: int | str | Decimal = USD_RUB) -> Column:
    """Dollars to roubles at a fixed rate, rounded half up to kopecks."""
    return F.round(_col(c) * F.lit(Decimal(str(rate))), 2).cast(RUB)


def round_rub(c: str | Column) -> Column:
    """A rouble amount rounded half up to kopecks."""
    return F.round(_col(c), 2).cast(RUB)


def ctr_percent(clicks: str | Column, impressions: str | Column) -> Column:
    """Clicks per hundred impressions, rounded half up (away from zero) to two
    places in exact integer arithmetic; null when impressions is null or zero."""
    c = _col(clicks).cast("long")
    i = _col(impressions).cast("long")
    q = _int_div(F.abs(c) * 20000 + F.abs(i), F.abs(i) * 2)
    signed = F.when((c < 0) != (i < 0), -q).otherwise(q)
    return F.when(i != 0, (signed.cast("decimal(20,0)") / F.lit(100)).cast("decimal(12,2)"))


def _int_div(a: Column, b: Column) -> Column:
    """Exact floor division of a non-negative long by a positive long."""
    whole = (a - F.pmod(a, b)).cast("decimal(38,0)")
    return (whole / b.cast("decimal(38,0)")).cast("long")


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; null when either is null or ``den`` is zero."""
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    return F.when(d != 0, n / d)


def utm_slug(c: str | Column) -> Column:
    """A campaign name as a UTM tag: lower-cased, each space turned into ``_``."""
    return F.translate(F.lower(_col(c)), " ", "_")


def medium_for_source(c: str | Column) -> Column:
    """The traffic medium a source implies (``cpc``, ``paid_social``), else null."""
    c = _col(c)
    out = None
    for source, medium in SOURCE_MEDIUMS:
        out = (F.when if out is None else out.when)(c == source, F.lit(medium))
    return out


def attributed_campaign(
    category: str | Column = "product_category",
    source: str | Column = "utm_source",
    rules: tuple[tuple[str, str], ...] | None = None,
    paid_sources: tuple[str, ...] = PAID_SOURCES,
) -> Column:
    """The campaign tag an order is credited to.

    Only orders whose source is exactly one of ``paid_sources`` (case and
    spaces matter) are attributed.  The first rule whose keyword the product
    category contains, ignoring ASCII case, gives the tag; otherwise null.
    """
    rules = CATEGORY_RULES if rules is None else rules
    cat = _col(category)
    paid = _col(source).isin(*paid_sources)
    out = None
    for keyword, tag in rules:
        # Java regex (?i) folds ASCII letters only, which is the matching rule.
        cond = paid & cat.rlike("(?i)" + _escape_regex(keyword))
        out = (F.when if out is None else out.when)(cond, F.lit(tag))
    return out


def _escape_regex(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def clean_text_key(c: str | Column) -> Column:
    """Trims Unicode white space (no-break space included) at both ends,
    collapses inner runs to one space and lower-cases; null stays null."""
    spaced = F.regexp_replace(_col(c), r"(?U)\s+", " ")
    return F.lower(F.trim(spaced))


def clean_source(c: str | Column) -> Column:
    """A traffic source with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))


def month_start(c: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def week_start(c: str | Column) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", _col(c)).cast("date")
