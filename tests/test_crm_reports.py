"""CRM reports against their plain-SQL statements and approximation bounds."""

from __future__ import annotations

import pytest

from adspark.plans import crm_reports as J
from adspark.plans import job_sql
from tests.oracle import assert_same, sql_rows

NAMES = [
    "customer_summary",
    "new_vs_returning_customers",
    "monthly_cohort_retention",
    "customer_repeat_rate_by_source",
    "top_customers_by_revenue",
    "category_revenue_share",
    "daily_order_value_stats",
    "crm_order_corrections",
    "dedupe_crm_orders",
    "probable_double_orders",
    "monthly_revenue_close",
    "expected_final_revenue",
    "attribute_orders",
    "quarantine_crm_orders",
    "crm_utm_consistency",
    "source_daily_revenue_clean",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    job = getattr(J, name)
    assert_same(job(spark, sf001).collect(), sql_rows(sf001, job_sql(name)))


def test_distinct_estimates_within_bound(spark, sf001):
    est = {r["date"]: r["customers_estimate"] for r in J.approx_distinct_customers_daily(spark, sf001).collect()}
    exact = dict(
        sql_rows(
            sf001,
            "SELECT order_date, count(DISTINCT customer_id) FROM crm_orders_data "
            "WHERE order_date IS NOT NULL GROUP BY 1",
        )
    )
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_quantiles_within_rank_bound(spark, sf001):
    got = {r["utm_source"]: r for r in J.approx_order_amount_quantiles(spark, sf001).collect()}
    rows = sql_rows(
        sf001,
        "SELECT utm_source, list_sort(list(CAST(order_amount_rub AS DOUBLE))) FROM crm_orders_data "
        "WHERE order_amount_rub IS NOT NULL GROUP BY 1",
    )
    assert set(got) == {r[0] for r in rows}
    for source, values in rows:
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[source][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
