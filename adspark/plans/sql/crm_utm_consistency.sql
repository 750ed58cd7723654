-- Rows per stored source and medium, with the implied medium.
SELECT utm_source, utm_medium,
       CASE WHEN utm_source IN ('google', 'yandex') THEN 'cpc' WHEN utm_source = 'facebook' THEN 'paid_social' END AS expected_medium,
       utm_medium IS NOT DISTINCT FROM (CASE WHEN utm_source IN ('google', 'yandex') THEN 'cpc' WHEN utm_source = 'facebook' THEN 'paid_social' END) AS consistent,
       CAST(count(*) AS BIGINT) AS rows
FROM crm_orders_data GROUP BY utm_source, utm_medium
