-- Monthly ad spend against the revenue of the customers won that month.
WITH cleaned AS (
  SELECT *, lower(regexp_replace(utm_source, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS source
  FROM crm_orders_data
), versions AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC NULLS LAST, order_amount_rub DESC NULLS LAST,
                               order_date DESC NULLS LAST, customer_id DESC NULLS LAST, source DESC NULLS LAST) AS version
  FROM cleaned WHERE order_id IS NOT NULL
), current AS (
  SELECT order_id, customer_id, order_date, order_amount_rub, source FROM versions WHERE version = 1
  UNION ALL
  SELECT order_id, customer_id, order_date, order_amount_rub, lower(regexp_replace(utm_source, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
  FROM (SELECT DISTINCT * FROM crm_orders_data WHERE order_id IS NULL)
), numbered AS (
  SELECT *, row_number() OVER () AS n FROM current WHERE order_date IS NOT NULL
), owned AS (
  SELECT *, CASE WHEN customer_id IS NULL OR customer_id = 'C-000000000' THEN 'order ' || n ELSE customer_id END AS customer
  FROM numbered
), placed AS (
  SELECT customer, date_trunc('month', order_date) AS month, coalesce(order_amount_rub, 0) AS amount,
         first_value(source) OVER first_order AS first_source,
         date_trunc('month', first_value(order_date) OVER first_order) AS cohort_month
  FROM owned
  WINDOW first_order AS (PARTITION BY customer ORDER BY order_date, order_id NULLS LAST, source NULLS LAST)
), cohorts AS (
  SELECT CASE first_source WHEN 'google' THEN 'google_ads' WHEN 'yandex' THEN 'yandex_direct' ELSE 'facebook_ads' END AS source,
         cohort_month, date_diff('month', cohort_month, month) AS months_since, sum(amount) AS revenue
  FROM placed WHERE first_source IN ('google', 'yandex', 'facebook') GROUP BY ALL
), sizes AS (
  SELECT CASE first_source WHEN 'google' THEN 'google_ads' WHEN 'yandex' THEN 'yandex_direct' ELSE 'facebook_ads' END AS source,
         cohort_month, count(DISTINCT customer) AS customers
  FROM placed WHERE first_source IN ('google', 'yandex', 'facebook') GROUP BY ALL
), spend AS (
  SELECT source, date_trunc('month', date) AS cohort_month, sum(cost) AS ad_spend
  FROM (
    SELECT DISTINCT 'google_ads' AS source, date, campaign_name, ad_group_name, round(cost_usd * 90, 2) AS cost FROM google_ads_data
    UNION ALL
    SELECT DISTINCT 'yandex_direct', date, campaign_title, banner_group, round(spend_rub, 2) FROM yandex_direct_data
    UNION ALL
    SELECT DISTINCT 'facebook_ads', date, campaign, ad_set, round(spent_usd * 90, 2) FROM fb_ads_data
  )
  WHERE date IS NOT NULL GROUP BY ALL HAVING sum(cost) IS NOT NULL
), totals AS (
  SELECT *, sum(revenue) OVER (PARTITION BY source, cohort_month ORDER BY months_since) AS cumulative_revenue
  FROM cohorts JOIN sizes USING (source, cohort_month)
)
SELECT source, CAST(cohort_month AS DATE) AS cohort_month, CAST(coalesce(months_since, 0) AS INTEGER) AS months_since,
       CAST(ad_spend AS DECIMAL(24,2)) AS ad_spend, CAST(coalesce(customers, 0) AS BIGINT) AS customers,
       CAST(coalesce(revenue, 0) AS DECIMAL(24,2)) AS revenue,
       CAST(coalesce(cumulative_revenue, 0) AS DECIMAL(24,2)) AS cumulative_revenue,
       CAST(coalesce(cumulative_revenue, 0) AS DOUBLE) / nullif(CAST(ad_spend AS DOUBLE), 0) AS payback
FROM totals FULL JOIN spend USING (source, cohort_month)
