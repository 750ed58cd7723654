-- Recent revenue seen by 2025-12-31, scaled up by how much of older revenue had been exported at the same age.
WITH seen AS (
  SELECT order_date, DATE '2025-12-31' - order_date AS age, lower(regexp_replace(utm_source, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS source,
         greatest(CAST(timezone('UTC', exported_at) AS DATE) - order_date, 0) AS lag, coalesce(order_amount_rub, 0) AS amount
  FROM crm_orders_data
  WHERE CAST(timezone('UTC', exported_at) AS DATE) <= DATE '2025-12-31' AND order_date <= DATE '2025-12-31'
), shares AS (
  SELECT k, CAST(coalesce(sum(amount) FILTER (lag <= k), 0) AS DOUBLE) / nullif(CAST(sum(amount) AS DOUBLE), 0) AS completeness
  FROM seen, range(60) AS ages(k) WHERE age >= 60 GROUP BY k
), recent AS (
  SELECT order_date, age, source, sum(amount) AS revenue FROM seen WHERE age < 60 GROUP BY ALL
)
SELECT order_date AS date, source, CAST(revenue AS DECIMAL(24,2)) AS seen_revenue, completeness,
       CAST(revenue AS DOUBLE) / nullif(completeness, 0) AS expected_revenue
FROM recent LEFT JOIN shares ON k = age
