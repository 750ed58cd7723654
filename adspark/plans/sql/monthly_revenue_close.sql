-- The books at each month's end, recomputed in full, against those one month earlier.
WITH exported AS (
  SELECT DISTINCT *, timezone('UTC', exported_at) AS known_at, lower(regexp_replace(utm_source, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS source
  FROM crm_orders_data WHERE exported_at IS NOT NULL
), months AS (
  SELECT unnest(generate_series(date_trunc('month', min(known_at)), date_trunc('month', max(known_at)), INTERVAL 1 MONTH)) AS month
  FROM exported
), versions AS (
  SELECT month, order_date, order_amount_rub, source, order_id,
         row_number() OVER (PARTITION BY month, order_id ORDER BY known_at DESC, order_amount_rub DESC NULLS LAST, order_date DESC NULLS LAST,
                            customer_id DESC NULLS LAST, source DESC NULLS LAST) AS version
  FROM months JOIN exported ON known_at < month + INTERVAL 1 MONTH
), books AS (
  SELECT month, date_trunc('month', order_date) AS order_month, source,
         count(*) FILTER (coalesce(order_amount_rub, 0) >= 0) AS orders, coalesce(sum(order_amount_rub), 0) AS revenue
  FROM versions WHERE (version = 1 OR order_id IS NULL) AND order_date IS NOT NULL GROUP BY ALL
), changes AS (
  SELECT month, order_month, source, orders, revenue FROM books
  UNION ALL
  SELECT month + INTERVAL 1 MONTH, order_month, source, -orders, -revenue FROM books WHERE month < (SELECT max(month) FROM months)
)
SELECT CAST(month AS DATE) AS booked_month, CAST(order_month AS DATE) AS order_month, source,
       CAST(sum(orders) AS BIGINT) AS orders_booked, CAST(sum(revenue) AS DECIMAL(24,2)) AS revenue_booked
FROM changes GROUP BY ALL HAVING sum(orders) <> 0 OR sum(revenue) <> 0
