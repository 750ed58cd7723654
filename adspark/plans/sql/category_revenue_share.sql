-- Monthly revenue per cleaned category and its share of the month's revenue.
WITH o AS (
  SELECT date_trunc('month', order_date)::DATE AS month,
         lower(trim(regexp_replace(product_category, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS category,
         order_amount_rub, order_id
  FROM crm_orders_data WHERE order_date IS NOT NULL
),
per AS (
  SELECT month, category, CAST(sum(order_amount_rub) AS DECIMAL(24,2)) AS revenue, CAST(count(order_id) AS BIGINT) AS orders
  FROM o GROUP BY month, category
)
SELECT month, category, revenue, orders,
       CASE WHEN sum(revenue) OVER (PARTITION BY month) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE) END AS share
FROM per
