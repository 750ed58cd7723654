-- Daily orders, revenue and customers per cleaned source.
SELECT order_date AS date,
       lower(regexp_replace(utm_source, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS source,
       CAST(count(order_id) AS BIGINT) AS orders,
       CAST(sum(order_amount_rub) AS DECIMAL(24,2)) AS revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM crm_orders_data WHERE order_date IS NOT NULL
GROUP BY 1, 2
