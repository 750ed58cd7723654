-- Per customer: orders, revenue, first and last order dates, source of the first row.
SELECT customer_id,
       CAST(count(order_id) AS BIGINT) AS orders,
       CAST(sum(order_amount_rub) AS DECIMAL(24,2)) AS revenue,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       arg_min_null(utm_source, (order_date, order_id IS NULL, order_id)) AS first_source
FROM crm_orders_data
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id
