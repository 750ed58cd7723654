-- The twenty customers with the highest total revenue, ties by id.
WITH t AS (
  SELECT customer_id, CAST(sum(order_amount_rub) AS DECIMAL(24,2)) AS revenue, CAST(count(order_id) AS BIGINT) AS orders
  FROM crm_orders_data WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank, customer_id, revenue, orders
FROM t WHERE revenue IS NOT NULL
ORDER BY revenue DESC, customer_id LIMIT 20
