-- Share of customers with two or more distinct order ids, by first-order source.
WITH per AS (
  SELECT customer_id,
         arg_min_null(utm_source, (order_date, order_id IS NULL, order_id)) AS first_source,
         count(DISTINCT order_id) >= 2 AS repeat
  FROM crm_orders_data
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
  GROUP BY customer_id
)
SELECT first_source,
       CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE repeat) AS BIGINT) AS repeat_customers,
       count(*) FILTER (WHERE repeat) / count(*) AS repeat_rate
FROM per GROUP BY first_source
