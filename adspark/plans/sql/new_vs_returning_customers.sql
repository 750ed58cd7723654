-- Daily distinct new and returning customers per stored source.
WITH o AS (
  SELECT DISTINCT order_date AS date, utm_source, customer_id
  FROM crm_orders_data WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
f AS (SELECT customer_id, min(date) AS first_date FROM o GROUP BY customer_id)
SELECT date, utm_source,
       CAST(count(*) FILTER (WHERE first_date = date) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE first_date < date) AS BIGINT) AS returning_customers
FROM o JOIN f USING (customer_id)
GROUP BY date, utm_source
