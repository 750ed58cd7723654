-- Customers of each first-order month active in each month since.
WITH o AS (
  SELECT customer_id, order_date FROM crm_orders_data
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
c AS (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month FROM o GROUP BY customer_id),
a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM o),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS customers,
       CAST(any_value(s.cohort_size) AS BIGINT) AS cohort_size
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY c.cohort_month, months_since
