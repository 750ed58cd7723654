-- Daily count, mean, minimum, maximum and sample standard deviation of amounts.
SELECT order_date AS date, CAST(count(*) AS BIGINT) AS orders,
       avg(CAST(order_amount_rub AS DOUBLE)) AS mean_amount,
       min(order_amount_rub) AS min_amount, max(order_amount_rub) AS max_amount,
       stddev_samp(CAST(order_amount_rub AS DOUBLE)) AS std_amount
FROM crm_orders_data
WHERE order_date IS NOT NULL AND order_amount_rub IS NOT NULL
GROUP BY order_date
