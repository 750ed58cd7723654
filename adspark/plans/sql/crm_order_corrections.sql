-- Orders exported in two or more distinct versions, with first and latest amounts.
WITH v AS (SELECT DISTINCT * FROM crm_orders_data WHERE order_id IS NOT NULL)
SELECT order_id, CAST(count(*) AS BIGINT) AS versions,
       min(exported_at) AS first_exported, max(exported_at) AS last_exported,
       arg_min_null(order_amount_rub, exported_at) AS first_amount,
       arg_max_null(order_amount_rub, exported_at) AS last_amount
FROM v GROUP BY order_id HAVING count(*) >= 2
