-- Orders exported more than seven days after their order date, one row per exported row.
SELECT order_id, customer_id, order_date, exported_at,
       CAST(CAST(timezone('UTC', exported_at) AS DATE) - order_date AS INTEGER) AS lag_days
FROM crm_orders_data
WHERE order_date IS NOT NULL
  AND CAST(timezone('UTC', exported_at) AS DATE) - order_date > 7
