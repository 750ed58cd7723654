-- One row per order id: the latest export.
SELECT order_id, customer_id, order_date, order_amount_rub, product_category,
       utm_source, utm_medium, utm_campaign, exported_at
FROM (SELECT DISTINCT * FROM crm_orders_data WHERE order_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1
