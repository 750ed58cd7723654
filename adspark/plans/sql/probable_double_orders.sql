-- Orders that repeat the amount and category of the customer's order at most three days before.
WITH cleaned AS (
  SELECT *, lower(regexp_replace(utm_source, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS source
  FROM crm_orders_data WHERE order_id IS NOT NULL
),
latest AS (
  SELECT * FROM cleaned
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, order_amount_rub DESC NULLS LAST, order_date DESC NULLS LAST,
                             customer_id DESC NULLS LAST, source DESC NULLS LAST, product_category DESC NULLS LAST) = 1
),
pairs AS (
  SELECT order_id, lag(order_id) OVER alike AS previous_order_id, customer_id, order_date,
         CAST(order_date - lag(order_date) OVER alike AS INTEGER) AS days_apart, order_amount_rub
  FROM latest
  WHERE order_date IS NOT NULL AND order_amount_rub > 0 AND customer_id <> 'C-000000000'
  WINDOW alike AS (
    PARTITION BY customer_id, order_amount_rub,
      lower(trim(regexp_replace(product_category, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))
    ORDER BY order_date, order_id)
)
SELECT * FROM pairs WHERE days_apart <= 3
