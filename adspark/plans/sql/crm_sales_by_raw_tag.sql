-- Recent CRM sales grouped on the stored tag, labelled by the lowest order id's attribution.
WITH tagged AS (
  SELECT order_date AS date, utm_source, utm_medium, utm_campaign AS raw_tag,
         CASE WHEN utm_source IN ('google', 'yandex', 'facebook') THEN
           CASE WHEN regexp_matches(product_category, '[Ss][Oo][Ll][Aa][Rr]') THEN 'brightnest_solar'
                WHEN regexp_matches(product_category, '[Ss][Mm][Aa][Rr][Tt]') THEN 'brightnest_smarthome'
                WHEN regexp_matches(product_category, '[Hh][Ee][Aa][Tt][Ii][Nn][Gg]') THEN 'brightnest_heating'
           END
         END AS attributed,
         order_id, order_amount_rub, customer_id
  FROM crm_orders_data
  WHERE order_date >= DATE '2025-12-17'
)
SELECT date, utm_source, utm_medium, raw_tag,
       arg_min_null(attributed, order_id) AS utm_campaign,
       CAST(count(order_id) AS BIGINT) AS orders,
       CAST(sum(order_amount_rub) AS DECIMAL(14,2)) AS revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM tagged
GROUP BY date, utm_source, utm_medium, raw_tag
