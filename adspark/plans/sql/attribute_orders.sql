-- Every CRM row with its attributed campaign tag.
SELECT order_id, customer_id, order_date, utm_source, product_category,
       CASE WHEN utm_source IN ('google', 'yandex', 'facebook') THEN
         CASE WHEN regexp_matches(product_category, '[Ss][Oo][Ll][Aa][Rr]') THEN 'brightnest_solar'
              WHEN regexp_matches(product_category, '[Ss][Mm][Aa][Rr][Tt]') THEN 'brightnest_smarthome'
              WHEN regexp_matches(product_category, '[Hh][Ee][Aa][Tt][Ii][Nn][Gg]') THEN 'brightnest_heating'
         END
       END AS attributed_campaign
FROM crm_orders_data
