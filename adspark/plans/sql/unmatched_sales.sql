-- CRM sales per source, and the part no ad row carries.
WITH normalized AS (
SELECT DISTINCT * FROM (
  SELECT date, campaign_name AS campaign, ad_group_name AS ad_group, 'google_ads' AS source,
         impressions, clicks, CAST(round(cost_usd * 90, 2) AS DECIMAL(14,2)) AS cost_rub,
         conversions, utm_source, utm_medium, utm_campaign
  FROM google_ads_data
  UNION ALL
  SELECT date, campaign_title, banner_group, 'yandex_direct',
         shows, clicks_count, CAST(round(spend_rub, 2) AS DECIMAL(14,2)),
         leads, utm_source, utm_medium, utm_campaign
  FROM yandex_direct_data
  UNION ALL
  SELECT date, campaign, ad_set, 'facebook_ads',
         impr, clk, CAST(round(spent_usd * 90, 2) AS DECIMAL(14,2)),
         actions, utm_source, utm_medium, utm_campaign
  FROM fb_ads_data
)
), sales AS (
WITH tagged AS (
  SELECT order_date AS date, utm_source, utm_medium,
         CASE WHEN utm_source IN ('google', 'yandex', 'facebook') THEN
           CASE WHEN regexp_matches(product_category, '[Ss][Oo][Ll][Aa][Rr]') THEN 'brightnest_solar'
                WHEN regexp_matches(product_category, '[Ss][Mm][Aa][Rr][Tt]') THEN 'brightnest_smarthome'
                WHEN regexp_matches(product_category, '[Hh][Ee][Aa][Tt][Ii][Nn][Gg]') THEN 'brightnest_heating'
           END
         END AS attributed,
         order_id, order_amount_rub, customer_id
  FROM crm_orders_data
  WHERE order_date IS NOT NULL
)
SELECT date, utm_source, utm_medium, attributed AS utm_campaign,
       CAST(count(order_id) AS BIGINT) AS orders,
       CAST(sum(order_amount_rub) AS DECIMAL(14,2)) AS revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM tagged
GROUP BY date, utm_source, utm_medium, attributed
),
carried AS (SELECT DISTINCT date, utm_source, utm_campaign FROM normalized),
f AS (
  SELECT s.*, c.date IS NULL AS unmatched FROM sales s
  LEFT JOIN carried c ON s.date = c.date AND s.utm_source = c.utm_source AND s.utm_campaign = c.utm_campaign
)
SELECT utm_source, CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(revenue) AS DECIMAL(24,2)) AS revenue,
       CAST(sum(CASE WHEN unmatched THEN orders ELSE 0 END) AS BIGINT) AS unmatched_orders,
       CAST(CASE WHEN count(revenue) > 0 THEN coalesce(sum(CASE WHEN unmatched THEN revenue END), 0) END AS DECIMAL(24,2)) AS unmatched_revenue
FROM f GROUP BY utm_source
