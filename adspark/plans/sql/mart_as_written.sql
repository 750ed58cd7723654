-- The recent mart with the CRM measures as grouping keys: a campaign-day may give several rows.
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
),
sales AS (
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
  WHERE order_date >= DATE '2025-12-17'
)
SELECT date, utm_source, utm_medium, attributed AS utm_campaign,
       CAST(count(order_id) AS BIGINT) AS orders,
       CAST(sum(order_amount_rub) AS DECIMAL(14,2)) AS revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM tagged
GROUP BY date, utm_source, utm_medium, attributed
)
SELECT n.date, n.source, n.campaign,
       CAST(sum(n.impressions) AS BIGINT) AS impressions,
       CAST(sum(n.clicks) AS BIGINT) AS clicks,
       CAST(sum(n.cost_rub) AS DECIMAL(14,2)) AS cost_rub,
       CAST(sum(n.conversions) AS DECIMAL(18,6)) AS conversions,
       s.orders, s.revenue, s.customers
FROM normalized n
LEFT JOIN sales s
  ON n.date = s.date AND n.utm_source = s.utm_source AND n.utm_campaign = s.utm_campaign
WHERE n.date >= DATE '2025-12-17'
GROUP BY n.date, n.source, n.campaign, s.orders, s.revenue, s.customers
