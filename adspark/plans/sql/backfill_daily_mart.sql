-- Daily spend against CRM sales per date, platform and campaign, whole history.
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
ads AS (
  SELECT date, source, campaign, utm_source, utm_campaign,
         sum(impressions) AS impressions, sum(clicks) AS clicks,
         sum(cost_rub) AS cost_rub, sum(conversions) AS conversions
  FROM normalized
  WHERE date IS NOT NULL
  GROUP BY date, source, campaign, utm_source, utm_campaign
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
  WHERE order_date IS NOT NULL
)
SELECT date, utm_source, utm_medium, attributed AS utm_campaign,
       CAST(count(order_id) AS BIGINT) AS orders,
       CAST(sum(order_amount_rub) AS DECIMAL(14,2)) AS revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM tagged
GROUP BY date, utm_source, utm_medium, attributed
),
sales_by_tag AS (
  SELECT date, utm_source, utm_campaign,
         sum(orders) AS orders, sum(revenue) AS revenue, sum(customers) AS customers
  FROM sales
  GROUP BY date, utm_source, utm_campaign
)
SELECT a.date, a.source, a.campaign,
       CAST(sum(a.impressions) AS BIGINT) AS impressions,
       CAST(sum(a.clicks) AS BIGINT) AS clicks,
       CAST(sum(a.cost_rub) AS DECIMAL(14,2)) AS cost_rub,
       CAST(sum(a.conversions) AS DECIMAL(18,6)) AS conversions,
       CAST(sum(s.orders) AS BIGINT) AS orders,
       CAST(sum(s.revenue) AS DECIMAL(14,2)) AS revenue,
       CAST(sum(s.customers) AS BIGINT) AS customers
FROM ads a
LEFT JOIN sales_by_tag s
  ON a.date = s.date AND a.utm_source = s.utm_source AND a.utm_campaign = s.utm_campaign
GROUP BY a.date, a.source, a.campaign
