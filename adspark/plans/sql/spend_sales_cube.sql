-- Spend, traffic and sales by day, source and campaign tag at all eight levels of totals.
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
spend AS (
  SELECT grouping(date) = 1 AS all_dates, grouping(utm_source) = 1 AS all_sources, grouping(utm_campaign) = 1 AS all_campaigns,
         date, utm_source, utm_campaign, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(cost_rub) AS cost_rub, sum(conversions) AS conversions
  FROM normalized WHERE date IS NOT NULL GROUP BY CUBE (date, utm_source, utm_campaign)
),
orders AS (
  SELECT order_date AS date, utm_source, order_id, order_amount_rub, customer_id,
         CASE WHEN utm_source IN ('google', 'yandex', 'facebook') THEN
           CASE WHEN regexp_matches(product_category, '[Ss][Oo][Ll][Aa][Rr]') THEN 'brightnest_solar'
                WHEN regexp_matches(product_category, '[Ss][Mm][Aa][Rr][Tt]') THEN 'brightnest_smarthome'
                WHEN regexp_matches(product_category, '[Hh][Ee][Aa][Tt][Ii][Nn][Gg]') THEN 'brightnest_heating'
           END
         END AS utm_campaign
  FROM crm_orders_data WHERE order_date IS NOT NULL
),
sales AS (
  SELECT grouping(date) = 1 AS all_dates, grouping(utm_source) = 1 AS all_sources, grouping(utm_campaign) = 1 AS all_campaigns,
         date, utm_source, utm_campaign, count(order_id) AS orders, sum(order_amount_rub) AS revenue, count(DISTINCT customer_id) AS customers
  FROM orders GROUP BY CUBE (date, utm_source, utm_campaign)
)
SELECT coalesce(a.all_dates, s.all_dates) AS all_dates, coalesce(a.all_sources, s.all_sources) AS all_sources,
       coalesce(a.all_campaigns, s.all_campaigns) AS all_campaigns, coalesce(a.date, s.date) AS date,
       coalesce(a.utm_source, s.utm_source) AS utm_source, coalesce(a.utm_campaign, s.utm_campaign) AS utm_campaign,
       CAST(impressions AS BIGINT), CAST(clicks AS BIGINT), CAST(cost_rub AS DECIMAL(24,2)), CAST(conversions AS DECIMAL(28,6)),
       orders, CAST(revenue AS DECIMAL(24,2)), customers
FROM spend a FULL OUTER JOIN sales s
  ON a.all_dates = s.all_dates AND a.all_sources = s.all_sources AND a.all_campaigns = s.all_campaigns
 AND a.date IS NOT DISTINCT FROM s.date AND a.utm_source IS NOT DISTINCT FROM s.utm_source AND a.utm_campaign IS NOT DISTINCT FROM s.utm_campaign
