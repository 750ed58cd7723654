-- Monthly spend and traffic per platform next to CRM orders and revenue.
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
a AS (
  SELECT date_trunc('month', date)::DATE AS month, source,
         CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
         CAST(sum(cost_rub) AS DECIMAL(24,2)) AS cost_rub, CAST(sum(conversions) AS DECIMAL(28,6)) AS conversions
  FROM normalized WHERE date IS NOT NULL GROUP BY 1, 2
),
s AS (
  SELECT date_trunc('month', order_date)::DATE AS month,
         CASE utm_source WHEN 'google' THEN 'google_ads' WHEN 'yandex' THEN 'yandex_direct' WHEN 'facebook' THEN 'facebook_ads' END AS source,
         CAST(count(order_id) AS BIGINT) AS orders, CAST(sum(order_amount_rub) AS DECIMAL(24,2)) AS revenue
  FROM crm_orders_data WHERE order_date IS NOT NULL AND utm_source IN ('google', 'yandex', 'facebook')
  GROUP BY 1, 2
)
SELECT coalesce(a.month, s.month) AS month, coalesce(a.source, s.source) AS source,
       a.impressions, a.clicks, a.cost_rub, a.conversions, s.orders, s.revenue
FROM a FULL OUTER JOIN s ON a.month = s.month AND a.source = s.source
