-- Daily and cumulative rouble spend per campaign.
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
d AS (
  SELECT source, campaign, date, CAST(sum(coalesce(cost_rub, 0)) AS DECIMAL(24,2)) AS daily_cost
  FROM normalized WHERE campaign IS NOT NULL AND date IS NOT NULL
  GROUP BY source, campaign, date
)
SELECT source, campaign, date, daily_cost,
       CAST(sum(daily_cost) OVER (PARTITION BY source, campaign ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(24,2)) AS cumulative_cost
FROM d
