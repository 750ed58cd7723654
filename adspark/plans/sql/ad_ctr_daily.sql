-- Daily click-through rate per platform and campaign, percent to two places.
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
  SELECT date, source, campaign, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks
  FROM normalized GROUP BY date, source, campaign
)
SELECT date, source, campaign, impressions, clicks, CASE WHEN impressions <> 0 THEN CAST(CAST((CASE WHEN (clicks < 0) <> (impressions < 0) THEN -1 ELSE 1 END) * ((abs(clicks) * 20000 + abs(impressions)) // (2 * abs(impressions))) AS DOUBLE) / 100 AS DECIMAL(12,2)) END AS ctr_pct FROM d
