-- Campaign-days with impressions above mean plus three deviations of the prior 28 days.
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
  SELECT source, campaign, date, sum(impressions) AS impressions
  FROM normalized WHERE campaign IS NOT NULL AND date IS NOT NULL
  GROUP BY source, campaign, date HAVING sum(impressions) IS NOT NULL
),
s AS (
  SELECT *,
    count(impressions) OVER w AS n,
    avg(CAST(impressions AS DOUBLE)) OVER w AS baseline_mean,
    stddev_pop(CAST(impressions AS DOUBLE)) OVER w AS baseline_std
  FROM d
  WINDOW w AS (PARTITION BY source, campaign ORDER BY date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT source, campaign, date, CAST(impressions AS BIGINT) AS impressions, baseline_mean, baseline_std
FROM s WHERE n >= 14 AND impressions > baseline_mean + 3 * baseline_std
