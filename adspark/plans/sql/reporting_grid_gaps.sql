-- Days without a feed row inside each series active period.
WITH r AS (
  SELECT DISTINCT 'google_ads_data' AS feed, campaign_name AS campaign, ad_group_name AS ad_group, date FROM google_ads_data WHERE campaign_name IS NOT NULL AND ad_group_name IS NOT NULL AND date IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'yandex_direct_data' AS feed, campaign_title AS campaign, banner_group AS ad_group, date FROM yandex_direct_data WHERE campaign_title IS NOT NULL AND banner_group IS NOT NULL AND date IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'fb_ads_data' AS feed, campaign AS campaign, ad_set AS ad_group, date FROM fb_ads_data WHERE campaign IS NOT NULL AND ad_set IS NOT NULL AND date IS NOT NULL
),
s AS (SELECT feed, campaign, ad_group, min(date) AS first_date, max(date) AS last_date FROM r GROUP BY 1, 2, 3),
g AS (SELECT feed, campaign, ad_group, CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS date FROM s)
SELECT g.* FROM g
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.feed = g.feed AND r.campaign = g.campaign AND r.ad_group = g.ad_group AND r.date = g.date)
