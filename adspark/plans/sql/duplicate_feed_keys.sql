-- Keys occurring more than once per feed table, with distinct versions.
WITH d AS (
  SELECT 'google_ads_data' AS feed, date, campaign_name AS campaign, ad_group_name AS ad_group, count(*) AS copies, count(DISTINCT google_ads_data) AS distinct_versions
  FROM google_ads_data GROUP BY date, campaign_name, ad_group_name
  UNION ALL
  SELECT 'yandex_direct_data' AS feed, date, campaign_title AS campaign, banner_group AS ad_group, count(*) AS copies, count(DISTINCT yandex_direct_data) AS distinct_versions
  FROM yandex_direct_data GROUP BY date, campaign_title, banner_group
  UNION ALL
  SELECT 'fb_ads_data' AS feed, date, campaign AS campaign, ad_set AS ad_group, count(*) AS copies, count(DISTINCT fb_ads_data) AS distinct_versions
  FROM fb_ads_data GROUP BY date, campaign, ad_set
)
SELECT feed, date, campaign, ad_group, CAST(copies AS BIGINT) AS copies, CAST(distinct_versions AS BIGINT) AS distinct_versions
FROM d WHERE copies > 1
