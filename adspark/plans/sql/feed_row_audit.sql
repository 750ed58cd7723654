-- Rows, distinct keys, date range and null campaigns per feed table.
SELECT 'google_ads_data' AS feed, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT (date, campaign_name, ad_group_name)) AS BIGINT) AS distinct_keys,
       min(date) AS first_date, max(date) AS last_date, CAST(count(*) FILTER (WHERE campaign_name IS NULL) AS BIGINT) AS null_campaign_rows
FROM google_ads_data
UNION ALL
SELECT 'yandex_direct_data' AS feed, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT (date, campaign_title, banner_group)) AS BIGINT) AS distinct_keys,
       min(date) AS first_date, max(date) AS last_date, CAST(count(*) FILTER (WHERE campaign_title IS NULL) AS BIGINT) AS null_campaign_rows
FROM yandex_direct_data
UNION ALL
SELECT 'fb_ads_data' AS feed, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT (date, campaign, ad_set)) AS BIGINT) AS distinct_keys,
       min(date) AS first_date, max(date) AS last_date, CAST(count(*) FILTER (WHERE campaign IS NULL) AS BIGINT) AS null_campaign_rows
FROM fb_ads_data
