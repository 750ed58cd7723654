-- Rows, valid rows, dates, keys and landing times per feed and landing day.
WITH landed AS (
  SELECT 'google' AS feed, CAST(batch_id AS VARCHAR) AS unit, r.segments.date AS date_text,
         CASE WHEN regexp_full_match(r.segments.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(r.segments.date, '%Y-%m-%d') AS DATE) END AS date,
         r.campaign.name AS campaign, r.ad_group.name AS ad_group,
         r.metrics.impressions AS impressions, r.metrics.clicks AS clicks,
         CAST(CAST(r.metrics.cost_micros AS DECIMAL(24,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) AS cost,
         r.metrics.conversions AS conversions, landed_at, batch_id, position
  FROM (SELECT batch_id, landed_at, unnest(results) AS r, generate_subscripts(results, 1) - 1 AS position FROM google_ads_batches)
  UNION ALL
  SELECT 'yandex', report_file, date, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END, campaign_title, banner_group, shows, clicks_count,
         spend_rub, leads, landed_at, NULL, NULL
  FROM yandex_direct_reports
  UNION ALL
  SELECT 'facebook', report_file, date, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END, campaign, ad_set, impr, clk,
         spent_usd, actions, landed_at, NULL, NULL
  FROM fb_ads_reports
)
SELECT feed, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_day,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(date) AS BIGINT) AS valid_rows,
       min(date) AS min_date, max(date) AS max_date,
       CAST(count(DISTINCT CASE WHEN date IS NOT NULL THEN (date, campaign, ad_group) END) AS BIGINT) AS distinct_keys,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM landed GROUP BY 1, 2
