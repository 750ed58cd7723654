-- Landed keys whose first and last versions differ in clicks or cost.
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
),
k AS (
  SELECT feed, date, campaign, ad_group, count(*) AS versions,
         arg_min_null((clicks, cost), (landed_at, batch_id, position)) AS f,
         arg_max_null((clicks, cost), (landed_at, batch_id, position)) AS l
  FROM landed WHERE date IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT feed, date, campaign, ad_group, CAST(versions AS BIGINT) AS versions,
       f[1] AS clicks_first, l[1] AS clicks_last, f[2] AS cost_first, l[2] AS cost_last
FROM k WHERE versions >= 2 AND (f[1] IS DISTINCT FROM l[1] OR f[2] IS DISTINCT FROM l[2])
