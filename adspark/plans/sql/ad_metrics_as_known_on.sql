-- Every state of the landed ad metrics with the days on which it was the latest.
WITH landed AS (
  SELECT 'google_ads' AS source, r.segments.date AS date_text, r.campaign.name AS campaign, r.ad_group.name AS ad_group,
         r.metrics.impressions AS impressions, r.metrics.clicks AS clicks,
         CAST(round(CAST(r.metrics.cost_micros AS DECIMAL(24,0)) * CAST(0.00009 AS DECIMAL(6,5)), 2) AS DECIMAL(14,2)) AS cost_rub,
         r.metrics.conversions AS conversions, landed_at, batch_id, position
  FROM (SELECT batch_id, landed_at, unnest(results) AS r, generate_subscripts(results, 1) - 1 AS position FROM google_ads_batches)
  UNION ALL
  SELECT 'yandex_direct', date, campaign_title, banner_group, shows, clicks_count, CAST(round(spend_rub, 2) AS DECIMAL(14,2)), leads, landed_at, NULL, NULL
  FROM yandex_direct_reports
  UNION ALL
  SELECT 'facebook_ads', date, campaign, ad_set, impr, clk, CAST(round(spent_usd * 90, 2) AS DECIMAL(14,2)), actions, landed_at, NULL, NULL
  FROM fb_ads_reports
),
daily AS (
  SELECT source, CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) AS date, campaign, ad_group, CAST(landed_at AS DATE) AS known_from,
         arg_max_null((impressions, clicks, cost_rub, conversions), (landed_at, batch_id, position, impressions, clicks, cost_rub, conversions)) AS m
  FROM landed
  WHERE regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date_text, '%Y-%m-%d') IS NOT NULL
  GROUP BY ALL
),
runs AS (
  SELECT *, row_number() OVER days = 1 OR m[1] IS DISTINCT FROM lag(m[1]) OVER days OR m[2] IS DISTINCT FROM lag(m[2]) OVER days
         OR m[3] IS DISTINCT FROM lag(m[3]) OVER days OR m[4] IS DISTINCT FROM lag(m[4]) OVER days AS new
  FROM daily WINDOW days AS (PARTITION BY source, date, campaign, ad_group ORDER BY known_from)
)
SELECT source, date, campaign, ad_group, known_from,
       lead(known_from) OVER (PARTITION BY source, date, campaign, ad_group ORDER BY known_from) - 1 AS known_to,
       m[1] AS impressions, m[2] AS clicks, m[3] AS cost_rub, m[4] AS conversions
FROM runs WHERE new
