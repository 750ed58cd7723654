-- google_ads_data after loading landed batches dated after its latest date through 2026-01-10.
WITH flat AS (
  SELECT batch_id, landed_at, unnest(results) AS r, generate_subscripts(results, 1) - 1 AS position
  FROM google_ads_batches
),
candidates AS (
  SELECT CASE WHEN regexp_full_match(r.segments.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(r.segments.date, '%Y-%m-%d') AS DATE) END AS date,
         r.campaign.name AS campaign_name, r.ad_group.name AS ad_group_name,
         r.metrics.impressions AS impressions, r.metrics.clicks AS clicks,
         CAST(CAST(r.metrics.cost_micros AS DECIMAL(24,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) AS cost_usd,
         r.metrics.conversions AS conversions,
         'google' AS utm_source, 'cpc' AS utm_medium,
         replace(lower(r.campaign.name), ' ', '_') AS utm_campaign,
         landed_at, batch_id, position
  FROM flat
),
bounds AS (
  SELECT COALESCE((SELECT max(date) FROM google_ads_data) + 1 * INTERVAL 1 DAY, DATE '2026-01-10' - INTERVAL 30 DAY)::DATE AS start_date, DATE '2026-01-10' AS end_date
),
batch AS (
  SELECT c.* FROM candidates c, bounds w
  WHERE c.date BETWEEN w.start_date AND w.end_date
  QUALIFY row_number() OVER (PARTITION BY c.date, c.campaign_name, c.ad_group_name ORDER BY c.landed_at DESC, c.batch_id DESC, c.position DESC) = 1
)
SELECT t.campaign_name, t.ad_group_name, t.date, CASE WHEN b.date IS NOT NULL THEN b.impressions ELSE t.impressions END AS impressions, CASE WHEN b.date IS NOT NULL THEN b.clicks ELSE t.clicks END AS clicks, CASE WHEN b.date IS NOT NULL THEN b.cost_usd ELSE t.cost_usd END AS cost_usd, CASE WHEN b.date IS NOT NULL THEN b.conversions ELSE t.conversions END AS conversions, CASE WHEN b.date IS NOT NULL THEN b.utm_source ELSE t.utm_source END AS utm_source, CASE WHEN b.date IS NOT NULL THEN b.utm_medium ELSE t.utm_medium END AS utm_medium, CASE WHEN b.date IS NOT NULL THEN b.utm_campaign ELSE t.utm_campaign END AS utm_campaign, t.device
FROM google_ads_data t LEFT JOIN batch b ON t.date IS NOT DISTINCT FROM b.date AND t.campaign_name IS NOT DISTINCT FROM b.campaign_name AND t.ad_group_name IS NOT DISTINCT FROM b.ad_group_name
UNION ALL
SELECT b.campaign_name, b.ad_group_name, b.date, b.impressions, b.clicks, b.cost_usd, b.conversions, b.utm_source, b.utm_medium, b.utm_campaign, NULL AS device
FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM google_ads_data t WHERE t.date IS NOT DISTINCT FROM b.date AND t.campaign_name IS NOT DISTINCT FROM b.campaign_name AND t.ad_group_name IS NOT DISTINCT FROM b.ad_group_name)
