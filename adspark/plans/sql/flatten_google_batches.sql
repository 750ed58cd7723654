-- Landed Google batches, one row per result.
SELECT batch_id, landed_at, CAST(position AS INTEGER) AS position,
       r.campaign.name AS campaign_name, r.ad_group.name AS ad_group_name,
       r.metrics.impressions AS impressions, r.metrics.clicks AS clicks,
       CAST(CAST(r.metrics.cost_micros AS DECIMAL(24,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) AS cost_usd,
       r.metrics.conversions AS conversions, r.segments.date AS date_text,
       CASE WHEN regexp_full_match(r.segments.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(r.segments.date, '%Y-%m-%d') AS DATE) END AS date
FROM (SELECT batch_id, landed_at, unnest(results) AS r, generate_subscripts(results, 1) - 1 AS position FROM google_ads_batches)
