-- Landed rows failing each basic check per feed, with their share.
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
d AS (
  SELECT *, count(*) OVER (PARTITION BY feed, unit, date_text, campaign, ad_group) AS dups FROM landed
),
c AS (
  SELECT feed,
    count(*) AS total,
    count(*) FILTER (WHERE date IS NULL) AS bad_date,
    count(*) FILTER (WHERE campaign IS NULL OR ad_group IS NULL) AS null_key,
    count(*) FILTER (WHERE impressions IS NULL OR clicks IS NULL OR cost IS NULL OR conversions IS NULL) AS null_metric,
    count(*) FILTER (WHERE clicks > impressions) AS clicks_over_impressions,
    count(*) FILTER (WHERE cost < 0) AS negative_cost,
    count(*) FILTER (WHERE dups > 1) AS duplicate_in_report
  FROM d GROUP BY feed
),
u AS (
  UNPIVOT c ON bad_date, null_key, null_metric, clicks_over_impressions, negative_cost, duplicate_in_report
  INTO NAME "check" VALUE rows
)
SELECT feed, "check", CAST(rows AS BIGINT) AS rows, CAST(rows AS DOUBLE) / total AS share FROM u
