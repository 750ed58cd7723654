-- yandex_direct_data after loading landed reports dated after its latest date through 2026-01-10.
WITH candidates AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date, campaign_title, banner_group, shows, clicks_count, spend_rub, leads, utm_source, utm_medium, utm_campaign, landed_at
  FROM yandex_direct_reports
),
bounds AS (
  SELECT COALESCE((SELECT max(date) FROM yandex_direct_data) + 1 * INTERVAL 1 DAY, DATE '2026-01-10' - INTERVAL 30 DAY)::DATE AS start_date, DATE '2026-01-10' AS end_date
),
batch AS (
  SELECT c.* FROM candidates c, bounds w
  WHERE c.date BETWEEN w.start_date AND w.end_date
  QUALIFY row_number() OVER (PARTITION BY c.date, c.campaign_title, c.banner_group ORDER BY c.landed_at DESC) = 1
)
SELECT t.campaign_title, t.banner_group, t.date, CASE WHEN b.date IS NOT NULL THEN b.shows ELSE t.shows END AS shows, CASE WHEN b.date IS NOT NULL THEN b.clicks_count ELSE t.clicks_count END AS clicks_count, CASE WHEN b.date IS NOT NULL THEN b.spend_rub ELSE t.spend_rub END AS spend_rub, CASE WHEN b.date IS NOT NULL THEN b.leads ELSE t.leads END AS leads, CASE WHEN b.date IS NOT NULL THEN b.utm_source ELSE t.utm_source END AS utm_source, CASE WHEN b.date IS NOT NULL THEN b.utm_medium ELSE t.utm_medium END AS utm_medium, CASE WHEN b.date IS NOT NULL THEN b.utm_campaign ELSE t.utm_campaign END AS utm_campaign, t.device_type
FROM yandex_direct_data t LEFT JOIN batch b ON t.date IS NOT DISTINCT FROM b.date AND t.campaign_title IS NOT DISTINCT FROM b.campaign_title AND t.banner_group IS NOT DISTINCT FROM b.banner_group
UNION ALL
SELECT b.campaign_title, b.banner_group, b.date, b.shows, b.clicks_count, b.spend_rub, b.leads, b.utm_source, b.utm_medium, b.utm_campaign, NULL AS device_type
FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM yandex_direct_data t WHERE t.date IS NOT DISTINCT FROM b.date AND t.campaign_title IS NOT DISTINCT FROM b.campaign_title AND t.banner_group IS NOT DISTINCT FROM b.banner_group)
