-- One status row per feed of the three incremental loads through 2026-01-10.
SELECT * FROM (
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
  SELECT 'google' AS feed, w.start_date AS window_start, w.end_date AS window_end,
         (SELECT count(*) FROM batch) AS candidates,
         (SELECT count(*) FROM batch b WHERE NOT EXISTS (SELECT 1 FROM google_ads_data t WHERE t.date IS NOT DISTINCT FROM b.date AND t.campaign_name IS NOT DISTINCT FROM b.campaign_name AND t.ad_group_name IS NOT DISTINCT FROM b.ad_group_name)) AS inserted,
         (SELECT count(*) FROM batch b WHERE EXISTS (SELECT 1 FROM google_ads_data t WHERE t.date IS NOT DISTINCT FROM b.date AND t.campaign_name IS NOT DISTINCT FROM b.campaign_name AND t.ad_group_name IS NOT DISTINCT FROM b.ad_group_name)) AS updated,
         (SELECT count(*) FROM candidates WHERE date IS NULL) AS rejected,
         'ok' AS status
  FROM bounds w
)
UNION ALL
SELECT * FROM (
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
  SELECT 'yandex' AS feed, w.start_date AS window_start, w.end_date AS window_end,
         (SELECT count(*) FROM batch) AS candidates,
         (SELECT count(*) FROM batch b WHERE NOT EXISTS (SELECT 1 FROM yandex_direct_data t WHERE t.date IS NOT DISTINCT FROM b.date AND t.campaign_title IS NOT DISTINCT FROM b.campaign_title AND t.banner_group IS NOT DISTINCT FROM b.banner_group)) AS inserted,
         (SELECT count(*) FROM batch b WHERE EXISTS (SELECT 1 FROM yandex_direct_data t WHERE t.date IS NOT DISTINCT FROM b.date AND t.campaign_title IS NOT DISTINCT FROM b.campaign_title AND t.banner_group IS NOT DISTINCT FROM b.banner_group)) AS updated,
         (SELECT count(*) FROM candidates WHERE date IS NULL) AS rejected,
         'ok' AS status
  FROM bounds w
)
UNION ALL
SELECT * FROM (
  WITH candidates AS (
    SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date, campaign, ad_set, impr, clk, spent_usd, actions, utm_source, utm_medium, utm_campaign, landed_at
    FROM fb_ads_reports
  ),
  bounds AS (
    SELECT COALESCE((SELECT max(date) FROM fb_ads_data) + 1 * INTERVAL 1 DAY, DATE '2026-01-10' - INTERVAL 30 DAY)::DATE AS start_date, DATE '2026-01-10' AS end_date
  ),
  batch AS (
    SELECT c.* FROM candidates c, bounds w
    WHERE c.date BETWEEN w.start_date AND w.end_date
    QUALIFY row_number() OVER (PARTITION BY c.date, c.campaign, c.ad_set ORDER BY c.landed_at DESC) = 1
  )
  SELECT 'facebook' AS feed, w.start_date AS window_start, w.end_date AS window_end,
         (SELECT count(*) FROM batch) AS candidates,
         (SELECT count(*) FROM batch b WHERE NOT EXISTS (SELECT 1 FROM fb_ads_data t WHERE t.date IS NOT DISTINCT FROM b.date AND t.campaign IS NOT DISTINCT FROM b.campaign AND t.ad_set IS NOT DISTINCT FROM b.ad_set)) AS inserted,
         (SELECT count(*) FROM batch b WHERE EXISTS (SELECT 1 FROM fb_ads_data t WHERE t.date IS NOT DISTINCT FROM b.date AND t.campaign IS NOT DISTINCT FROM b.campaign AND t.ad_set IS NOT DISTINCT FROM b.ad_set)) AS updated,
         (SELECT count(*) FROM candidates WHERE date IS NULL) AS rejected,
         'ok' AS status
  FROM bounds w
)
