-- fb_ads_data after loading landed reports dated after its latest date through 2026-01-10.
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
SELECT t.campaign, t.ad_set, t.date, CASE WHEN b.date IS NOT NULL THEN b.impr ELSE t.impr END AS impr, CASE WHEN b.date IS NOT NULL THEN b.clk ELSE t.clk END AS clk, CASE WHEN b.date IS NOT NULL THEN b.spent_usd ELSE t.spent_usd END AS spent_usd, CASE WHEN b.date IS NOT NULL THEN b.actions ELSE t.actions END AS actions, t.ctr, CASE WHEN b.date IS NOT NULL THEN b.utm_source ELSE t.utm_source END AS utm_source, CASE WHEN b.date IS NOT NULL THEN b.utm_medium ELSE t.utm_medium END AS utm_medium, CASE WHEN b.date IS NOT NULL THEN b.utm_campaign ELSE t.utm_campaign END AS utm_campaign, t.placement
FROM fb_ads_data t LEFT JOIN batch b ON t.date IS NOT DISTINCT FROM b.date AND t.campaign IS NOT DISTINCT FROM b.campaign AND t.ad_set IS NOT DISTINCT FROM b.ad_set
UNION ALL
SELECT b.campaign, b.ad_set, b.date, b.impr, b.clk, b.spent_usd, b.actions, NULL AS ctr, b.utm_source, b.utm_medium, b.utm_campaign, NULL AS placement
FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM fb_ads_data t WHERE t.date IS NOT DISTINCT FROM b.date AND t.campaign IS NOT DISTINCT FROM b.campaign AND t.ad_set IS NOT DISTINCT FROM b.ad_set)
