-- The nightly run's mart rows: the three feeds loaded through 2026-01-10, then the mart from 2026-01-03 on.
WITH google_loaded AS (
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
),
yandex_loaded AS (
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
),
facebook_loaded AS (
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
),
normalized AS (
SELECT DISTINCT * FROM (
  SELECT date, campaign_name AS campaign, ad_group_name AS ad_group, 'google_ads' AS source,
         impressions, clicks, CAST(round(cost_usd * 90, 2) AS DECIMAL(14,2)) AS cost_rub,
         conversions, utm_source, utm_medium, utm_campaign
  FROM google_loaded
  UNION ALL
  SELECT date, campaign_title, banner_group, 'yandex_direct',
         shows, clicks_count, CAST(round(spend_rub, 2) AS DECIMAL(14,2)),
         leads, utm_source, utm_medium, utm_campaign
  FROM yandex_loaded
  UNION ALL
  SELECT date, campaign, ad_set, 'facebook_ads',
         impr, clk, CAST(round(spent_usd * 90, 2) AS DECIMAL(14,2)),
         actions, utm_source, utm_medium, utm_campaign
  FROM facebook_loaded
)
),
ads AS (
  SELECT date, source, campaign, utm_source, utm_campaign,
         sum(impressions) AS impressions, sum(clicks) AS clicks,
         sum(cost_rub) AS cost_rub, sum(conversions) AS conversions
  FROM normalized
  WHERE date >= DATE '2026-01-03'
  GROUP BY date, source, campaign, utm_source, utm_campaign
),
sales AS (
WITH tagged AS (
  SELECT order_date AS date, utm_source, utm_medium,
         CASE WHEN utm_source IN ('google', 'yandex', 'facebook') THEN
           CASE WHEN regexp_matches(product_category, '[Ss][Oo][Ll][Aa][Rr]') THEN 'brightnest_solar'
                WHEN regexp_matches(product_category, '[Ss][Mm][Aa][Rr][Tt]') THEN 'brightnest_smarthome'
                WHEN regexp_matches(product_category, '[Hh][Ee][Aa][Tt][Ii][Nn][Gg]') THEN 'brightnest_heating'
           END
         END AS attributed,
         order_id, order_amount_rub, customer_id
  FROM crm_orders_data
  WHERE order_date >= DATE '2026-01-03'
)
SELECT date, utm_source, utm_medium, attributed AS utm_campaign,
       CAST(count(order_id) AS BIGINT) AS orders,
       CAST(sum(order_amount_rub) AS DECIMAL(14,2)) AS revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM tagged
GROUP BY date, utm_source, utm_medium, attributed
),
sales_by_tag AS (
  SELECT date, utm_source, utm_campaign,
         sum(orders) AS orders, sum(revenue) AS revenue, sum(customers) AS customers
  FROM sales
  GROUP BY date, utm_source, utm_campaign
)
SELECT a.date, a.source, a.campaign,
       CAST(sum(a.impressions) AS BIGINT) AS impressions,
       CAST(sum(a.clicks) AS BIGINT) AS clicks,
       CAST(sum(a.cost_rub) AS DECIMAL(14,2)) AS cost_rub,
       CAST(sum(a.conversions) AS DECIMAL(18,6)) AS conversions,
       CAST(sum(s.orders) AS BIGINT) AS orders,
       CAST(sum(s.revenue) AS DECIMAL(14,2)) AS revenue,
       CAST(sum(s.customers) AS BIGINT) AS customers
FROM ads a
LEFT JOIN sales_by_tag s
  ON a.date = s.date AND a.utm_source = s.utm_source AND a.utm_campaign = s.utm_campaign
GROUP BY a.date, a.source, a.campaign
