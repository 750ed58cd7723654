-- Campaign-days whose mart row merges several tags or CRM mediums.
WITH normalized AS (
SELECT DISTINCT * FROM (
  SELECT date, campaign_name AS campaign, ad_group_name AS ad_group, 'google_ads' AS source,
         impressions, clicks, CAST(round(cost_usd * 90, 2) AS DECIMAL(14,2)) AS cost_rub,
         conversions, utm_source, utm_medium, utm_campaign
  FROM google_ads_data
  UNION ALL
  SELECT date, campaign_title, banner_group, 'yandex_direct',
         shows, clicks_count, CAST(round(spend_rub, 2) AS DECIMAL(14,2)),
         leads, utm_source, utm_medium, utm_campaign
  FROM yandex_direct_data
  UNION ALL
  SELECT date, campaign, ad_set, 'facebook_ads',
         impr, clk, CAST(round(spent_usd * 90, 2) AS DECIMAL(14,2)),
         actions, utm_source, utm_medium, utm_campaign
  FROM fb_ads_data
)
), sales AS (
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
  WHERE order_date IS NOT NULL
)
SELECT date, utm_source, utm_medium, attributed AS utm_campaign,
       CAST(count(order_id) AS BIGINT) AS orders,
       CAST(sum(order_amount_rub) AS DECIMAL(14,2)) AS revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM tagged
GROUP BY date, utm_source, utm_medium, attributed
),
k AS (SELECT DISTINCT date, source, campaign, utm_source, utm_campaign FROM normalized),
t AS (SELECT date, source, campaign, count(DISTINCT coalesce(utm_campaign, chr(0) || 'null')) AS tags FROM k GROUP BY 1, 2, 3),
m AS (
  SELECT k.date, k.source, k.campaign, count(DISTINCT coalesce(s.utm_medium, chr(0) || 'null')) AS mediums
  FROM k JOIN sales s ON k.date = s.date AND k.utm_source = s.utm_source AND k.utm_campaign = s.utm_campaign
  GROUP BY 1, 2, 3
)
SELECT t.date, t.source, t.campaign, CAST(t.tags AS BIGINT) AS tags, CAST(coalesce(m.mediums, 0) AS BIGINT) AS mediums
FROM t LEFT JOIN m ON t.date = m.date AND t.source = m.source AND t.campaign IS NOT DISTINCT FROM m.campaign
WHERE t.tags > 1 OR coalesce(m.mediums, 0) > 1
