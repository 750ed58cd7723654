-- Day-tag sales split over campaigns in proportion to clicks.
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
g AS (
  SELECT date, source, campaign, utm_source, utm_campaign, sum(coalesce(clicks, 0)) AS clicks
  FROM normalized GROUP BY 1, 2, 3, 4, 5
),
tg AS (SELECT date, utm_source, utm_campaign, sum(clicks) AS tag_clicks, count(*) AS n FROM g GROUP BY 1, 2, 3),
st AS (SELECT date, utm_source, utm_campaign, sum(orders) AS orders, sum(revenue) AS revenue FROM sales GROUP BY 1, 2, 3),
j AS (
  SELECT g.date, g.source, g.campaign,
         CASE WHEN tg.tag_clicks > 0 THEN CAST(g.clicks AS DOUBLE) / tg.tag_clicks ELSE 1.0 / tg.n END AS w,
         st.orders, st.revenue
  FROM g JOIN tg ON g.date = tg.date AND g.utm_source = tg.utm_source AND g.utm_campaign = tg.utm_campaign
  JOIN st ON g.date = st.date AND g.utm_source = st.utm_source AND g.utm_campaign = st.utm_campaign
)
SELECT date, source, campaign, sum(CAST(revenue AS DOUBLE) * w) AS revenue_share, sum(CAST(orders AS DOUBLE) * w) AS orders_share
FROM j GROUP BY 1, 2, 3
