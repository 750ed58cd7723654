-- Revenue and orders credited to the ad days of the two weeks before each sale.
WITH normalized AS (
SELECT DISTINCT * FROM (
  SELECT date, campaign_name AS campaign, ad_group_name AS ad_group, 'google_ads' AS source,
         clicks, cost_usd, utm_source, utm_campaign
  FROM google_ads_data
  UNION ALL
  SELECT date, campaign_title, banner_group, 'yandex_direct', clicks_count, spend_rub, utm_source, utm_campaign
  FROM yandex_direct_data
  UNION ALL
  SELECT date, campaign, ad_set, 'facebook_ads', clk, spent_usd, utm_source, utm_campaign
  FROM fb_ads_data
)
),
ads AS (
  SELECT date, source, campaign, utm_source, utm_campaign, greatest(coalesce(sum(clicks), 0), 0) AS clicks
  FROM normalized GROUP BY ALL
),
sales AS (
  SELECT date, utm_source, utm_campaign, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue, CAST(count(order_id) AS DOUBLE) AS orders
  FROM (
    SELECT order_date AS date, utm_source, order_amount_rub AS amount, order_id,
           CASE WHEN utm_source IN ('google', 'yandex', 'facebook') THEN
             CASE WHEN regexp_matches(product_category, '[Ss][Oo][Ll][Aa][Rr]') THEN 'brightnest_solar'
                  WHEN regexp_matches(product_category, '[Ss][Mm][Aa][Rr][Tt]') THEN 'brightnest_smarthome'
                  WHEN regexp_matches(product_category, '[Hh][Ee][Aa][Tt][Ii][Nn][Gg]') THEN 'brightnest_heating'
             END
           END AS utm_campaign
    FROM crm_orders_data WHERE order_date IS NOT NULL
  ) GROUP BY ALL
),
pairs AS (
  SELECT a.date, a.source, a.campaign, s.revenue, s.orders, pow(0.5, (s.date - a.date) / 7.0) AS weight, a.clicks,
         sum(a.clicks * pow(0.5, (s.date - a.date) / 7.0)) OVER sale AS by_clicks,
         sum(pow(0.5, (s.date - a.date) / 7.0)) OVER sale AS by_ads
  FROM sales s JOIN ads a
    ON a.utm_source = s.utm_source AND a.utm_campaign = s.utm_campaign AND a.date BETWEEN s.date - 14 AND s.date
  WINDOW sale AS (PARTITION BY s.date, s.utm_source, s.utm_campaign)
)
SELECT date, source, campaign,
       sum(revenue * CASE WHEN by_clicks > 0 THEN clicks * weight / by_clicks ELSE weight / by_ads END) AS revenue_share,
       sum(orders * CASE WHEN by_clicks > 0 THEN clicks * weight / by_clicks ELSE weight / by_ads END) AS orders_share
FROM pairs GROUP BY ALL
