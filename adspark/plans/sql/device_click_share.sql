-- Monthly click share by device on the two search platforms.
WITH r AS (
  SELECT 'google_ads_data' AS feed, date, device, clicks FROM google_ads_data
  UNION ALL SELECT 'yandex_direct_data', date, device_type, clicks_count FROM yandex_direct_data
),
p AS (
  SELECT feed, date_trunc('month', date)::DATE AS month, device, CAST(sum(clicks) AS BIGINT) AS clicks
  FROM r WHERE date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT feed, month, device, clicks,
       CASE WHEN sum(clicks) OVER (PARTITION BY feed, month) <> 0
            THEN clicks / sum(clicks) OVER (PARTITION BY feed, month) END AS share
FROM p
