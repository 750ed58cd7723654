-- Latest loaded date and next load range per feed table, as of 2026-01-10.
WITH marks AS (
  SELECT 'google_ads_data' AS feed, max(date) AS last_date FROM google_ads_data
  UNION ALL SELECT 'yandex_direct_data', max(date) FROM yandex_direct_data
  UNION ALL SELECT 'fb_ads_data', max(date) FROM fb_ads_data
)
SELECT feed, last_date,
       COALESCE(last_date + INTERVAL 1 DAY, DATE '2026-01-10' - INTERVAL 30 DAY)::DATE AS window_start,
       DATE '2026-01-10' AS window_end
FROM marks
