-- Landed Yandex rows dated 2025-12-20 to 2025-12-31.
SELECT * FROM (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date, campaign_title, banner_group, shows, clicks_count, spend_rub, leads,
         utm_source, utm_medium, utm_campaign, report_file, landed_at
  FROM yandex_direct_reports
) WHERE date BETWEEN DATE '2025-12-20' AND DATE '2025-12-31'
