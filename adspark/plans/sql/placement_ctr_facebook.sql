-- Monthly Facebook click-through rate by placement.
WITH p AS (
  SELECT date_trunc('month', date)::DATE AS month, placement,
         CAST(sum(impr) AS BIGINT) AS impressions, CAST(sum(clk) AS BIGINT) AS clicks
  FROM fb_ads_data WHERE date IS NOT NULL GROUP BY 1, 2
)
SELECT month, placement, impressions, clicks, CASE WHEN impressions <> 0 THEN CAST(CAST((CASE WHEN (clicks < 0) <> (impressions < 0) THEN -1 ELSE 1 END) * ((abs(clicks) * 20000 + abs(impressions)) // (2 * abs(impressions))) AS DOUBLE) / 100 AS DECIMAL(12,2)) END AS ctr_pct FROM p
