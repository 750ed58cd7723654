-- fb_ads_data as read back from its CSV export: every row, repeats included.
SELECT * FROM fb_ads_data
