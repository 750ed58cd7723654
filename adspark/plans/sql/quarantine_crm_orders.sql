-- CRM rows failing any check, with the sorted names of the checks they fail.
WITH r AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN order_id IS NULL THEN 'null_order_id' END,
      CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
      CASE WHEN order_date IS NULL THEN 'null_order_date' END,
      CASE WHEN order_amount_rub IS NULL THEN 'null_amount' END,
      CASE WHEN order_amount_rub <= 0 THEN 'non_positive_amount' END,
      CASE WHEN utm_source IS NULL OR utm_source NOT IN ('google', 'yandex', 'facebook', 'direct', 'organic') THEN 'unknown_source' END,
      CASE WHEN order_id IS NOT NULL AND order_date IS NOT NULL
            AND coalesce(regexp_extract(order_id, '^SO-([0-9]{8})-', 1), '') IS DISTINCT FROM strftime(order_date, '%Y%m%d')
           THEN 'date_mismatch' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM crm_orders_data
)
SELECT * FROM r WHERE len(reasons) > 0
