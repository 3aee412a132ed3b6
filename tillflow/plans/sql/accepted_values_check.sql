-- Rows whose visit type is outside the three allowed values.
SELECT 'customer_first_tx' AS table_name,
       count(*) FILTER (WHERE customer_visit_type NOT IN ('new', 'returning', 'walk_in')) AS bad_rows
FROM customer_first_tx
UNION ALL
SELECT 'ra_hourly_sales',
       count(*) FILTER (WHERE customer_visit_type NOT IN ('new', 'returning', 'walk_in'))
FROM ra_hourly_sales
