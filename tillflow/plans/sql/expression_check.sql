-- Row-level expectations on the report and on ticket keys.
SELECT 'customer_count_nonneg' AS rule, 'ra_hourly_sales' AS table_name,
       count(*) FILTER (WHERE customer_count < 0) AS violations FROM ra_hourly_sales
UNION ALL SELECT 'ticket_count_nonneg', 'ra_hourly_sales', count(*) FILTER (WHERE ticket_count < 0) FROM ra_hourly_sales
UNION ALL SELECT 'units_sold_nonneg', 'ra_hourly_sales', count(*) FILTER (WHERE units_sold < 0) FROM ra_hourly_sales
UNION ALL SELECT 'taxes_nonneg', 'ra_hourly_sales', count(*) FILTER (WHERE taxes < 0) FROM ra_hourly_sales
UNION ALL SELECT 'cost_with_excise_nonneg', 'ra_hourly_sales',
       count(*) FILTER (WHERE cost_with_excise < 0) FROM ra_hourly_sales
UNION ALL SELECT 'ticket_key_equals_payload_id', 'bronze_tickets',
       count(*) FILTER (WHERE id IS DISTINCT FROM ticket_id) FROM bronze_tickets
