-- Duplicate key values per declared uniqueness rule (rows with a NULL key part ignored).
WITH k AS (
    SELECT 'tenant_stores' AS table_name, 'store_id' AS key_columns, count(*) AS n
    FROM tenant_stores WHERE store_id IS NOT NULL GROUP BY store_id
    UNION ALL
    SELECT 'ticket_sales', 'store_id, ticket_id', count(*)
    FROM ticket_sales WHERE store_id IS NOT NULL AND ticket_id IS NOT NULL GROUP BY store_id, ticket_id
    UNION ALL
    SELECT 'ticketline_taxes', 'store_id, tax_log_id', count(*)
    FROM ticketline_taxes WHERE store_id IS NOT NULL AND tax_log_id IS NOT NULL GROUP BY store_id, tax_log_id
    UNION ALL
    SELECT 'customer_first_tx', 'store_id, ticket_id', count(*)
    FROM customer_first_tx WHERE store_id IS NOT NULL AND ticket_id IS NOT NULL GROUP BY store_id, ticket_id
    UNION ALL
    SELECT 'ra_hourly_sales', 'synth_key', count(*)
    FROM ra_hourly_sales WHERE synth_key IS NOT NULL GROUP BY synth_key
),
rules AS (
    SELECT * FROM (VALUES
        ('tenant_stores', 'store_id'),
        ('ticket_sales', 'store_id, ticket_id'),
        ('ticketline_taxes', 'store_id, tax_log_id'),
        ('customer_first_tx', 'store_id, ticket_id'),
        ('ra_hourly_sales', 'synth_key')
    ) AS r(table_name, key_columns)
)
SELECT
    r.table_name, r.key_columns,
    CAST(count(k.n) FILTER (WHERE k.n > 1) AS BIGINT) AS duplicated_keys,
    CAST(coalesce(sum(k.n - 1) FILTER (WHERE k.n > 1), 0) AS BIGINT) AS excess_rows
FROM rules AS r
LEFT JOIN k ON k.table_name = r.table_name
GROUP BY r.table_name, r.key_columns
