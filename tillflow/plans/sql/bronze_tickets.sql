-- Live ticket headers: newest event per key, tombstones dropped, payload typed.
-- dateClose and dateOpen match in any letter case (exact spelling first).
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY store_id, record_key
            ORDER BY sync_date DESC NULLS LAST, load_date DESC NULLS LAST,
                     filename DESC NULLS LAST, file_row_number DESC NULLS LAST
        ) AS rn
    FROM pos_staging
    WHERE table_name = 'posper_ticket'
),
live AS (
    SELECT *, CAST(record_data AS JSON) AS p
    FROM ranked
    WHERE rn = 1 AND NOT coalesce(deleted, false) AND debezium_op IS NOT NULL AND debezium_op <> 'd'
),
keyed AS (
    SELECT
        *,
        list_sort(list_filter(json_keys(p), lambda k: lower(k) = 'dateclose'))[1] AS close_key,
        list_sort(list_filter(json_keys(p), lambda k: lower(k) = 'dateopen'))[1] AS open_key
    FROM live
)
SELECT
    store_id,
    record_key AS ticket_id,
    p ->> '$.id' AS id,
    epoch_ms(CAST(coalesce(p ->> '$.dateClose', json_extract_string(p, '$."' || close_key || '"')) AS BIGINT))
        AS date_close,
    epoch_ms(CAST(coalesce(p ->> '$.dateOpen', json_extract_string(p, '$."' || open_key || '"')) AS BIGINT))
        AS date_open,
    p ->> '$.ticket_type' AS ticket_type,
    p ->> '$.revenue_source' AS revenue_source,
    p ->> '$.ticket_source' AS ticket_source,
    p ->> '$.customer_type' AS customer_type,
    p ->> '$.hints_customer_id' AS customer_id,
    p ->> '$.employee_id' AS employee_id,
    CAST(p ->> '$.subtotal' AS DECIMAL(18, 4)) AS subtotal,
    CAST(p ->> '$.total_price' AS DECIMAL(18, 4)) AS total_price,
    CAST(p ->> '$.discount_amount' AS DECIMAL(18, 4)) AS discount_amount,
    CAST(p ->> '$.return_amount' AS DECIMAL(18, 4)) AS return_amount,
    CAST(p ->> '$.tier_discount_amount' AS DECIMAL(18, 4)) AS tier_discount_amount,
    CAST(p ->> '$.tax_total' AS DECIMAL(18, 4)) AS tax_total,
    CAST(p ->> '$.gross_receipts' AS DECIMAL(18, 4)) AS gross_receipts,
    sync_date, process_date, load_date
FROM keyed
