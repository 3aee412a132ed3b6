-- Live tax entries: newest event per key, tombstones dropped, payload typed.
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY store_id, record_key
            ORDER BY sync_date DESC NULLS LAST, load_date DESC NULLS LAST,
                     filename DESC NULLS LAST, file_row_number DESC NULLS LAST
        ) AS rn
    FROM pos_staging
    WHERE table_name = 'crm_area_tax_ticketline_log'
),
live AS (
    SELECT *, CAST(record_data AS JSON) AS p
    FROM ranked
    WHERE rn = 1 AND NOT coalesce(deleted, false) AND debezium_op IS NOT NULL AND debezium_op <> 'd'
)
SELECT
    store_id,
    record_key AS tax_log_id,
    p ->> '$.ticket_id' AS ticket_id,
    p ->> '$.ticketline_id' AS ticketline_id,
    p ->> '$.tax_name' AS tax_name,
    CAST(p ->> '$.tax_rate' AS DECIMAL(10, 6)) AS tax_rate,
    CAST(p ->> '$.tax_amount' AS DECIMAL(18, 4)) AS tax_amount,
    CAST(p ->> '$.is_excise' AS BOOLEAN) AS is_excise,
    sync_date, process_date, load_date
FROM live
