-- Live purchase cost rows: newest event per key, tombstones dropped, payload typed.
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY store_id, record_key
            ORDER BY sync_date DESC NULLS LAST, load_date DESC NULLS LAST,
                     filename DESC NULLS LAST, file_row_number DESC NULLS LAST
        ) AS rn
    FROM pos_staging
    WHERE table_name = 'tz_invoice_line_cost'
),
live AS (
    SELECT *, CAST(record_data AS JSON) AS p
    FROM ranked
    WHERE rn = 1 AND NOT coalesce(deleted, false) AND debezium_op IS NOT NULL AND debezium_op <> 'd'
)
SELECT
    store_id,
    record_key AS invoice_line_cost_id,
    p ->> '$.invoice_line_id' AS invoice_line_id,
    p ->> '$.batch_id' AS batch_id,
    p ->> '$.product_id' AS product_id,
    CAST(p ->> '$.cost_with_excise' AS DECIMAL(18, 4)) AS cost_with_excise,
    CAST(p ->> '$.cost_without_excise' AS DECIMAL(18, 4)) AS cost_without_excise,
    CAST(p ->> '$.true_cost_without_excise' AS DECIMAL(18, 4)) AS true_cost_without_excise,
    CAST(p ->> '$.base_cost' AS DECIMAL(18, 4)) AS base_cost,
    CAST(p ->> '$.quantity' AS DECIMAL(18, 4)) AS quantity,
    sync_date, process_date, load_date
FROM live
