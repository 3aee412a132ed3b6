-- Live ticket lines: newest event per key, tombstones dropped, payload typed.
-- amount, priceSell and cost_per_unit match in any letter case (exact spelling first);
-- line_total is the exact product of quantity and unit price.
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY store_id, record_key
            ORDER BY sync_date DESC NULLS LAST, load_date DESC NULLS LAST,
                     filename DESC NULLS LAST, file_row_number DESC NULLS LAST
        ) AS rn
    FROM pos_staging
    WHERE table_name = 'posper_ticketline'
),
live AS (
    SELECT *, CAST(record_data AS JSON) AS p
    FROM ranked
    WHERE rn = 1 AND NOT coalesce(deleted, false) AND debezium_op IS NOT NULL AND debezium_op <> 'd'
),
keyed AS (
    SELECT
        *,
        list_sort(list_filter(json_keys(p), lambda k: lower(k) = 'amount'))[1] AS amount_key,
        list_sort(list_filter(json_keys(p), lambda k: lower(k) = 'pricesell'))[1] AS price_key,
        list_sort(list_filter(json_keys(p), lambda k: lower(k) = 'cost_per_unit'))[1] AS cost_key
    FROM live
),
typed AS (
    SELECT
        store_id,
        record_key AS ticketline_id,
        p ->> '$.id' AS id,
        p ->> '$.ticket_ticketline' AS ticket_id,
        p ->> '$.product_id' AS product_id,
        p ->> '$.batch_id' AS batch_id,
        p ->> '$.description' AS description,
        p ->> '$.unit_id' AS unit_id,
        CAST(coalesce(p ->> '$.amount', json_extract_string(p, '$."' || amount_key || '"')) AS DECIMAL(18, 4))
            AS quantity,
        CAST(coalesce(p ->> '$.priceSell', json_extract_string(p, '$."' || price_key || '"')) AS DECIMAL(18, 4))
            AS unit_price,
        CAST(p ->> '$.discount_amount' AS DECIMAL(18, 4)) AS discount_amount,
        CAST(p ->> '$.return_amount' AS DECIMAL(18, 4)) AS return_amount,
        CAST(coalesce(p ->> '$.cost_per_unit', json_extract_string(p, '$."' || cost_key || '"')) AS DECIMAL(18, 4))
            AS cost,
        sync_date, process_date, load_date
    FROM keyed
)
SELECT
    store_id, ticketline_id, id, ticket_id, product_id, batch_id, description, unit_id,
    quantity, unit_price,
    CAST(CAST(quantity AS DECIMAL(38, 4)) * unit_price AS DECIMAL(37, 8)) AS line_total,
    discount_amount, return_amount, cost,
    sync_date, process_date, load_date
FROM typed
