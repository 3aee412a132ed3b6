-- Newest event of every (table_name, store_id, record_key), live or deleted,
-- with the number of events of the key.
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY table_name, store_id, record_key
            ORDER BY sync_date DESC NULLS LAST, load_date DESC NULLS LAST,
                     filename DESC NULLS LAST, file_row_number DESC NULLS LAST
        ) AS rn,
        count(*) OVER (PARTITION BY table_name, store_id, record_key) AS event_count
    FROM pos_staging
)
SELECT
    table_name, store_id, record_key, debezium_op, deleted, sync_date, load_date,
    filename, file_row_number,
    NOT (coalesce(deleted, false) OR debezium_op IS NULL OR debezium_op = 'd') AS is_live,
    event_count
FROM ranked
WHERE rn = 1
