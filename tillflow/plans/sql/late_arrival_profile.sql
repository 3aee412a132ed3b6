-- Events per source table and lateness bucket (calendar days from capture to processing).
WITH lagged AS (
    SELECT
        *,
        CASE
            WHEN sync_date IS NULL THEN 'unknown'
            WHEN date_diff('day', CAST(sync_date AS DATE), CAST(process_date AS DATE)) < 0 THEN 'negative'
            WHEN date_diff('day', CAST(sync_date AS DATE), CAST(process_date AS DATE)) = 0 THEN 'same_day'
            WHEN date_diff('day', CAST(sync_date AS DATE), CAST(process_date AS DATE)) = 1 THEN '1_day'
            WHEN date_diff('day', CAST(sync_date AS DATE), CAST(process_date AS DATE)) = 2 THEN '2_days'
            WHEN date_diff('day', CAST(sync_date AS DATE), CAST(process_date AS DATE)) <= 7 THEN '3_to_7_days'
            WHEN date_diff('day', CAST(sync_date AS DATE), CAST(process_date AS DATE)) <= 30 THEN '8_to_30_days'
            ELSE 'over_30_days'
        END AS lag_bucket
    FROM pos_staging
)
SELECT
    table_name,
    lag_bucket,
    count(*) AS events,
    count(DISTINCT (store_id, record_key)) AS keys,
    max(date_diff('millisecond', sync_date, load_date)) AS max_lag_ms
FROM lagged
GROUP BY table_name, lag_bucket
