-- Distinct known customers per store and sale date.
SELECT
    store_id, CAST(date_close AS DATE) AS sale_date,
    count(DISTINCT customer_id) AS unique_customer_count,
    max(process_date) AS process_date
FROM bronze_tickets
WHERE customer_id IS NOT NULL AND date_close IS NOT NULL
GROUP BY ALL
