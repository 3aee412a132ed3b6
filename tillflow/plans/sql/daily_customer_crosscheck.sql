-- Daily distinct customers beside the report's summed hourly customer counts.
WITH hourly AS (
    SELECT store_id, CAST(hour_close AS DATE) AS sale_date,
           CAST(sum(customer_count) AS BIGINT) AS hourly_customer_sum
    FROM ra_hourly_sales WHERE hour_close IS NOT NULL GROUP BY ALL
)
SELECT
    coalesce(d.store_id, h.store_id) AS store_id,
    coalesce(d.sale_date, h.sale_date) AS sale_date,
    d.unique_customer_count AS daily_customers,
    h.hourly_customer_sum
FROM daily_customer_cnt AS d
FULL JOIN hourly AS h
    ON d.store_id IS NOT DISTINCT FROM h.store_id AND d.sale_date IS NOT DISTINCT FROM h.sale_date
