-- Report gross sales beside the sum of enriched line totals per store and hour.
WITH report AS (
    SELECT store_id, hour_close, CAST(sum(gross_sales) AS DECIMAL(38, 8)) AS report_gross
    FROM ra_hourly_sales GROUP BY ALL
),
lines AS (
    SELECT store_id, date_trunc('hour', date_close) AS hour_close,
           CAST(sum(line_total) AS DECIMAL(38, 8)) AS line_gross
    FROM ticketline_sales GROUP BY ALL
)
SELECT
    coalesce(r.store_id, l.store_id) AS store_id,
    coalesce(r.hour_close, l.hour_close) AS hour_close,
    r.report_gross,
    l.line_gross,
    r.report_gross IS NOT DISTINCT FROM l.line_gross AS matches
FROM report AS r
FULL JOIN lines AS l
    ON r.store_id IS NOT DISTINCT FROM l.store_id AND r.hour_close IS NOT DISTINCT FROM l.hour_close
