-- What each store sold in each hour.
SELECT
    store_id,
    date_trunc('hour', date_close) AS hour_close,
    count(DISTINCT ticket_id) AS tickets,
    count(*) AS lines,
    CAST(sum(quantity) AS DECIMAL(38, 4)) AS units_sold,
    CAST(sum(line_total) AS DECIMAL(38, 8)) AS gross_sales
FROM ticketline_sales
GROUP BY ALL
