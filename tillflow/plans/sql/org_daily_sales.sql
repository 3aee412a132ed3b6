-- Organisation x sale date roll-up of the hourly report.
SELECT
    org_id,
    CAST(hour_close AS DATE) AS sale_date,
    count(DISTINCT store_id) AS stores,
    CAST(sum(ticket_count) AS BIGINT) AS tickets,
    CAST(sum(gross_sales) AS DECIMAL(38, 8)) AS gross_sales,
    CAST(sum(net_sales) AS DECIMAL(38, 8)) AS net_sales,
    CAST(sum(taxes) AS DECIMAL(38, 4)) AS taxes,
    CAST(sum(cost_with_excise) AS DECIMAL(38, 4)) AS cost_with_excise
FROM ra_hourly_sales
GROUP BY ALL
