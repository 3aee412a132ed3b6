-- Per-ticket totals of the enriched lines.
SELECT
    store_id, ticket_id, org_id, org_name, store_name, store_url, external_store_id, analytics_id,
    date_close, date_open, ticket_type, revenue_source, ticket_source, customer_type, customer_id,
    bool_or(is_sample) AS is_sample,
    bool_or(is_promo) AS is_promo,
    CAST(sum(quantity) AS DECIMAL(28, 4)) AS units_sold,
    CAST(sum(line_total) AS DECIMAL(38, 8)) AS gross_sales,
    CAST(sum(discount_amount) AS DECIMAL(28, 4)) AS discounts,
    CAST(sum(return_amount) AS DECIMAL(28, 4)) AS returns,
    CAST(sum(line_total) - sum(discount_amount) - sum(return_amount) AS DECIMAL(38, 8)) AS net_sales,
    max(process_date) AS process_date
FROM ticketline_sales
GROUP BY ALL
