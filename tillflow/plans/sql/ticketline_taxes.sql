-- Tax entries of known enriched lines with the line's close time.
SELECT
    x.store_id, x.tax_log_id, x.ticket_id, x.ticketline_id, l.date_close,
    x.tax_name, x.tax_rate, x.tax_amount, x.is_excise, x.process_date
FROM bronze_tax_log AS x
JOIN ticketline_sales AS l ON l.store_id = x.store_id AND l.ticketline_uuid = x.ticketline_id
