-- Total, excise and sales tax per store, ticket and close time.
SELECT
    store_id, ticket_id, date_close,
    CAST(sum(tax_amount) AS DECIMAL(28, 4)) AS taxes,
    CAST(sum(CASE WHEN is_excise THEN tax_amount ELSE 0 END) AS DECIMAL(28, 4)) AS excise_taxes,
    CAST(sum(CASE WHEN NOT is_excise THEN tax_amount ELSE 0 END) AS DECIMAL(28, 4)) AS sales_taxes,
    max(process_date) AS process_date
FROM ticketline_taxes
GROUP BY store_id, ticket_id, date_close
