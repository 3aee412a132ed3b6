-- Ticket payload totals beside the sums of the ticket's enriched lines and tax entries.
WITH lines AS (
    SELECT store_id, ticket_id, count(*) AS lines,
           CAST(sum(line_total) AS DECIMAL(38, 8)) AS line_gross,
           CAST(sum(discount_amount) AS DECIMAL(38, 4)) AS line_discounts
    FROM ticketline_sales GROUP BY ALL
),
taxes AS (
    SELECT store_id, ticket_id, CAST(sum(tax_amount) AS DECIMAL(38, 4)) AS line_tax
    FROM ticketline_taxes GROUP BY ALL
)
SELECT
    t.store_id, t.ticket_id AS ticket_key, t.id AS ticket_id,
    coalesce(l.lines, 0) AS lines,
    t.subtotal AS header_subtotal, l.line_gross,
    t.discount_amount AS header_discounts, l.line_discounts,
    t.tax_total AS header_tax, x.line_tax,
    CAST(l.line_gross - t.subtotal AS DECIMAL(38, 8)) AS subtotal_gap,
    CAST(x.line_tax - t.tax_total AS DECIMAL(38, 4)) AS tax_gap
FROM bronze_tickets AS t
LEFT JOIN lines AS l ON l.store_id = t.store_id AND l.ticket_id = t.id
LEFT JOIN taxes AS x ON x.store_id = t.store_id AND x.ticket_id = t.id
