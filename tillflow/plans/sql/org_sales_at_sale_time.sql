WITH sales AS (
  SELECT t.store_id, t.ticket_id AS ticket_key, t.date_close, l.quantity, l.line_total,
    (SELECT first(e.organization_id ORDER BY e.__source_ts_ms DESC, e.organization_id DESC NULLS LAST)
     FROM platform_organization_entity e
     WHERE CAST(e.id AS VARCHAR) = t.store_id AND e.__source_ts_ms <= epoch_ms(t.date_close)) AS owner
  FROM bronze_tickets t JOIN bronze_ticket_lines l ON l.store_id = t.store_id AND l.ticket_id = t.id
  WHERE t.date_close IS NOT NULL
)
SELECT CAST(owner AS VARCHAR) AS org_id, CAST(date_close AS DATE) AS sale_date, count(DISTINCT store_id) AS stores,
  count(DISTINCT (store_id, ticket_key)) AS tickets, sum(quantity) AS units_sold, sum(line_total) AS gross_sales
FROM sales GROUP BY ALL
