WITH entries AS (
  SELECT t.store_id, CAST(date_trunc('month', s.date_close) AS DATE) AS tax_month, t.tax_name, t.tax_rate, t.is_excise,
    t.ticket_id, t.tax_amount, s.ticketline_id AS line, s.line_total
  FROM bronze_tax_log t JOIN ticketline_sales s ON s.store_id = t.store_id AND s.ticketline_uuid = t.ticketline_id
), totals AS (
  SELECT store_id, tax_month, tax_name, tax_rate, is_excise, count(DISTINCT ticket_id) AS tickets,
    count(DISTINCT line) AS lines, sum(tax_amount) AS tax_amount
  FROM entries GROUP BY ALL
), taxable AS (
  SELECT store_id, tax_month, tax_name, tax_rate, is_excise, sum(line_total) AS taxable_sales
  FROM (SELECT DISTINCT store_id, tax_month, tax_name, tax_rate, is_excise, line, line_total FROM entries) GROUP BY ALL
)
SELECT t.store_id, t.tax_month, t.tax_name, t.tax_rate, t.is_excise, tickets, lines, taxable_sales, tax_amount
FROM totals t JOIN taxable x ON t.store_id = x.store_id AND t.tax_month IS NOT DISTINCT FROM x.tax_month
  AND t.tax_name IS NOT DISTINCT FROM x.tax_name AND t.tax_rate IS NOT DISTINCT FROM x.tax_rate
  AND t.is_excise IS NOT DISTINCT FROM x.is_excise
