WITH sums AS (
  SELECT store_id, product_id, CAST(date_trunc('month', date_close) AS DATE) AS sale_month, sum(quantity) AS units_sold,
    sum(line_total) - sum(discount_amount) - sum(return_amount) AS net_sales,
    sum(CAST(quantity AS DECIMAL(18,4)) * CAST(cost AS DECIMAL(18,4))) AS cost_of_goods,
    count(*) FILTER (cost IS NULL) AS uncosted_lines
  FROM ticketline_sales GROUP BY ALL
)
SELECT store_id, product_id, sale_month, units_sold, net_sales, cost_of_goods, net_sales - cost_of_goods AS margin, uncosted_lines
FROM sums
