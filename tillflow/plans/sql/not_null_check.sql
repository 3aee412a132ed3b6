-- NULL counts of every required column of the sixteen tables.
SELECT 'bronze_tickets' AS table_name, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS null_rows FROM bronze_tickets
UNION ALL
SELECT 'bronze_tickets' AS table_name, 'ticket_id' AS column_name, count(*) FILTER (WHERE ticket_id IS NULL) AS null_rows FROM bronze_tickets
UNION ALL
SELECT 'bronze_tickets' AS table_name, 'date_close' AS column_name, count(*) FILTER (WHERE date_close IS NULL) AS null_rows FROM bronze_tickets
UNION ALL
SELECT 'bronze_tickets' AS table_name, 'ticket_type' AS column_name, count(*) FILTER (WHERE ticket_type IS NULL) AS null_rows FROM bronze_tickets
UNION ALL
SELECT 'bronze_ticket_lines' AS table_name, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS null_rows FROM bronze_ticket_lines
UNION ALL
SELECT 'bronze_ticket_lines' AS table_name, 'ticketline_id' AS column_name, count(*) FILTER (WHERE ticketline_id IS NULL) AS null_rows FROM bronze_ticket_lines
UNION ALL
SELECT 'bronze_ticket_lines' AS table_name, 'ticket_id' AS column_name, count(*) FILTER (WHERE ticket_id IS NULL) AS null_rows FROM bronze_ticket_lines
UNION ALL
SELECT 'bronze_tax_log' AS table_name, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS null_rows FROM bronze_tax_log
UNION ALL
SELECT 'bronze_tax_log' AS table_name, 'tax_log_id' AS column_name, count(*) FILTER (WHERE tax_log_id IS NULL) AS null_rows FROM bronze_tax_log
UNION ALL
SELECT 'bronze_inventory' AS table_name, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS null_rows FROM bronze_inventory
UNION ALL
SELECT 'bronze_inventory' AS table_name, 'inventory_id' AS column_name, count(*) FILTER (WHERE inventory_id IS NULL) AS null_rows FROM bronze_inventory
UNION ALL
SELECT 'bronze_invoice_line_cost' AS table_name, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS null_rows FROM bronze_invoice_line_cost
UNION ALL
SELECT 'bronze_invoice_line_cost' AS table_name, 'invoice_line_cost_id' AS column_name, count(*) FILTER (WHERE invoice_line_cost_id IS NULL) AS null_rows FROM bronze_invoice_line_cost
UNION ALL
SELECT 'tenant_stores' AS table_name, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS null_rows FROM tenant_stores
UNION ALL
SELECT 'tenant_stores' AS table_name, 'org_id' AS column_name, count(*) FILTER (WHERE org_id IS NULL) AS null_rows FROM tenant_stores
UNION ALL
SELECT 'tenant_stores' AS table_name, 'analytics_id' AS column_name, count(*) FILTER (WHERE analytics_id IS NULL) AS null_rows FROM tenant_stores
UNION ALL
SELECT 'ticketline_sales' AS table_name, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS null_rows FROM ticketline_sales
UNION ALL
SELECT 'ticketline_sales' AS table_name, 'ticketline_id' AS column_name, count(*) FILTER (WHERE ticketline_id IS NULL) AS null_rows FROM ticketline_sales
UNION ALL
SELECT 'ticketline_sales' AS table_name, 'ticket_id' AS column_name, count(*) FILTER (WHERE ticket_id IS NULL) AS null_rows FROM ticketline_sales
UNION ALL
SELECT 'ticketline_sales' AS table_name, 'date_close' AS column_name, count(*) FILTER (WHERE date_close IS NULL) AS null_rows FROM ticketline_sales
UNION ALL
SELECT 'ticket_sales' AS table_name, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS null_rows FROM ticket_sales
UNION ALL
SELECT 'ticket_sales' AS table_name, 'ticket_id' AS column_name, count(*) FILTER (WHERE ticket_id IS NULL) AS null_rows FROM ticket_sales
UNION ALL
SELECT 'ticket_sales' AS table_name, 'date_close' AS column_name, count(*) FILTER (WHERE date_close IS NULL) AS null_rows FROM ticket_sales
UNION ALL
SELECT 'ticketline_taxes' AS table_name, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS null_rows FROM ticketline_taxes
UNION ALL
SELECT 'ticketline_taxes' AS table_name, 'tax_log_id' AS column_name, count(*) FILTER (WHERE tax_log_id IS NULL) AS null_rows FROM ticketline_taxes
UNION ALL
SELECT 'ticketline_tax_totals' AS table_name, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS null_rows FROM ticketline_tax_totals
UNION ALL
SELECT 'ticketline_tax_totals' AS table_name, 'ticket_id' AS column_name, count(*) FILTER (WHERE ticket_id IS NULL) AS null_rows FROM ticketline_tax_totals
UNION ALL
SELECT 'customer_first_tx_timestamp' AS table_name, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS null_rows FROM customer_first_tx_timestamp
UNION ALL
SELECT 'customer_first_tx_timestamp' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM customer_first_tx_timestamp
UNION ALL
SELECT 'customer_first_tx' AS table_name, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS null_rows FROM customer_first_tx
UNION ALL
SELECT 'customer_first_tx' AS table_name, 'ticket_id' AS column_name, count(*) FILTER (WHERE ticket_id IS NULL) AS null_rows FROM customer_first_tx
UNION ALL
SELECT 'daily_customer_cnt' AS table_name, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS null_rows FROM daily_customer_cnt
UNION ALL
SELECT 'daily_customer_cnt' AS table_name, 'sale_date' AS column_name, count(*) FILTER (WHERE sale_date IS NULL) AS null_rows FROM daily_customer_cnt
UNION ALL
SELECT 'invoice_line' AS table_name, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS null_rows FROM invoice_line
UNION ALL
SELECT 'invoice_line' AS table_name, 'invoice_line_cost_id' AS column_name, count(*) FILTER (WHERE invoice_line_cost_id IS NULL) AS null_rows FROM invoice_line
UNION ALL
SELECT 'invoice_fact' AS table_name, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS null_rows FROM invoice_fact
UNION ALL
SELECT 'invoice_fact' AS table_name, 'ticket_id' AS column_name, count(*) FILTER (WHERE ticket_id IS NULL) AS null_rows FROM invoice_fact
UNION ALL
SELECT 'ra_hourly_sales' AS table_name, 'synth_key' AS column_name, count(*) FILTER (WHERE synth_key IS NULL) AS null_rows FROM ra_hourly_sales
UNION ALL
SELECT 'ra_hourly_sales' AS table_name, 'org_id' AS column_name, count(*) FILTER (WHERE org_id IS NULL) AS null_rows FROM ra_hourly_sales
UNION ALL
SELECT 'ra_hourly_sales' AS table_name, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS null_rows FROM ra_hourly_sales
UNION ALL
SELECT 'ra_hourly_sales' AS table_name, 'analytics_id' AS column_name, count(*) FILTER (WHERE analytics_id IS NULL) AS null_rows FROM ra_hourly_sales
UNION ALL
SELECT 'ra_hourly_sales' AS table_name, 'hour_close' AS column_name, count(*) FILTER (WHERE hour_close IS NULL) AS null_rows FROM ra_hourly_sales
UNION ALL
SELECT 'ra_hourly_sales' AS table_name, 'ticket_type' AS column_name, count(*) FILTER (WHERE ticket_type IS NULL) AS null_rows FROM ra_hourly_sales
UNION ALL
SELECT 'ra_hourly_sales' AS table_name, 'revenue_source' AS column_name, count(*) FILTER (WHERE revenue_source IS NULL) AS null_rows FROM ra_hourly_sales
UNION ALL
SELECT 'ra_hourly_sales' AS table_name, 'customer_type' AS column_name, count(*) FILTER (WHERE customer_type IS NULL) AS null_rows FROM ra_hourly_sales
UNION ALL
SELECT 'ra_hourly_sales' AS table_name, 'is_sample' AS column_name, count(*) FILTER (WHERE is_sample IS NULL) AS null_rows FROM ra_hourly_sales
UNION ALL
SELECT 'ra_hourly_sales' AS table_name, 'is_promo' AS column_name, count(*) FILTER (WHERE is_promo IS NULL) AS null_rows FROM ra_hourly_sales
UNION ALL
SELECT 'ra_hourly_sales' AS table_name, 'customer_count' AS column_name, count(*) FILTER (WHERE customer_count IS NULL) AS null_rows FROM ra_hourly_sales
UNION ALL
SELECT 'ra_hourly_sales' AS table_name, 'ticket_count' AS column_name, count(*) FILTER (WHERE ticket_count IS NULL) AS null_rows FROM ra_hourly_sales
UNION ALL
SELECT 'ra_hourly_sales' AS table_name, 'gross_sales' AS column_name, count(*) FILTER (WHERE gross_sales IS NULL) AS null_rows FROM ra_hourly_sales
UNION ALL
SELECT 'ra_hourly_sales' AS table_name, 'net_sales' AS column_name, count(*) FILTER (WHERE net_sales IS NULL) AS null_rows FROM ra_hourly_sales
UNION ALL
SELECT 'ra_hourly_sales' AS table_name, 'last_sync' AS column_name, count(*) FILTER (WHERE last_sync IS NULL) AS null_rows FROM ra_hourly_sales
