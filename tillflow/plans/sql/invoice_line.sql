-- Cost rows tied to their inventory units and to the lines that sold them.
SELECT
    c.store_id, c.invoice_line_cost_id, c.invoice_line_id, c.batch_id, c.product_id,
    l.ticketline_id, l.ticket_id, l.date_close, l.is_sample, l.is_promo,
    c.cost_with_excise, c.cost_without_excise, c.true_cost_without_excise, c.base_cost, c.quantity,
    c.process_date
FROM bronze_invoice_line_cost AS c
JOIN bronze_inventory AS i ON i.store_id = c.store_id AND i.invoice_line_id = c.invoice_line_id
LEFT JOIN ticketline_sales AS l ON l.store_id = c.store_id AND l.unit_id = i.inventory_id
