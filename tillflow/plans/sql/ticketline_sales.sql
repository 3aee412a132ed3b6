-- Lines joined to their ticket (by the ticket's payload id) and store; sample and promo flags.
SELECT
    l.store_id, l.ticketline_id, l.id AS ticketline_uuid, l.ticket_id,
    s.org_id, s.org_name, s.store_name, s.store_url, s.external_store_id, s.analytics_id,
    t.date_close, t.date_open, t.ticket_type, t.revenue_source, t.ticket_source, t.customer_type, t.customer_id,
    l.product_id, l.unit_id, l.batch_id, l.description, l.quantity, l.unit_price, l.line_total,
    l.discount_amount, l.return_amount, l.cost,
    coalesce(contains(lower(l.description), 'sample'), false) AS is_sample,
    coalesce(contains(lower(l.description), 'promo'), false) AS is_promo,
    l.process_date
FROM bronze_ticket_lines AS l
JOIN bronze_tickets AS t ON t.store_id = l.store_id AND t.id = l.ticket_id
JOIN tenant_stores AS s ON s.store_id = l.store_id
