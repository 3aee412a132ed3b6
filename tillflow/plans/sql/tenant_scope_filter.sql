-- Enriched lines of the stores that the store dimension assigns to organisation 9003.
SELECT *
FROM ticketline_sales
WHERE store_id IN (SELECT store_id FROM tenant_stores WHERE org_id = '9003')
