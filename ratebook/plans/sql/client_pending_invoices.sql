-- The pending invoices that each user sees.
WITH seen AS (
    SELECT user_id, p.*
    FROM (SELECT DISTINCT user_id, unnest(parcels) AS parcel FROM portal_users) JOIN properties p USING (parcel)
), services AS (
    SELECT invoice_id, string_agg(DISTINCT l.code, ',' ORDER BY l.code) AS codes
    FROM (SELECT invoice_id, unnest(line_items) AS l FROM invoices) WHERE l.code <> '' GROUP BY ALL
)
SELECT user_id, invoice_id, parcel, strftime(issue_date, '%Y-%m') AS period_text, issue_date, due_date,
    coalesce(codes, 'Servicios municipales') AS service, total, status
FROM seen JOIN invoices USING (property_id) LEFT JOIN services USING (invoice_id) WHERE status = 'PENDIENTE'
