-- The payments applied to the invoices that each user sees.
WITH seen AS (
    SELECT user_id, p.*
    FROM (SELECT DISTINCT user_id, unnest(parcels) AS parcel FROM portal_users)
JOIN properties p USING (parcel)
)
SELECT user_id, payment_id, invoice_id, paid_at, receipt_ref, amount, applied_amount, medium
FROM seen
JOIN invoices USING (property_id)
JOIN payment_applications USING (invoice_id)
JOIN payments USING (payment_id)
