-- All and pending invoices of each parcel that has something pending.
SELECT parcel, count(*) AS invoice_count, count(*) FILTER (status = 'PENDIENTE') AS pending_count
FROM invoices JOIN properties USING (property_id)
GROUP BY parcel HAVING pending_count > 0 ORDER BY parcel
