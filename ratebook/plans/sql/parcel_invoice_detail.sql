-- All invoices of the watched parcels.
SELECT invoice_id, parcel, status, total, issue_date
FROM invoices JOIN properties USING (property_id)
WHERE parcel IN ('F-0007', 'F-0013', 'F-0021', 'F-0034', 'F-0048') ORDER BY parcel, issue_date
