-- Overdue invoices per parcel, with the watched parcels marked.
SELECT parcel, count(*) AS overdue_count,
    parcel IN ('F-0007', 'F-0013', 'F-0021', 'F-0034', 'F-0048') AS on_watch_list
FROM invoices JOIN properties USING (property_id)
WHERE status = 'PENDIENTE' AND due_date < '2025-11-01' GROUP BY parcel ORDER BY parcel
