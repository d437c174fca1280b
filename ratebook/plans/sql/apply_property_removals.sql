-- Each parcel staged for removal, with the rows that are archived if a removal is its last change.
WITH last_changes AS (
    SELECT parcel, row_kind FROM staged_rows
    WHERE row_kind = 'removal'
       OR row_kind = 'property' AND zone_name IS NOT NULL AND land_use IS NOT NULL AND registered_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parcel ORDER BY op_date DESC NULLS LAST, row_id DESC) = 1
), requested AS (
    SELECT parcel, property_id, if(row_kind = 'removal', property_id, NULL) AS removed_id
    FROM last_changes LEFT JOIN properties USING (parcel)
    WHERE parcel IN (SELECT parcel FROM staged_rows WHERE row_kind = 'removal')
), applied AS (
    SELECT property_id, payment_id, invoice_id FROM payment_applications JOIN invoices USING (invoice_id)
    UNION SELECT property_id, payment_id, invoice_id FROM payment_applications JOIN payments USING (payment_id)
), viewers AS (
    SELECT DISTINCT property_id, user_id
    FROM (SELECT user_id, unnest(parcels) AS parcel FROM portal_users) JOIN properties USING (parcel)
)
SELECT parcel, property_id,
    CASE WHEN property_id IS NULL THEN 'unknown_parcel' WHEN removed_id IS NULL THEN 'superseded' ELSE 'removed' END
        AS outcome,
    (SELECT count(*) FROM ownerships WHERE property_id = removed_id) AS ownerships,
    (SELECT count(*) FROM meter_movements WHERE property_id = removed_id) AS movements,
    (SELECT count(*) FROM invoices WHERE property_id = removed_id) AS invoices,
    (SELECT count(*) FROM payments WHERE property_id = removed_id) AS payments,
    (SELECT count(*) FROM applied WHERE property_id = removed_id) AS applications,
    (SELECT count(*) FROM viewers WHERE property_id = removed_id) AS users,
    (SELECT coalesce(sum(total), 0)::DECIMAL(26, 2) FROM invoices
        WHERE property_id = removed_id AND status = 'PENDIENTE') AS pending_amount
FROM requested
