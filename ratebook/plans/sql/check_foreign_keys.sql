-- Rows that point to no parent, per relation.
WITH relations(relation_name, parent) AS (
    VALUES ('ownerships.property_id', 'property'), ('meter_movements.property_id', 'property'),
        ('invoices.property_id', 'property'), ('payments.property_id', 'property'),
        ('ownerships.person_id', 'person'), ('portal_users.person_id', 'person'),
        ('payment_applications.payment_id', 'payment'), ('payment_applications.invoice_id', 'invoice'),
        ('portal_users.parcels', 'stored parcel'),
        ('staged_rows.parcel', 'parcel'), ('staged_rows.document', 'document')
), parents(parent, key) AS (
    SELECT 'property', property_id::VARCHAR FROM properties
    UNION SELECT 'person', person_id FROM persons
    UNION SELECT 'payment', payment_id FROM payments
    UNION SELECT 'invoice', invoice_id FROM invoices
    UNION SELECT unnest(['stored parcel', 'parcel']), parcel FROM properties
    UNION SELECT 'parcel', parcel FROM staged_rows WHERE row_kind = 'property'
    UNION SELECT 'document', document FROM persons
    UNION SELECT 'document', document FROM staged_rows WHERE row_kind = 'person'
), children(relation_name, key) AS (
    SELECT 'ownerships.property_id', property_id::VARCHAR FROM ownerships
    UNION ALL SELECT 'meter_movements.property_id', property_id FROM meter_movements
    UNION ALL SELECT 'invoices.property_id', property_id FROM invoices
    UNION ALL SELECT 'payments.property_id', property_id FROM payments
    UNION ALL SELECT 'ownerships.person_id', person_id FROM ownerships
    UNION ALL SELECT 'portal_users.person_id', person_id FROM portal_users
    UNION ALL SELECT 'payment_applications.payment_id', payment_id FROM payment_applications
    UNION ALL SELECT 'payment_applications.invoice_id', invoice_id FROM payment_applications
    UNION ALL SELECT 'portal_users.parcels', unnest(parcels) FROM portal_users
    UNION ALL SELECT 'staged_rows.parcel', parcel FROM staged_rows
    UNION ALL SELECT 'staged_rows.document', document FROM staged_rows
)
SELECT relation_name, count(c.key) AS rows_checked, count(c.key) FILTER (p.key IS NULL) AS orphan_rows,
    count(DISTINCT c.key) FILTER (p.key IS NULL) AS missing_keys
FROM relations r LEFT JOIN children c USING (relation_name) LEFT JOIN parents p ON p.parent = r.parent AND p.key = c.key
GROUP BY ALL
