-- The row count and control total that each published table must have per month.
WITH lines AS (
    SELECT * EXCLUDE (l), l.code, coalesce(l.quantity, 1)::DECIMAL(20, 3) * coalesce(l.unit_price, 0) AS subtotal
    FROM (SELECT invoice_id, property_id, issue_date, status, unnest(line_items) AS l FROM invoices)
    WHERE l IS NOT NULL
), published(table_name, dated, amount) AS (
    SELECT 'invoice_lines', issue_date::TIMESTAMP, subtotal FROM lines
    UNION ALL SELECT 'invoices', issue_date, total FROM invoices
    UNION ALL SELECT 'payments', paid_at, amount FROM payments
    UNION ALL SELECT 'meter_movements', moved_at, NULL FROM meter_movements
    UNION ALL SELECT 'audit_log', changed_at, NULL FROM audit_log
    UNION ALL SELECT 'payment_applications', NULL, applied_amount FROM payment_applications
    UNION ALL SELECT 'persons', NULL, NULL FROM persons
    UNION ALL SELECT 'portal_users', NULL, NULL FROM portal_users
    UNION ALL SELECT 'properties', NULL, NULL FROM properties
    UNION ALL SELECT 'ownerships', NULL, NULL FROM ownerships
    UNION ALL SELECT 'user_properties', NULL, NULL FROM portal_users, unnest(parcels) t(e) WHERE e IS NOT NULL
    UNION ALL SELECT 'meters', NULL, NULL FROM properties, unnest(meters) t(e) WHERE e IS NOT NULL
    UNION ALL SELECT 'property_charges', NULL, NULL FROM properties, unnest(charges) t(e) WHERE e IS NOT NULL
    UNION ALL SELECT 'service_orders', NULL, NULL FROM properties, unnest(service_orders) t(e) WHERE e IS NOT NULL
)
SELECT table_name, coalesce(strftime(dated, '%Y-%m'), 'all') AS month, count(*) AS row_count,
    round(sum(amount), 2)::DECIMAL(26, 2) AS control_total
FROM published GROUP BY ALL
