-- Rows that break the allowed values or date order, per rule.
WITH tested(rule_name, passes) AS (
    SELECT unnest(['user_role', 'movement_label', 'movement_code', 'association_code', 'order_kind', 'audit_action',
        'invoice_status', 'ownership_dates']), NULL::BOOLEAN
    UNION ALL SELECT 'user_role', user_role IN ('admin', 'no-admin') FROM portal_users
    UNION ALL SELECT 'movement_label', type_label IN ('LECTURA', 'INCREMENTO', 'DECREMENTO') FROM meter_movements
    UNION ALL SELECT 'movement_code', type_code IN (1, 2, 3) FROM staged_rows WHERE row_kind = 'movement'
    UNION ALL SELECT 'association_code', type_code IN (1, 2) FROM staged_rows WHERE row_kind IN ('ownership', 'charge')
    UNION ALL SELECT 'order_kind', unnest(service_orders).kind IN ('CORTE', 'RECONEXION') FROM properties
    UNION ALL SELECT 'audit_action', change_kind IN ('INSERT', 'UPDATE', 'DELETE') FROM audit_log
    UNION ALL SELECT 'invoice_status', status IN ('PENDIENTE', 'PAGADO') FROM invoices
    UNION ALL SELECT 'ownership_dates', end_date > start_date FROM ownerships
)
SELECT rule_name, count(passes) AS rows_checked, count(*) FILTER (NOT passes) AS violations FROM tested GROUP BY ALL
