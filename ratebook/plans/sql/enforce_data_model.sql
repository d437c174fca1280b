-- The rows of each table by the first verdict that the data model gives them.
WITH person AS (
    SELECT person_id, CASE
        WHEN person_id IS NULL OR document IS NULL OR full_name IS NULL THEN 'missing'
        WHEN length(document) > 32 OR length(full_name) > 64 OR length(email) > 100
            OR length(phone1) > 20 OR length(phone2) > 20 THEN 'too_long'
        ELSE 'accepted'
    END AS verdict FROM persons
), property AS (
    SELECT property_id, CASE
        WHEN property_id || parcel || zone_name || land_use || registered_on || water_status IS NULL THEN 'missing'
        WHEN greatest(length(parcel), length(zone_name), length(land_use), length(water_status)) > 32 THEN 'too_long'
        WHEN len([o FOR o IN service_orders IF o.kind NOT IN ('CORTE', 'RECONEXION')]) > 0 THEN 'bad_value'
        ELSE 'accepted'
    END AS verdict FROM properties
), invoice AS (
    SELECT invoice_id, CASE
        WHEN status || invoice_id || property_id || issue_date || due_date || total IS NULL THEN 'missing'
        WHEN length(status) > 32 THEN 'too_long'
        WHEN p.verdict IS NULL THEN 'orphan'
        ELSE if(p.verdict = 'accepted', 'accepted', 'parent_refused')
    END AS verdict FROM invoices LEFT JOIN property p USING (property_id)
), payment AS (
    SELECT payment_id, CASE
        WHEN payment_id IS NULL OR paid_at IS NULL OR amount IS NULL THEN 'missing'
        WHEN length(medium) > 32 OR length(receipt_ref) > 64 THEN 'too_long'
        WHEN property_id IS NULL THEN 'accepted'
        WHEN p.verdict IS NULL THEN 'orphan'
        ELSE if(p.verdict = 'accepted', 'accepted', 'parent_refused')
    END AS verdict FROM payments LEFT JOIN property p USING (property_id)
), verdicts(table_name, verdict) AS (
    SELECT 'persons', verdict FROM person
    UNION ALL SELECT 'properties', verdict FROM property
    UNION ALL SELECT 'invoices', verdict FROM invoice
    UNION ALL SELECT 'payments', verdict FROM payment
    UNION ALL SELECT 'portal_users', CASE
        WHEN login || user_role || user_id || person_id IS NULL THEN 'missing'
        WHEN length(login) > 50 THEN 'too_long'
        WHEN user_role NOT IN ('admin', 'no-admin') THEN 'bad_value'
        WHEN verdict IS NULL THEN 'orphan'
        ELSE if(verdict = 'accepted', 'accepted', 'parent_refused')
    END FROM portal_users LEFT JOIN person USING (person_id)
    UNION ALL SELECT 'ownerships', CASE
        WHEN property_id IS NULL OR person_id IS NULL OR start_date IS NULL THEN 'missing'
        WHEN end_date <= start_date THEN 'bad_value'
        WHEN end_date IS NULL AND start_date > min(start_date) OVER (PARTITION BY property_id, person_id, end_date)
            THEN 'repeated'
        WHEN a.verdict IS NULL OR b.verdict IS NULL THEN 'orphan'
        ELSE if(a.verdict = 'accepted' AND b.verdict = 'accepted', 'accepted', 'parent_refused')
    END FROM ownerships LEFT JOIN property a USING (property_id) LEFT JOIN person b USING (person_id)
    UNION ALL SELECT 'meter_movements', CASE
        WHEN meter_serial || type_label || movement_id || property_id || moved_at || type_code || m3 IS NULL
            THEN 'missing'
        WHEN type_label NOT IN ('LECTURA', 'INCREMENTO', 'DECREMENTO') THEN 'bad_value'
        WHEN verdict IS NULL THEN 'orphan'
        ELSE if(verdict = 'accepted', 'accepted', 'parent_refused')
    END FROM meter_movements LEFT JOIN property USING (property_id)
    UNION ALL SELECT 'payment_applications', CASE
        WHEN payment_id IS NULL OR invoice_id IS NULL OR applied_amount IS NULL THEN 'missing'
        WHEN a.verdict IS NULL OR b.verdict IS NULL THEN 'orphan'
        ELSE if(a.verdict = 'accepted' AND b.verdict = 'accepted', 'accepted', 'parent_refused')
    END FROM payment_applications LEFT JOIN payment a USING (payment_id) LEFT JOIN invoice b USING (invoice_id)
    UNION ALL SELECT 'audit_log', CASE
        WHEN entity || entity_key || change_kind || audit_id || changed_at IS NULL THEN 'missing'
        WHEN greatest(length(entity), length(entity_key)) > 128 OR greatest(length(changed_by), length(client_ip)) > 64
            THEN 'too_long'
        WHEN change_kind NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'bad_value'
        ELSE 'accepted'
    END FROM audit_log
)
SELECT table_name, verdict, count(*) AS row_count FROM verdicts GROUP BY ALL
