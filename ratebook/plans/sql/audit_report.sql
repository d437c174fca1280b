-- The logged changes of properties from June to September 2025.
SELECT audit_id, changed_at, entity, entity_key, changed_by, client_ip, change_kind, json_before, json_after
FROM audit_log WHERE entity = 'Propiedad' AND changed_at::DATE BETWEEN '2025-06-01' AND '2025-09-30'
