-- The last usable entry of each audited row, unless it is a delete.
SELECT entity, entity_key, audit_id, changed_at, json_after FROM audit_log
WHERE change_kind = 'DELETE' OR CASE WHEN json_valid(json_after) THEN json_type(json_after) = 'OBJECT' END
QUALIFY row_number() OVER (PARTITION BY entity, entity_key ORDER BY changed_at DESC, audit_id DESC) = 1
    AND change_kind <> 'DELETE'
