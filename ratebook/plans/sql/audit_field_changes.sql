-- One row per field that a logged update changed.
WITH updates AS (
    SELECT *,
        CASE WHEN json_valid(json_before) THEN if(json_type(json_before) = 'OBJECT', json_before, NULL) END AS was,
        CASE WHEN json_valid(json_after) THEN if(json_type(json_after) = 'OBJECT', json_after, NULL) END AS became
    FROM audit_log WHERE change_kind = 'UPDATE'
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(was) || json_keys(became))) AS field_name
    FROM updates WHERE was IS NOT NULL AND became IS NOT NULL
)
SELECT audit_id, field_name, entity, entity_key, changed_at,
    was ->> field_name AS old_value, became ->> field_name AS new_value
FROM fields WHERE old_value IS DISTINCT FROM new_value
