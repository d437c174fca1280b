-- Each property's versions according to the log.
WITH entries AS (
    SELECT *, change_kind = 'DELETE' AS deleted,
        CASE WHEN json_valid(json_after) THEN if(json_type(json_after) = 'OBJECT', json_after, NULL) END AS image,
        [image ->> 'Finca', image ->> 'Zona', image ->> 'Uso'] AS state
    FROM audit_log WHERE entity = 'Propiedad' AND (deleted OR image IS NOT NULL)
), boundaries AS (
    FROM entries WINDOW in_order AS (PARTITION BY entity_key ORDER BY changed_at, audit_id)
    QUALIFY deleted OR lag(deleted, 1, true) OVER in_order OR state IS DISTINCT FROM lag(state) OVER in_order
)
SELECT entity_key, (count(*) FILTER (NOT deleted) OVER in_order)::INTEGER AS version_no,
    state[1] AS parcel, state[2] AS zone_name, state[3] AS land_use, changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to, lead(deleted, 1, false) OVER in_order AS ended_by_delete
FROM boundaries WINDOW in_order AS (PARTITION BY entity_key ORDER BY changed_at, audit_id) QUALIFY NOT deleted
