-- One audit entry for the last staged change of each parcel.
WITH latest AS (
    FROM staged_rows
    WHERE parcel IS NOT NULL AND (row_kind = 'removal'
        OR row_kind = 'property' AND zone_name IS NOT NULL AND land_use IS NOT NULL AND registered_on IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY parcel ORDER BY op_date DESC NULLS LAST, row_id DESC) = 1
), taken AS (
    SELECT property_id FROM properties UNION SELECT property_id FROM ownerships
    UNION SELECT property_id FROM meter_movements UNION SELECT property_id FROM invoices
    UNION SELECT property_id FROM payments
    UNION SELECT try_cast(entity_key AS BIGINT) FROM audit_log WHERE entity = 'Propiedad'
), changes AS (
    SELECT l.*,
        coalesce(p.property_id, (SELECT coalesce(max(property_id), 0) FROM taken)
            + row_number() OVER (PARTITION BY p.property_id ORDER BY row_id)) AS id,
        CASE WHEN p.property_id IS NOT NULL THEN json_object('PropiedadID', p.property_id, 'Finca', p.parcel,
            'Zona', p.zone_name, 'Uso', p.land_use, 'FechaRegistro', p.registered_on)::VARCHAR END AS json_before
    FROM latest l LEFT JOIN properties p USING (parcel)
    WHERE row_kind = 'property' OR p.property_id IS NOT NULL
)
SELECT id::VARCHAR AS entity_key, 'Propiedad' AS entity,
    CASE WHEN row_kind = 'removal' THEN 'DELETE' WHEN json_before IS NULL THEN 'INSERT' ELSE 'UPDATE' END
        AS change_kind,
    loaded_at AS changed_at, coalesce(loaded_by, '(desconocido)') AS changed_by,
    coalesce(left(client_ip, 20), '(sin-ip)') AS client_ip, json_before,
    CASE WHEN row_kind = 'property' THEN json_object('PropiedadID', id, 'Finca', parcel,
        'Zona', zone_name, 'Uso', land_use, 'FechaRegistro', registered_on)::VARCHAR END AS json_after
FROM changes
