-- Every property after the last complete staged row of each parcel is upserted.
WITH taken AS (
    SELECT coalesce(max(property_id), 0) AS highest FROM (
        SELECT property_id FROM properties
        UNION ALL SELECT property_id FROM ownerships
        UNION ALL SELECT property_id FROM meter_movements
        UNION ALL SELECT property_id FROM invoices
        UNION ALL SELECT property_id FROM payments
        UNION ALL SELECT try_cast(entity_key AS BIGINT) FROM audit_log WHERE entity = 'Propiedad')
), latest AS (
    SELECT *, lower(trim(land_use, ' ')) AS plain_use FROM staged_rows
    WHERE row_kind = 'property' AND parcel IS NOT NULL AND zone_name IS NOT NULL
      AND land_use IS NOT NULL AND registered_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parcel ORDER BY op_date DESC NULLS LAST, row_id DESC) = 1
)
SELECT parcel, property_id, zone_name, land_use, registered_on, area_m2, fiscal_value, water_status,
    'kept' AS outcome, '' AS new_charges
FROM properties ANTI JOIN latest USING (parcel)
UNION ALL
SELECT parcel, property_id, l.zone_name, l.land_use, l.registered_on, l.area_m2, l.fiscal_value, water_status,
    'updated', ''
FROM properties JOIN latest l USING (parcel)
UNION ALL
SELECT parcel, (SELECT highest FROM taken) + row_number() OVER (ORDER BY row_id),
    zone_name, land_use, registered_on, area_m2, fiscal_value, 'ACTIVO', 'inserted',
    concat_ws(',',
        CASE WHEN plain_use IN ('residencial', 'industrial', 'comercial') THEN 'AGUA' END,
        CASE WHEN plain_use <> 'agricola' THEN 'BASURA' END,
        'IMPUESTO',
        CASE WHEN plain_use IN ('residencial', 'comercial') THEN 'PARQUES' END)
FROM latest ANTI JOIN properties USING (parcel)
