-- The movements that staged rows add, one per meter of the parcel that has none at that midnight.
WITH meters AS (
    SELECT property_id, m.serial AS meter_serial, m.active
    FROM (SELECT property_id, unnest(meters) AS m FROM properties) WHERE m IS NOT NULL
)
SELECT row_id, m.meter_serial,
    (SELECT coalesce(max(movement_id), 0) FROM meter_movements)
        + row_number() OVER (ORDER BY op_date, row_id, m.meter_serial) AS movement_id,
    p.property_id, op_date::TIMESTAMP AS moved_at, type_code,
    ['LECTURA', 'INCREMENTO', 'DECREMENTO'][type_code] AS type_label, m3
FROM staged_rows s
JOIN properties p USING (parcel)
JOIN (SELECT DISTINCT property_id, meter_serial FROM meters WHERE meter_serial IS NOT NULL) m USING (property_id)
WHERE row_kind = 'movement' AND op_date IS NOT NULL AND m3 IS NOT NULL AND type_code IN (1, 2, 3)
  AND NOT EXISTS (
    FROM meter_movements v
    WHERE v.property_id = p.property_id AND v.meter_serial = m.meter_serial AND v.moved_at = s.op_date::TIMESTAMP)
