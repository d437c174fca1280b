-- Keys that occur more than once.
WITH meters AS (
    SELECT property_id, m.serial AS meter_serial, m.active
    FROM (SELECT property_id, unnest(meters) AS m FROM properties) WHERE m IS NOT NULL
), keyed(rule_name, parts) AS (
    SELECT 'staged_' || row_kind, CASE row_kind
        WHEN 'person' THEN [document]
        WHEN 'property' THEN [parcel]
        WHEN 'charge' THEN [parcel, charge_code]
        ELSE [parcel, op_date::VARCHAR, receipt_ref]
    END FROM staged_rows WHERE row_kind IN ('person', 'property', 'charge', 'payment')
    UNION ALL SELECT 'open_ownership', [property_id::VARCHAR, person_id::VARCHAR] FROM ownerships WHERE end_date IS NULL
    UNION ALL SELECT 'meter_serial', [meter_serial] FROM meters WHERE meter_serial IS NOT NULL
    UNION ALL SELECT 'movement_day', [property_id::VARCHAR, meter_serial, moved_at::DATE::VARCHAR] FROM meter_movements
)
SELECT rule_name, array_to_string([coalesce(part, '(null)') FOR part IN parts], '|') AS key_text, count(*) AS copies
FROM keyed GROUP BY rule_name, parts HAVING copies > 1
