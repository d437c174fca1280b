-- The staged meters that their property does not list yet.
WITH meters AS (
    SELECT property_id, m.serial AS meter_serial, m.active
    FROM (SELECT property_id, unnest(meters) AS m FROM properties) WHERE m IS NOT NULL
), staged AS (
    SELECT min(row_id) AS row_id, property_id, meter_serial
    FROM staged_rows JOIN properties USING (parcel) WHERE row_kind = 'meter' GROUP BY ALL
)
SELECT *, true AS active, EXISTS (FROM meters m WHERE m.meter_serial = s.meter_serial) AS listed_elsewhere
FROM staged s
WHERE NOT EXISTS (
    FROM meters m WHERE m.property_id = s.property_id AND m.meter_serial IS NOT DISTINCT FROM s.meter_serial)
