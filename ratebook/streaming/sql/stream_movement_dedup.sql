-- The movement loaded first of each meter and moment.
SELECT property_id, meter_serial, moved_at, movement_id, type_code, m3 FROM meter_movements
QUALIFY row_number() OVER (PARTITION BY property_id, meter_serial, moved_at ORDER BY movement_id) = 1
