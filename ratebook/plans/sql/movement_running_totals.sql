-- Each movement's delta and its property's accumulated volume.
WITH deltas AS (
    SELECT *, CASE type_code
        WHEN 1 THEN m3 - lag(m3) OVER (PARTITION BY property_id, meter_serial, type_code ORDER BY moved_at, movement_id)
        WHEN 2 THEN -m3
        WHEN 3 THEN m3
    END AS delta
    FROM meter_movements
)
SELECT movement_id, property_id, meter_serial, moved_at, delta::DECIMAL(22, 3) AS delta,
    (sum(coalesce(delta, 0)) OVER (PARTITION BY property_id ORDER BY moved_at, movement_id))::DECIMAL(22, 3)
        AS accumulated_m3
FROM deltas
