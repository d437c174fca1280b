-- Each meter's movements, last reading and the sum of its deltas.
WITH deltas AS (
    SELECT *, CASE type_code
        WHEN 1 THEN m3 - lag(m3) OVER (PARTITION BY property_id, meter_serial, type_code ORDER BY moved_at, movement_id)
        WHEN 2 THEN -m3
        WHEN 3 THEN m3
    END AS delta
    FROM meter_movements
)
SELECT property_id, meter_serial, count(*) AS movements, max(moved_at) FILTER (type_code = 1) AS last_read_at,
    last(m3 ORDER BY moved_at, movement_id) FILTER (type_code = 1) AS last_reading_m3,
    coalesce(sum(delta), 0)::DECIMAL(22, 3) AS accumulated_m3
FROM deltas GROUP BY ALL
