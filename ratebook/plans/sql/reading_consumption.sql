-- The consumption between each two readings of a meter.
WITH readings AS (
    SELECT movement_id, property_id, meter_serial, moved_at, lag(moved_at) OVER in_order AS previous_at,
        (m3 - lag(m3) OVER in_order)::DECIMAL(22, 3) AS metered_m3
    FROM meter_movements WHERE type_code = 1
    WINDOW in_order AS (PARTITION BY property_id, meter_serial ORDER BY moved_at, movement_id)
), adjusted AS (
    SELECT r.*,
        sum(CASE WHEN previous_at IS NOT NULL THEN coalesce(if(type_code = 3, m3, -m3), 0) END)::DECIMAL(22, 3)
            AS adjustment_m3
    FROM readings r
    LEFT JOIN (FROM meter_movements WHERE type_code IN (2, 3)) a
        ON a.property_id = r.property_id AND a.meter_serial = r.meter_serial
        AND a.moved_at > r.previous_at AND a.moved_at <= r.moved_at
    GROUP BY ALL
)
SELECT *, (metered_m3 + adjustment_m3)::DECIMAL(22, 3) AS consumption_m3,
    CASE WHEN previous_at IS NULL THEN 'first' WHEN consumption_m3 < 0 THEN 'negative' ELSE 'ok' END AS verdict
FROM adjusted
