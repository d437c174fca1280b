-- Readings, adjustments and net consumption per parcel and month.
WITH deltas AS (
    SELECT *, CASE type_code
        WHEN 1 THEN m3 - lag(m3) OVER (PARTITION BY property_id, meter_serial, type_code ORDER BY moved_at, movement_id)
        WHEN 2 THEN -m3
        WHEN 3 THEN m3
    END AS delta
    FROM meter_movements
)
SELECT parcel, strftime(moved_at, '%Y-%m') AS month, count(*) FILTER (type_code = 1) AS readings,
    coalesce(sum(delta) FILTER (type_code = 1), 0)::DECIMAL(22, 3) AS metered_m3,
    sum(if(type_code = 2, m3, 0))::DECIMAL(22, 3) AS credit_m3,
    sum(if(type_code = 3, m3, 0))::DECIMAL(22, 3) AS debit_m3,
    coalesce(sum(delta), 0)::DECIMAL(22, 3) AS consumption_m3
FROM deltas JOIN properties USING (property_id) WHERE type_code IN (1, 2, 3) GROUP BY ALL
