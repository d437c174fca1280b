-- Months with more than three times the median consumption of the six before.
WITH deltas AS (
    SELECT *, CASE type_code
        WHEN 1 THEN m3 - lag(m3) OVER (PARTITION BY property_id, meter_serial, type_code ORDER BY moved_at, movement_id)
        WHEN 2 THEN -m3
        WHEN 3 THEN m3
    END AS delta
    FROM meter_movements
), monthly AS (
    SELECT property_id, date_trunc('month', moved_at)::DATE AS month_start, sum(delta) AS m3
    FROM deltas WHERE delta IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT a.property_id, a.month_start, a.m3, list(b.m3 ORDER BY b.m3) AS recent
    FROM monthly a JOIN monthly b USING (property_id)
    WHERE date_diff('month', b.month_start, a.month_start) BETWEEN 1 AND 6 GROUP BY ALL
)
SELECT property_id, strftime(month_start, '%Y-%m') AS month, m3::DECIMAL(22, 3) AS consumption_m3,
    recent[(len(recent) + 1) // 2]::DECIMAL(22, 3) AS usual_m3, len(recent)::INTEGER AS months_used
FROM compared WHERE months_used >= 3 AND usual_m3 > 0 AND m3 > 3 * usual_m3
