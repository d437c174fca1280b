-- Runs of expected months in which an active meter was not read.
WITH meters AS (
    SELECT property_id, m.serial AS meter_serial, m.active
    FROM (SELECT property_id, unnest(meters) AS m FROM properties) WHERE m IS NOT NULL
), read_months AS (
    SELECT DISTINCT property_id, meter_serial, date_trunc('month', moved_at) AS month_start
    FROM meter_movements WHERE type_code = 1
), starts AS (
    SELECT property_id, meter_serial,
        coalesce(min(month_start), greatest(date_trunc('month', min(registered_on)), TIMESTAMP '2023-11-01')) AS since
    FROM meters JOIN properties USING (property_id) LEFT JOIN read_months USING (property_id, meter_serial)
    WHERE active AND meter_serial IS NOT NULL GROUP BY ALL
), missed AS (
    SELECT *, date_diff('month', since, month_start)
        - row_number() OVER (PARTITION BY property_id, meter_serial ORDER BY month_start) AS run
    FROM (SELECT *, unnest(generate_series(since, TIMESTAMP '2025-10-01', INTERVAL 1 MONTH)) AS month_start FROM starts)
    ANTI JOIN read_months USING (property_id, meter_serial, month_start)
)
SELECT property_id, meter_serial, strftime(min(month_start), '%Y-%m') AS first_month,
    strftime(max(month_start), '%Y-%m') AS last_month, count(*)::INTEGER AS months_missed,
    last_month = '2025-10' AS ongoing
FROM missed GROUP BY property_id, meter_serial, run
