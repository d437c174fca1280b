-- Each property's water counters after the staged movements and its invoice of November 2025.
WITH meters AS (
    SELECT DISTINCT property_id, parcel, m.serial AS meter_serial
    FROM (SELECT property_id, parcel, unnest(meters) AS m FROM properties) WHERE m.serial IS NOT NULL
), movements AS (
    SELECT merged, property_id, meter_serial, moved_at, movement_id AS turn, type_code, m3
    FROM meter_movements, (VALUES (false), (true)) states(merged)
    UNION ALL
    SELECT true, property_id, m.meter_serial, op_date::TIMESTAMP, row_id, type_code, m3
    FROM staged_rows s JOIN meters m USING (parcel)
    WHERE row_kind = 'movement' AND op_date IS NOT NULL AND m3 IS NOT NULL AND type_code IN (1, 2, 3)
      AND NOT EXISTS (
        FROM meter_movements v
        WHERE v.property_id = m.property_id AND v.meter_serial = m.meter_serial AND v.moved_at = s.op_date::TIMESTAMP)
), deltas AS (
    SELECT merged, property_id, moved_at::DATE AS moved_on, CASE type_code
        WHEN 1 THEN m3 - lag(m3) OVER same_meter
        WHEN 2 THEN -m3
        WHEN 3 THEN m3
    END AS delta
    FROM movements
    WINDOW same_meter AS (PARTITION BY merged, property_id, meter_serial, type_code ORDER BY moved_at, turn)
), calendar AS (
    SELECT property_id, last_issue_date, make_date(2025, 11, least(day(registered_on), 30)) AS billing_day,
        billing_day >= registered_on AND coalesce(billing_day > last_issue_date, true) AS is_due
    FROM properties
    LEFT JOIN (SELECT property_id, max(issue_date) AS last_issue_date FROM invoices GROUP BY ALL) USING (property_id)
), counters AS (
    SELECT property_id, billing_day, is_due,
        coalesce(sum(delta) FILTER (NOT merged), 0) AS opening, coalesce(sum(delta) FILTER (merged), 0) AS closing,
        coalesce(sum(delta) FILTER (NOT merged AND moved_on <= last_issue_date), 0) AS billed_before,
        coalesce(sum(delta) FILTER (merged AND moved_on <= billing_day), 0) - billed_before AS m3
    FROM calendar LEFT JOIN deltas USING (property_id) GROUP BY property_id, billing_day, is_due
), charges AS (
    SELECT DISTINCT property_id, c.code FROM (SELECT property_id, unnest(charges) AS c FROM properties) WHERE c.active
), issued AS (
    SELECT property_id, billing_day AS issue_date, m3::DECIMAL(22, 3) AS billed_m3, sum(CASE code
        WHEN 'AGUA' THEN 5000 + 1000 * greatest(m3 - 30, 0)
        WHEN 'IMPUESTO' THEN ((coalesce(fiscal_value, 0) * 100)::BIGINT + 600) // 1200 * 0.01
        WHEN 'BASURA' THEN 150 + 300 * ((greatest(coalesce(area_m2, 0) - 400, 0) * 1000 + 74999)::BIGINT // 75000)
        WHEN 'PARQUES' THEN 2000
        WHEN 'PATENTE' THEN CASE WHEN date_diff('month', registered_on, billing_day) % 6 = 0 THEN 150000 END
    END)::DECIMAL(16, 2) AS total
    FROM counters JOIN properties USING (property_id) JOIN charges USING (property_id)
    WHERE is_due GROUP BY property_id, billing_day, m3 HAVING total IS NOT NULL
)
SELECT property_id, opening::DECIMAL(22, 3) AS opening_m3, closing::DECIMAL(22, 3) AS accumulated_m3,
    issue_date, billed_m3, total, (billed_before + coalesce(billed_m3, 0))::DECIMAL(22, 3) AS m3_at_last_invoice,
    (closing - m3_at_last_invoice)::DECIMAL(22, 3) AS unbilled_m3
FROM counters LEFT JOIN issued USING (property_id)
