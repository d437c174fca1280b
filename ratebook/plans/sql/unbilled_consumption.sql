-- Each property's accumulated volume now and at its last invoice.
WITH deltas AS (
    SELECT *, CASE type_code
        WHEN 1 THEN m3 - lag(m3) OVER (PARTITION BY property_id, meter_serial, type_code ORDER BY moved_at, movement_id)
        WHEN 2 THEN -m3
        WHEN 3 THEN m3
    END AS delta
    FROM meter_movements
)
SELECT property_id, parcel, coalesce(sum(delta), 0)::DECIMAL(22, 3) AS accumulated_m3, last_issue_date,
    coalesce(sum(delta) FILTER (moved_at::DATE <= last_issue_date), 0)::DECIMAL(22, 3) AS m3_at_last_invoice,
    (accumulated_m3 - m3_at_last_invoice)::DECIMAL(22, 3) AS unbilled_m3
FROM properties
LEFT JOIN (SELECT property_id, max(issue_date) AS last_issue_date FROM invoices GROUP BY ALL) USING (property_id)
LEFT JOIN deltas USING (property_id)
GROUP BY property_id, parcel, last_issue_date
