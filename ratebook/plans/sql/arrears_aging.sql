-- Pending debt by days past due, per zone and land use, per zone, and overall.
WITH debts AS (
    SELECT lower(trim(zone_name, ' ')) AS plain_zone, lower(trim(land_use, ' ')) AS plain_use, property_id, total,
        DATE '2025-11-01' - due_date AS days
    FROM invoices JOIN properties USING (property_id) WHERE status = 'PENDIENTE'
)
SELECT (grouping(plain_zone) + grouping(plain_use))::INTEGER AS total_level,
    coalesce(plain_zone, '(all)') AS zone_name, coalesce(plain_use, '(all)') AS land_use,
    count(DISTINCT property_id) AS property_count, count(*) AS invoice_count,
    sum(if(days <= 0, total, 0))::DECIMAL(26, 2) AS not_due,
    sum(if(days BETWEEN 1 AND 30, total, 0))::DECIMAL(26, 2) AS days_1_30,
    sum(if(days BETWEEN 31 AND 60, total, 0))::DECIMAL(26, 2) AS days_31_60,
    sum(if(days BETWEEN 61 AND 90, total, 0))::DECIMAL(26, 2) AS days_61_90,
    sum(if(days > 90, total, 0))::DECIMAL(26, 2) AS over_90,
    sum(total)::DECIMAL(26, 2) AS pending_amount
FROM debts GROUP BY ROLLUP (plain_zone, plain_use) HAVING count(*) > 0
