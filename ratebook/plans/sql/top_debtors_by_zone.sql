-- The fifteen present owners with the most overdue debt in each zone.
WITH debts AS (
    SELECT zone_name, person_id, document, full_name, count(DISTINCT property_id) AS property_count,
        sum(total)::DECIMAL(26, 2) AS overdue_amount
    FROM invoices
    JOIN properties USING (property_id)
    JOIN (SELECT DISTINCT property_id, person_id FROM ownerships WHERE end_date IS NULL) USING (property_id)
    JOIN persons USING (person_id)
    WHERE status = 'PENDIENTE' AND due_date < '2025-11-01' GROUP BY ALL HAVING overdue_amount > 0
)
SELECT zone_name,
    row_number() OVER (PARTITION BY zone_name ORDER BY overdue_amount DESC, person_id)::INTEGER AS debt_rank,
    * EXCLUDE (zone_name)
FROM debts QUALIFY debt_rank <= 15
