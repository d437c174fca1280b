-- Runs of days without an owner: each starts at registration or at an end date that nothing covers.
WITH starts AS (
    SELECT property_id, registered_on AS gap_start FROM properties
    UNION
    SELECT property_id, end_date FROM ownerships JOIN properties USING (property_id)
    WHERE end_date > registered_on AND end_date > start_date
), gaps AS (
    SELECT *, least(DATE '2025-10-31', (
        SELECT min(start_date) - 1 FROM ownerships o
        WHERE o.property_id = s.property_id AND start_date > gap_start AND coalesce(end_date > start_date, true)
    )) AS gap_end
    FROM starts s
    WHERE gap_start <= '2025-10-31' AND NOT EXISTS (
        FROM ownerships o
        WHERE o.property_id = s.property_id AND start_date <= gap_start AND coalesce(end_date > gap_start, true))
)
SELECT *, (gap_end - gap_start + 1)::INTEGER AS gap_days FROM gaps
