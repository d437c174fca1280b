-- Properties due and still unbilled on each billing day.
WITH due AS (
    SELECT p.*, d::DATE AS issue_date
    FROM properties p, generate_series(DATE '2024-11-01', DATE '2025-10-31', INTERVAL 1 DAY) days(d)
    WHERE day(d) = least(day(registered_on), day(last_day(d))) AND d >= registered_on
)
SELECT issue_date AS billing_day, count(*) AS properties_due, count(*) - count(billed) AS properties_unbilled
FROM due
LEFT JOIN (SELECT DISTINCT property_id, issue_date, true AS billed FROM invoices) USING (property_id, issue_date)
GROUP BY ALL
