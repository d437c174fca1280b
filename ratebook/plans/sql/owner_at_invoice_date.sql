-- The owners of the property on the day each invoice was issued.
WITH marked AS (
    SELECT *, bool_or(end_date IS NULL) OVER (PARTITION BY property_id, person_id) AS owns_now FROM ownerships
)
SELECT invoice_id, i.property_id, issue_date, count(DISTINCT person_id) AS owner_count,
    first(person_id ORDER BY start_date, person_id) AS main_owner_id, coalesce(bool_or(owns_now), false) AS still_owned
FROM invoices i
LEFT JOIN marked o
    ON o.property_id = i.property_id AND start_date <= issue_date AND issue_date < coalesce(end_date, DATE '9999-12-31')
GROUP BY ALL
