-- Every pair of property and charge after its last staged event.
WITH charges AS (
    SELECT property_id, c.code, c.active FROM (SELECT property_id, unnest(charges) AS c FROM properties)
), stored AS (
    SELECT property_id, code, bool_or(active IS TRUE) AS was FROM charges WHERE code IS NOT NULL GROUP BY ALL
), events AS (
    SELECT property_id, upper(trim(charge_code, ' ')) AS code, type_code = 1 AS wanted
    FROM staged_rows JOIN properties USING (parcel)
    WHERE row_kind = 'charge' AND type_code IN (1, 2) AND code IN ('AGUA', 'PATENTE', 'IMPUESTO', 'BASURA', 'PARQUES')
    QUALIFY row_number() OVER (PARTITION BY property_id, code ORDER BY op_date DESC NULLS LAST, row_id DESC) = 1
)
SELECT property_id, code, coalesce(wanted, was) AS active, CASE
    WHEN was IS NULL THEN 'inserted' WHEN wanted > was THEN 'activated' WHEN wanted < was THEN 'deactivated' ELSE 'kept'
END AS outcome
FROM stored FULL JOIN events USING (property_id, code)
WHERE was IS NOT NULL OR wanted
