-- The tax charges that staged associations add to properties without such an entry.
WITH charges AS (
    SELECT property_id, c.code, c.active FROM (SELECT property_id, unnest(charges) AS c FROM properties)
)
SELECT property_id, parcel, 'IMPUESTO' AS code, true AS active, count(*) AS staged_count
FROM staged_rows JOIN properties USING (parcel)
WHERE row_kind = 'charge' AND type_code = 1 AND upper(trim(charge_code, ' ')) = 'IMPUESTO'
  AND property_id NOT IN (SELECT property_id FROM charges WHERE code = 'IMPUESTO')
GROUP BY property_id, parcel
