-- Every person after the last acceptable staged row of each document is upserted.
WITH taken AS (
    SELECT coalesce(max(person_id), 0) AS highest FROM (
        SELECT person_id FROM persons
        UNION ALL SELECT person_id FROM ownerships
        UNION ALL SELECT person_id FROM portal_users)
), latest AS (
    FROM staged_rows
    WHERE row_kind = 'person' AND length(document) <= 32 AND length(full_name) <= 64
      AND coalesce(length(email), 0) <= 100 AND coalesce(length(phone), 0) <= 20
    QUALIFY row_number() OVER (PARTITION BY document ORDER BY op_date DESC NULLS LAST, row_id DESC) = 1
)
SELECT document, person_id, full_name, email, phone1, phone2, 'kept' AS outcome
FROM persons ANTI JOIN latest USING (document)
UNION ALL
SELECT document, person_id, l.full_name, l.email, l.phone, phone2, 'updated' FROM persons JOIN latest l USING (document)
UNION ALL
SELECT document, (SELECT highest FROM taken) + row_number() OVER (ORDER BY row_id),
    full_name, email, phone, NULL, 'inserted'
FROM latest ANTI JOIN persons USING (document)
