-- Staged rows that lack a value their kind requires.
WITH rules AS (
    SELECT row_kind, unnest(required) AS column_name
    FROM (VALUES
        ('person', ['document', 'full_name']),
        ('property', ['parcel', 'zone_name', 'land_use', 'registered_on']),
        ('removal', ['parcel']),
        ('ownership', ['parcel', 'document', 'op_date', 'type_code']),
        ('charge', ['parcel', 'charge_code', 'type_code']),
        ('meter', ['parcel']),
        ('movement', ['parcel', 'op_date', 'type_code', 'm3']),
        ('payment', ['parcel', 'op_date', 'medium'])
    ) kinds(row_kind, required)
), checked AS (
    SELECT row_kind, column_name, row_id, (fields ->> column_name) IS NULL AS violates
    FROM rules LEFT JOIN (SELECT row_id, row_kind, to_json(s) AS fields FROM staged_rows s) USING (row_kind)
)
SELECT row_kind, column_name, count(row_id) AS rows_checked, count(row_id) FILTER (violates) AS violations,
    min(row_id) FILTER (violates) AS first_row_id
FROM checked GROUP BY ALL
