-- Staged text that is longer than its target column.
WITH widths(column_name, max_length) AS (
    VALUES ('document', 32), ('full_name', 64), ('email', 100), ('phone', 20), ('parcel', 32), ('zone_name', 32),
        ('land_use', 32), ('meter_serial', 64), ('charge_code', 32), ('medium', 32), ('receipt_ref', 64)
), texts AS (
    SELECT row_id, row_kind, widths.*, to_json(s) ->> column_name AS text_value FROM staged_rows s, widths
)
SELECT row_id, column_name, row_kind, max_length, length(text_value)::INTEGER AS actual_length, text_value
FROM texts WHERE actual_length > max_length
