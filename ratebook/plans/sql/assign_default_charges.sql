-- The charges that a land use calls for and the property has no entry of.
WITH charges AS (
    SELECT property_id, c.code, c.active FROM (SELECT property_id, unnest(charges) AS c FROM properties)
), wanted AS (
    SELECT property_id, code
    FROM properties, (VALUES ('IMPUESTO'), ('AGUA'), ('BASURA'), ('PARQUES')) concepts(code)
    WHERE CASE code
        WHEN 'AGUA' THEN lower(trim(land_use, ' ')) IN ('residencial', 'industrial', 'comercial')
        WHEN 'BASURA' THEN lower(trim(land_use, ' ')) <> 'agricola'
        WHEN 'PARQUES' THEN lower(trim(land_use, ' ')) IN ('residencial', 'comercial')
        ELSE true
    END
)
SELECT *, true AS active FROM wanted ANTI JOIN charges USING (property_id, code)
