"""DuckDB reference implementation of monthly consumption."""

from tests.support.compare import query

_MONTHLY_VOLUMES_SQL = """
WITH deltas AS (
    SELECT *, CASE type_code WHEN 1 THEN m3 - lag(m3) OVER readings WHEN 2 THEN -m3 WHEN 3 THEN m3 END AS delta
    FROM meter_movements
    WINDOW readings AS (PARTITION BY property_id, meter_serial, type_code ORDER BY moved_at, movement_id)
)
SELECT property_id, strftime(moved_at, '%Y-%m') AS month, sum(delta) AS m3
FROM deltas WHERE delta IS NOT NULL GROUP BY ALL ORDER BY ALL
"""


def reference_monthly_volumes(data_dir: str) -> list[dict]:
    """Return total `m3` grouped and sorted by `property_id` and `month`, omitting months with no delta."""
    return query(data_dir, _MONTHLY_VOLUMES_SQL)
