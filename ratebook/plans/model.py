"""Enforce the data model's integrity constraints, which Parquet, unlike a database, does not check."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook import codes
from ratebook.functions.text import first_matching_label
from ratebook.operators.keyed import with_exists_flag, union_all
from ratebook.session import run_concurrently
from ratebook.sources.scratch import materialize
from ratebook.sources.warehouse import PERSISTENT_CHECKS_KEY, Warehouse
from ratebook.sources.writes import ProgressMarker, Replace, Write, quarantine

_ACCEPTED = "accepted"
# Progress marker for the warehouse version that the last enforcement run read. An immediate rerun reads it again.
_MODEL_CHECKS_NAME = "data_model"


@dataclass(frozen=True)
class Constraints:
    """Row-level constraints for a table: non-null `required` columns, maximum `widths` and SQL check `conditions`.

    Widths are measured in code points, and a condition that evaluates to null passes. `references` maps each
    foreign key column to its parent table, whose id column has the same name.
    """

    required: str = ""
    widths: Mapping[str, int] = field(default_factory=dict)
    conditions: Sequence[str] = ()
    references: Mapping[str, str] = field(default_factory=dict)

    def checks(self, optional: Sequence[str] = ()) -> dict[str, str]:
        """Map each verdict that can be determined from a single row to the SQL predicate that triggers it."""
        violations = {
            "missing": [
                f"{column} IS NULL"
                for column in self.required.split()
                if column not in optional
            ],
            "too_long": [
                f"length({column}) > {width}" for column, width in self.widths.items()
            ],
            "bad_value": [f"NOT ({condition})" for condition in self.conditions],
        }
        return {
            verdict: " OR ".join(conditions) or "false"
            for verdict, conditions in violations.items()
        }


_PERSON_FK = {"person_id": "persons"}
_PROPERTY_FK = {"property_id": "properties"}

TABLE_CONSTRAINTS = {
    "persons": Constraints(
        "person_id document full_name",
        {"document": 32, "full_name": 64, "email": 100, "phone1": 20, "phone2": 20},
    ),
    "properties": Constraints(
        "property_id parcel zone_name land_use registered_on water_status",
        {"parcel": 32, "zone_name": 32, "land_use": 32, "water_status": 32},
    ),
    "audit_log": Constraints(
        "audit_id entity entity_key change_kind changed_at",
        {"entity": 128, "entity_key": 128, "changed_by": 64, "client_ip": 64},
        [f"change_kind IN {codes.INSERT, codes.UPDATE, codes.DELETE}"],
    ),
    "portal_users": Constraints(
        "user_id person_id login user_role",
        {"login": 50},
        [f"user_role IN {codes.USER_ROLES}"],
        _PERSON_FK,
    ),
    "ownerships": Constraints(
        "property_id person_id start_date",
        conditions=["end_date > start_date"],
        references=_PROPERTY_FK | _PERSON_FK,
    ),
    "meter_movements": Constraints(
        "movement_id property_id meter_serial moved_at type_code type_label m3",
        conditions=[f"type_label IN {tuple(codes.MOVEMENT_LABELS.values())}"],
        references=_PROPERTY_FK,
    ),
    "invoices": Constraints(
        "invoice_id property_id issue_date due_date status total",
        {"status": 32},
        references=_PROPERTY_FK,
    ),
    "payments": Constraints(
        "payment_id paid_at amount",
        {"medium": 32, "receipt_ref": 64},
        references=_PROPERTY_FK,
    ),
    "payment_applications": Constraints(
        "payment_id invoice_id applied_amount",
        references={"payment_id": "payments", "invoice_id": "invoices"},
    ),
}
_SERVICE_ORDER_CONSTRAINTS = Constraints(
    conditions=[f"kind IN {codes.DISCONNECTION, codes.RECONNECTION}"]
)

# Parent tables and their primary keys, in dependency order. Each level references only earlier levels.
_PARENT_KEYS_BY_LEVEL = [
    {"persons": "person_id", "properties": "property_id"},
    {"invoices": "invoice_id", "payments": "payment_id", "portal_users": "user_id"},
]
# Nested table -> parent table. Nested rows inherit the verdict of their parent row.
_NESTED_TABLE_PARENTS = {
    "meters": "properties",
    "property_charges": "properties",
    "service_orders": "properties",
    "user_properties": "portal_users",
    "invoice_lines": "invoices",
}


def enforce_data_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    keep_enforcing: bool = False,
) -> DataFrame:
    """Keep the rows that satisfy the data model, and quarantine invalid rows along with their dependent rows.

    Rejected rows are written in full to `quarantine/model/<table>` with the first matching verdict: 'missing',
    'too_long', 'bad_value', 'repeated' (a duplicate open ownership), 'orphan' or 'parent_refused'. Accepted rows are
    revalidated on write, and a violation aborts the commit. With `keep_enforcing`, the same checks apply to all later
    commits to this warehouse, except that a payment's amount may be null. Returns the number of rows written per
    table and verdict.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    is_rerun = (
        warehouse.version
        and warehouse.changed_at("quarantine/model/persons") == warehouse.stamp
    )
    base_version = (
        warehouse.progress[_MODEL_CHECKS_NAME]
        if is_rerun and not warehouse.works_in_place
        else warehouse.version
    )
    warehouse.go_back_to(base_version)

    rejected_ids = {}
    for level in _PARENT_KEYS_BY_LEVEL:
        results = run_concurrently(
            spark,
            *(
                partial(_find_rejected_ids, warehouse, *table_and_key, rejected_ids)
                for table_and_key in level.items()
            ),
        )
        rejected_ids |= dict(zip(level, results, strict=True))
    validated_dfs = run_concurrently(
        spark,
        *(
            partial(_judged, warehouse, table, rejected_ids)
            for table in TABLE_CONSTRAINTS
        ),
    )
    validated_tables = dict(zip(TABLE_CONSTRAINTS, validated_dfs, strict=True))
    for table, parent in _NESTED_TABLE_PARENTS.items():
        ids = rejected_ids[parent]
        validated_tables[table] = (
            warehouse.read(table)
            .join(ids, ids.columns[0], "left")
            .fillna({"verdict": _ACCEPTED})
        )

    table_rules = TABLE_CONSTRAINTS | {"service_orders": _SERVICE_ORDER_CONSTRAINTS}
    writes: list[Write] = [ProgressMarker(_MODEL_CHECKS_NAME, base_version)]
    if keep_enforcing:
        writes.append(
            ProgressMarker(
                PERSISTENT_CHECKS_KEY,
                {
                    table: rules.checks(optional=["amount"])
                    for table, rules in table_rules.items()
                },
            )
        )
    for table, df in validated_tables.items():
        writes.append(Replace(table, df.filter(F.col("verdict") == _ACCEPTED)))
        writes.append(
            quarantine(f"model/{table}", df.filter(F.col("verdict") != _ACCEPTED))
        )
    warehouse.commit(
        *writes, checks={table: rules.checks() for table, rules in table_rules.items()}
    )

    written_dfs = (
        warehouse.read(path).selectExpr(
            f"'{table}' AS table_name", f"{verdict_expr} AS verdict"
        )
        for table in TABLE_CONSTRAINTS
        for path, verdict_expr in [
            (table, f"'{_ACCEPTED}'"),
            (f"quarantine/model/{table}", "verdict"),
        ]
    )
    return (
        union_all(written_dfs)
        .groupBy("table_name", "verdict")
        .agg(F.count("*").alias("row_count"))
    )


def _find_rejected_ids(
    warehouse: Warehouse, table: str, id_column: str, refused: Mapping[str, DataFrame]
) -> DataFrame:
    verdicts = _judged(warehouse, table, refused).select(id_column, "verdict")
    return materialize(verdicts.filter(F.col("verdict") != _ACCEPTED))


def _judged(
    warehouse: Warehouse, table: str, refused: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate a table and add a `verdict` column. `refused` maps each parent table to its rejected ids.

    Only distinct foreign keys are joined to the parent tables. The wide rows are then joined to the small set of
    invalid keys.
    """
    df = source_df = warehouse.read(table)
    conditions = TABLE_CONSTRAINTS[table].checks() | {"repeated": "false"}
    if table == "properties":
        invalid_orders = warehouse.read("service_orders").filter(
            _SERVICE_ORDER_CONSTRAINTS.checks()["bad_value"]
        )
        df = with_exists_flag(
            df, materialize(invalid_orders), ["property_id"], "has_bad_order"
        )
        conditions["bad_value"] = "has_bad_order"
    if table == "ownerships":
        open_ownerships = source_df.filter("end_date IS NULL").groupBy(
            "property_id", "person_id"
        )
        start_dates = open_ownerships.agg(
            F.expr("min(start_date) AS first_start"),
            F.expr("max(start_date) AS last_start"),
        )
        df = df.join(
            materialize(start_dates.filter("first_start < last_start")),
            ["property_id", "person_id"],
            "left",
        )
        conditions["repeated"] = "end_date IS NULL AND start_date > first_start"
    for column, parent in TABLE_CONSTRAINTS[table].references.items():
        orphan_keys = (
            source_df.select(column)
            .dropna()
            .distinct()
            .join(warehouse.read(parent), column, "left_anti")
        )
        invalid_keys = orphan_keys.selectExpr(column, "'orphan'").union(
            refused[parent].selectExpr(column, "'parent_refused'")
        )
        df = df.join(
            materialize(invalid_keys.toDF(column, f"{column}_fault").distinct()),
            column,
            "left",
        )
    fk_error_columns = ", ".join(
        ["NULL", *(f"{column}_fault" for column in TABLE_CONSTRAINTS[table].references)]
    )
    conditions |= {
        verdict: f"'{verdict}' IN ({fk_error_columns})"
        for verdict in ("orphan", "parent_refused")
    }
    verdict = first_matching_label(
        {name: F.expr(condition) for name, condition in conditions.items()}, _ACCEPTED
    )
    return df.select(*source_df.columns, verdict.alias("verdict"))
