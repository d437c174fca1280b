"""Readers for the input directory, which has one Parquet file or directory per table, named `<table>.parquet`.

Five child tables are stored as array columns of their parent tables and are exploded on read into one row
per non-null element. Movements and payments may be partitioned by `month=yyyy-mm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.functions.amounts import or_zero
from ratebook.functions.invoices import line_quantity, line_subtotal
from ratebook.schemas import INPUT_TABLES, PARTITIONS, get_schema_ddl
from ratebook.sources.files import Folder

# Child table -> (parent table, array column, element type).
_NESTED_TABLES = {
    "user_properties": ("portal_users", "parcels", "string"),
    "meters": (
        "properties",
        "meters",
        "struct<serial: string, active: boolean, listed_on: date>",
    ),
    "property_charges": (
        "properties",
        "charges",
        "struct<code: string, active: boolean>",
    ),
    "service_orders": (
        "properties",
        "service_orders",
        "struct<kind: string, ordered_at: timestamp_ntz, status: string, closed_at: timestamp_ntz>",
    ),
}
_PARENT_TABLES = {"invoice_lines": "invoices"} | {
    child: parent for child, (parent, _, _) in _NESTED_TABLES.items()
}


def has_input(input_dir: Folder, table: str) -> bool:
    """Return whether the table exists in the input directory."""
    return table in INPUT_TABLES and input_dir.has(
        f"{_PARENT_TABLES.get(table, table)}.parquet"
    )


def read_input(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if table == "invoice_lines":
        return explode_invoice_lines(read_input(spark, input_dir, "invoices"))
    if table not in _NESTED_TABLES:
        df = spark.read.schema(get_schema_ddl(table)).parquet(
            f"{input_dir}/{table}.parquet"
        )
        return df.drop(
            *set(df.columns).difference(INPUT_TABLES[table], PARTITIONS.get(table, ()))
        )
    parent, array_column, element_type = _NESTED_TABLES[table]
    parent_key = next(iter(INPUT_TABLES[parent]))
    return (
        spark.read.schema(f"{parent_key} bigint, {array_column} array<{element_type}>")
        .parquet(f"{input_dir}/{parent}.parquet")
        .selectExpr(parent_key, f"explode({array_column}) AS entry")
        .filter("entry IS NOT NULL")
        .selectExpr(
            parent_key, "entry.*" if element_type.startswith("struct") else "entry"
        )
        .toDF(*INPUT_TABLES[table])
    )


def stream_input(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    reader = spark.readStream.schema(get_schema_ddl(table)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source accepts a single file only through a glob pattern, so use one that matches the exact name.
    return reader.parquet(f"{input_dir}/{{{table}.parquet}}")


def explode_invoice_lines(invoices: DataFrame) -> DataFrame:
    """Explode invoices into one row per line item, filling defaults and computing the subtotal."""
    line = F.col("line")
    return (
        invoices.select(
            "invoice_id", "issue_date", F.explode("line_items").alias("line")
        )
        .filter(line.isNotNull())
        .select(
            "invoice_id",
            "issue_date",
            line["code"].alias("code"),
            line_quantity(line).alias("quantity"),
            or_zero(line["unit_price"]).alias("unit_price"),
            line_subtotal(line).alias("subtotal"),
        )
    )
