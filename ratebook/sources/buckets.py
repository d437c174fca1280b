"""Bucketed, sorted Parquet storage. Tables with the same bucket key and bucket count join without a shuffle.

Spark reads bucketing metadata only from its catalog. This library stores it in the commit file and temporarily
registers the directory as an external table, so no persistent metastore is needed. Dropping an external table does
not delete its files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class BucketSpec(NamedTuple):
    """Bucketing layout: rows are hashed by `key` into `number` files, each sorted by `key`."""

    key: str
    number: int

    def write(self, df: DataFrame, path: str) -> None:
        """Write bucketed Parquet, repartitioning first so that each task writes one bucket as a single file."""
        writer = (
            df.repartition(self.number, self.key)
            .write.bucketBy(self.number, self.key)
            .sortBy(self.key)
        )
        with _temp_table_name(df.sparkSession) as name:
            writer.saveAsTable(name, format="parquet", path=path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a directory produced by `write` as a bucketed table."""
        bucket_clause = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.number} BUCKETS"
        schema_ddl = schema.toNullable().toDDL()
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema_ddl}) USING parquet {bucket_clause} LOCATION '{escaped_path}'"
            )
            return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"ratebook_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
