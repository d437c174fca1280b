"""Versioned table storage with atomic multi-table commits.

Most jobs update several tables together, such as a payment, its application and its invoice's status.
Plain Parquet has no transactions, so a job writes each table to a new directory and then adds a small commit
file to `_commits/` listing the current directories of every table. A job that fails before committing
has no visible effect, jobs never overwrite the files they are reading, and the input is never modified.

Directories use Hive-style partitioning, such as `meter_movements/written=<stamp>/month=2025-06`, so filters on those
columns benefit from partition pruning.
"""

import json
import logging
import time
import uuid
from collections.abc import Collection
from functools import cached_property, partial, reduce
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratebook import codes
from ratebook.schemas import (
    ID_COLUMNS,
    JOB_TABLES,
    OPEN,
    PARTITIONS,
    TABLES,
    conform_to_schema,
    get_schema_ddl,
    create_empty_df,
)
from ratebook.session import run_concurrently
from ratebook.sources.buckets import BucketSpec
from ratebook.sources.files import Folder
from ratebook.sources.ids import TakenIds
from ratebook.sources.inputs import has_input, read_input, stream_input
from ratebook.sources.scratch import get_checkpoint_dir
from ratebook.sources.writes import (
    Checks,
    ProgressMarker,
    OverwritePartitions,
    Replace,
    Write,
    checked,
)

log = logging.getLogger(__name__)

# Progress marker key for the checks enforced on all subsequent commits to the warehouse.
PERSISTENT_CHECKS_KEY = "checks"

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
}


class Warehouse:
    """The input tables in `data_dir`, overlaid with the changes committed to `out_dir`.

    `data_dir` may itself be the `out_dir` of upstream jobs. If `out_dir` is omitted, writes go to a new
    directory under `spark.checkpoint.dir`. Concurrent writers to the same `out_dir` are not supported.

    `version` is the number of commits in `out_dir`. `stamp` is the latest commit's timestamp and strictly increases.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        # Any job may need the checkpoint directory, so fail fast if the cluster has none configured.
        default_out_dir = (
            f"{get_checkpoint_dir(spark)}/ratebook-output-{uuid.uuid4().hex}"
        )
        self._data_location = data_dir
        self._out_location = out_dir or default_out_dir
        data_folder = Folder(spark, data_dir)
        input_commit = _read_latest_commit(data_folder)
        output_commit = _read_latest_commit(self.out) if out_dir else {}
        self.input = (
            Folder(spark, input_commit["input"]) if input_commit else data_folder
        )
        self.works_in_place = bool(output_commit) and input_commit == output_commit
        self._inherited = {} if self.works_in_place else input_commit
        self.version: int = output_commit.get("version", 0)
        self.stamp: int = max(
            commit.get("stamp", 0) for commit in (self._inherited, output_commit)
        )
        self._inputs: dict[tuple[str, str], DataFrame] = {}
        self._load(output_commit)

    @cached_property
    def out(self) -> Folder:
        """The output directory."""
        return Folder(self.spark, self._out_location)

    @property
    def location(self) -> str:
        """The path that a downstream job passes as `data_dir` to read the current tables."""
        return self.out.uri if self.version else self._data_location

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a table. Later commits do not affect the returned DataFrame."""
        if table not in self._tables and table not in PARTITIONS:
            return self.read_given(table)
        return drop_partition_columns(self.scan(table), table)

    def scan(self, table: str) -> DataFrame:
        """Read a table with its `schemas.PARTITIONS` columns and `written` (commit timestamp, or 0 for input rows)."""
        if table in self._tables and not self.includes_input(table):
            return self.scan_written(table)
        input_df = self._current_input(self.read_given(table), table).withColumn(
            "written", F.lit(0).cast("bigint")
        )
        return (
            input_df.unionByName(self.scan_written(table))
            if table in self._tables
            else input_df
        )

    def scan_written(self, table: str) -> DataFrame:
        """Like `scan`, but return only the rows written by jobs."""
        metadata = self._tables[table]
        schema = StructType.fromJson(metadata["schema"])
        if metadata.get("buckets"):
            return BucketSpec(*metadata["buckets"]).read(
                self.spark, *metadata["folders"], schema
            )
        for name, sql_type in {
            "written": "long",
            **dict.fromkeys(PARTITIONS.get(table, ()), "string"),
        }.items():
            schema.add(name, sql_type)
        reader = (
            self.spark.read.schema(schema)
            .format(metadata["format"])
            .options(**_FORMAT_OPTIONS[metadata["format"]])
        )
        paths_by_root = groupby(
            metadata["folders"], lambda path: path.rpartition("/written=")[0]
        )
        dfs = [reader.load(list(paths), basePath=root) for root, paths in paths_by_root]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else create_empty_df(self.spark, schema.toNullable().toDDL())
        )

    def read_given(self, table: str) -> DataFrame:
        """Read a table from the input directory, ignoring any changes committed by jobs."""
        if table not in TABLES:
            raise KeyError(f"no job has written a table named {table!r}")
        if table in JOB_TABLES:
            return create_empty_df(self.spark, get_schema_ddl(table))
        input_dir = self._tables.get(table, {}).get("extends") or self.input.uri
        if (input_dir, table) not in self._inputs:
            # Listing the files only once also gives the job a consistent snapshot while new files arrive.
            self._inputs[input_dir, table] = read_input(self.spark, input_dir, table)
        return self._inputs[input_dir, table]

    def stream_given(self, table: str, files_per_batch: int) -> DataFrame:
        """Read an input table as a file stream, excluding overwritten partitions."""
        stream_df = stream_input(self.spark, self.input.uri, table, files_per_batch)
        return drop_partition_columns(self._current_input(stream_df, table), table)

    def has(self, table: str) -> bool:
        """Return whether the table has been written by a job or exists in the input directory."""
        return table in self._tables or has_input(self.input, table)

    def read_or_empty(self, table: str) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table does not exist yet."""
        return (
            self.read(table)
            if self.has(table)
            else create_empty_df(self.spark, get_schema_ddl(table))
        )

    def includes_input(self, table: str) -> bool:
        """Return whether the table still includes rows from the input directory, as it does until a job replaces it."""
        return table not in self._tables or bool(self._tables[table].get("extends"))

    def changed_at(self, table: str) -> int:
        """Return the timestamp of the last commit that wrote to the table, or 0."""
        return self._tables.get(table, {}).get("changed_at", 0)

    def rewritten_at(self, table: str) -> int:
        """Return the timestamp of the last commit that replaced the table or overwrote partitions, or 0."""
        return self._tables.get(table, {}).get("rewritten_at", 0)

    def closed_parts(self, table: str, commit_ts: int) -> list[str]:
        """List the paths and overwritten partition values for the table's closed rows, for commits up to `commit_ts`.

        The result is stable as long as jobs only append rows or overwrite the open partition.
        """
        metadata = self._tables.get(table, {})
        input_files = (
            self.read_given(table).inputFiles() if self.includes_input(table) else []
        )
        written_paths = [
            path
            for path in metadata.get("folders", [])
            if _parse_write_stamp(path) <= commit_ts
        ]
        parts = [*input_files, *metadata.get("overwritten", []), *written_paths]
        return sorted(part for part in parts if part.rpartition("=")[2] != OPEN)

    def source_of(self, table: str) -> "Warehouse":
        """Return the warehouse that maintains a table: this one if it wrote it, else the latest state of `data_dir`."""
        owns_table = any(
            path.startswith(f"{self.out.uri}/")
            for path in self.folders().get(table, [])
        )
        return (
            self
            if owns_table or not self._inherited
            else Warehouse(self.spark, self._data_location)
        )

    def taken_ids(self, id_column: str) -> TakenIds:
        """Return the IDs in use, including those of orphaned, archived or quarantined rows and audited properties."""
        tables = ID_COLUMNS[id_column]
        removed_row_tables = {
            f"archive/{tables[0]}",
            f"quarantine/model/{tables[0]}",
        } & self._tables.keys()
        id_dfs = [
            self.read_or_empty(table).select(id_column)
            for table in (*tables, *removed_row_tables)
        ]
        if id_column == "property_id":
            property_audit_df = self.read_or_empty("audit_log").filter(
                F.col("entity") == codes.PROPERTY_ENTITY
            )
            id_dfs.append(
                property_audit_df.select(F.col("entity_key").try_cast("bigint"))
            )
        return TakenIds(
            reduce(lambda left, right: left.union(right), id_dfs), self._id_marks
        )

    def folders(self) -> dict[str, list[str]]:
        """Return the committed data directories of each table, for external readers."""
        return {
            table: list(metadata["folders"]) for table, metadata in self._tables.items()
        }

    def go_back_to(self, version: int, preserve: Collection[str] = ()) -> None:
        """Roll back to an earlier version, except for the tables and progress markers named in `preserve`.

        The rollback is persisted by the next commit.
        """
        tables = {
            name: metadata
            for name, metadata in self._tables.items()
            if name in preserve
        }
        progress = {
            name: value for name, value in self.progress.items() if name in preserve
        }
        self._load(
            json.loads(self.out.read_text(_commit_file_path(version)))
            if version
            else {}
        )
        self._tables |= tables
        self.progress |= progress

    def commit(
        self,
        *writes: Write,
        progress: dict[str, Any] | None = None,
        checks: Checks | None = None,
    ) -> None:
        """Execute the writes concurrently, then commit them and the progress markers atomically.

        Nothing is committed if a written row violates `checks`, which default to the warehouse's persistent checks.
        """
        markers = {
            write.name: write.value
            for write in writes
            if isinstance(write, ProgressMarker)
        }
        writes = [write for write in writes if not isinstance(write, ProgressMarker)]
        tables = [write.table for write in writes]
        if len(set(tables)) < len(tables):
            raise ValueError(f"a commit may write each table only once: {tables}")
        version = self.version + 1
        commit_ts = max(self.stamp + 1, time.time_ns() // 1000)
        execute_write = partial(
            self._write,
            commit_ts,
            checks or self.progress.get(PERSISTENT_CHECKS_KEY, {}),
        )
        table_metadata = run_concurrently(
            self.spark, *(partial(execute_write, write) for write in writes)
        )
        commit = {
            "version": version,
            "stamp": commit_ts,
            "input": self.input.uri,
            "tables": self._tables | dict(zip(tables, table_metadata, strict=True)),
            "progress": self.progress | markers | (progress or {}),
            "id_marks": self._id_marks,
        }
        self.out.create_text(_commit_file_path(version), json.dumps(commit))
        self.version, self.stamp, self._tables, self.progress = (
            version,
            commit_ts,
            commit["tables"],
            commit["progress"],
        )
        log.info("commit %d in %s wrote %s", version, self.out.uri, ", ".join(tables))

    def _load(self, commit: dict) -> None:
        self._tables: dict[str, dict] = self._inherited.get("tables", {}) | commit.get(
            "tables", {}
        )
        self.progress: dict[str, Any] = self._inherited.get(
            "progress", {}
        ) | commit.get("progress", {})
        self._id_marks: dict[str, int] = self._inherited.get(
            "id_marks", {}
        ) | commit.get("id_marks", {})

    def _current_input(self, df: DataFrame, table: str) -> DataFrame:
        """Add any missing partition columns to the input rows and filter out overwritten partitions."""
        missing_columns = {
            name: expr
            for name, expr in partition_columns(table).items()
            if name not in df.columns
        }
        df, overwritten = df.withColumns(missing_columns), self._tables.get(
            table, {}
        ).get("overwritten")
        return (
            df.filter(~F.col(next(iter(PARTITIONS[table]))).isin(overwritten))
            if overwritten
            else df
        )

    def _write(self, commit_ts: int, checks: Checks, write: Write) -> dict:
        """Write to a new directory and return the table's metadata for the commit file."""
        table = write.table
        output_path = f"{self.out.uri}/{write.table}/written={commit_ts}"
        df = conform_to_schema(write.rows, table) if table in TABLES else write.rows
        write_spec = write if isinstance(write, Replace) else Replace(table, df)
        with checked(table, df, checks.get(table, {})) as observed_df:
            new_paths = self._save(write_spec, observed_df, output_path)
        schema = drop_partition_columns(df, table).schema.jsonValue()
        metadata = {
            "format": write_spec.file_format,
            "schema": schema,
            "folders": new_paths,
            "changed_at": commit_ts,
        }
        if isinstance(write, Replace):
            return metadata | {"rewritten_at": commit_ts, "buckets": write_spec.buckets}
        previous = self._tables.get(
            table, {"folders": [], "extends": self.has(table) and self.input.uri}
        )
        overwritten = (
            set(write.partitions) if isinstance(write, OverwritePartitions) else set()
        )
        retained_paths = [
            path
            for path in previous["folders"]
            if path.rpartition("=")[2] not in overwritten
        ]
        if overwritten:
            metadata |= {
                "rewritten_at": commit_ts,
                "overwritten": sorted(
                    overwritten.union(previous.get("overwritten", []))
                ),
            }
        return previous | metadata | {"folders": retained_paths + new_paths}

    def _save(self, write_spec: Replace, df: DataFrame, path: str) -> list[str]:
        if columns := partition_columns(write_spec.table):
            df.withColumns(columns).write.partitionBy(*columns).parquet(path)
            return [f"{path}/{name}" for name in Folder(self.spark, path).names("*=*")]
        if write_spec.buckets:
            write_spec.buckets.write(df, path)
            return [path]
        df.write.save(
            path,
            write_spec.file_format,
            partitionBy=list(write_spec.partition_by),
            **_FORMAT_OPTIONS[write_spec.file_format],
        )
        if write_spec.file_format == "json":
            # Empty JSON Lines output has no column names, so store them in a sidecar file.
            Folder(self.spark, path).create_text(
                "_columns.json", json.dumps(df.columns)
            )
        return [path]


class EmptyWarehouse:
    """Warehouse stub in which every table is empty."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def read(self, table: str) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_empty_df(self.spark, get_schema_ddl(table))

    scan = read_or_empty = read

    def taken_ids(self, id_column: str) -> TakenIds:
        """Return an empty set of IDs."""
        return TakenIds(create_empty_df(self.spark, f"{id_column} bigint"))


TableSource = Warehouse | EmptyWarehouse


def partition_columns(table: str) -> dict[str, Column]:
    """Return the table's partition column expressions, keyed by column name."""
    return {name: F.expr(expr) for name, expr in PARTITIONS.get(table, {}).items()}


def get_affected_partitions(table: str, df: DataFrame) -> list[str]:
    """Return the distinct partition values of the given rows, such as key buckets or date periods."""
    return [
        partition
        for (partition,) in df.select(*partition_columns(table).values())
        .distinct()
        .collect()
    ]


def repartition_for_write(df: DataFrame, table: str) -> DataFrame:
    """Rebalance rows by the table's partition columns to avoid writing many small files per partition."""
    return df.withColumns(partition_columns(table)).hint(
        "rebalance", *PARTITIONS[table]
    )


def drop_partition_columns(df: DataFrame, table: str) -> DataFrame:
    """Drop the `written` and partition columns added by `Warehouse.scan`."""
    return df.drop("written", *PARTITIONS.get(table, ()))


def _parse_write_stamp(path: str) -> int:
    return int(path.rpartition("/written=")[2].partition("/")[0])


def _commit_file_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _read_latest_commit(folder: Folder) -> dict:
    """Return the latest commit, or `{}` if there is none. Versions are contiguous, so exponential search finds it."""
    version, step = 0, 1
    while step:
        if folder.has(_commit_file_path(version + step)):
            version, step = version + step, step * 2
        else:
            step //= 2
    return json.loads(folder.read_text(_commit_file_path(version))) if version else {}
