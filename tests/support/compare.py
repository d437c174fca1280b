"""Helpers for comparing Spark results with DuckDB or pure-Python reference results."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

import ratebook

SQL_FILES = {
    file.stem: file
    for file in sorted(Path(ratebook.__file__).parent.glob("*/sql/*.sql"))
}


def collect_dicts(df: DataFrame, *columns: str) -> list[dict]:
    """Collect a DataFrame's rows as dicts, optionally selecting only the given columns."""
    return (df.select(*columns) if columns else df).toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (tuple(row.values()) for row in collect_dicts(df, *columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def query(data_dir: str, sql: str) -> list[dict]:
    """Run SQL in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(table_path.stem)
        result = conn.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def run_reference_sql(data_dir: str, job_name: str) -> list[dict]:
    """Run a job's reference SQL in DuckDB and return the rows."""
    return query(data_dir, SQL_FILES[job_name].read_text(encoding="utf-8"))


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order.

    Floats are rounded to 12 decimal places; all other values must match exactly.
    """

    def to_multiset(rows: Iterable[dict]) -> Counter:
        return Counter(
            tuple(
                (name, round(value, 12) if isinstance(value, float) else value)
                for name, value in sorted(row.items())
            )
            for row in rows
        )

    actual_counts = to_multiset(
        collect_dicts(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected rows: {unexpected[:2]}\n{len(missing)} missing: {missing[:2]}"
        )


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and return the total number of shuffle records written."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return total


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
