"""Helpers for comparing Spark results with expected rows or DuckDB results, and for collecting execution metrics."""

import json
import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from entrylens.definitions import build_sql_query

TABLES = (
    "web_hits",
    "hit_feed",
    "funnel_report",
    "tracking_codes",
    "funnel_settings",
    "erasure_requests",
)


class Stopped(Exception):
    """Raised to simulate a killed job."""


class Site:
    """A directory of Parquet input tables, registered as DuckDB views."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self._connection = duckdb.connect()
        for table in TABLES:
            if (path := Path(folder, f"{table}.parquet")).exists():
                self._connection.read_parquet(str(path)).create_view(table)

    def table(self, sql: str) -> pa.Table:
        return self._connection.sql(sql).to_arrow_table()

    def expected(self, name: str) -> pa.Table:
        """Run one of the library's SQL definitions in DuckDB and return the result."""
        return self.table(build_sql_query(name))

    def select(self, sql: str, *cte_names: str) -> list[tuple]:
        """Run a query with the named SQL definitions available as CTEs and return its rows."""
        ctes = ", ".join(f"{name} AS ({build_sql_query(name)})" for name in cte_names)
        return self._connection.execute(f"WITH {ctes} SELECT * FROM ({sql})").fetchall()


class Work:
    """Initial physical plans and task metrics, keyed by Spark SQL execution ID."""

    def __init__(self, plans: dict[str, str], tasks: list[tuple[str, dict]]) -> None:
        self.plans, self.tasks = plans, tasks

    def of_plans(self, pattern: str) -> "Work":
        plans = {
            execution_id: plan
            for execution_id, plan in self.plans.items()
            if re.search(pattern, plan)
        }
        return Work(
            plans,
            [
                (execution_id, task)
                for execution_id, task in self.tasks
                if execution_id in plans
            ],
        )

    def planned(self, pattern: str) -> bool:
        return bool(self.of_plans(pattern).plans)

    @property
    def shuffled_bytes(self) -> int:
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for _, task in self.tasks
        )

    @property
    def shuffled_rows(self) -> int:
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for _, task in self.tasks
        )

    @property
    def written_bytes(self) -> int:
        return sum(task["Output Metrics"]["Bytes Written"] for _, task in self.tasks)

    @property
    def rows_scanned(self) -> int:
        return sum(task["Input Metrics"]["Records Read"] for _, task in self.tasks)

    @property
    def most_rows_scanned(self) -> int:
        return max(task["Input Metrics"]["Records Read"] for _, task in self.tasks)


@contextmanager
def measured(spark: SparkSession, log_dir: Path) -> Iterator[Work]:
    """Write a Spark event log to `log_dir` while the block runs. The yielded metrics are only populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Work({}, [])
    stage_to_execution = {}
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "events").read_text().splitlines()):
        if event["Event"].endswith("SQLExecutionStart"):
            metrics.plans[str(event["executionId"])] = event["physicalPlanDescription"]
        elif event["Event"] == "SparkListenerJobStart":
            stage_to_execution |= dict.fromkeys(
                event["Stage IDs"], event["Properties"].get("spark.sql.execution.id")
            )
        elif "Task Metrics" in event:
            metrics.tasks.append(
                (stage_to_execution.get(event["Stage ID"]), event["Task Metrics"])
            )


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by value."""
    result = result.select(list(columns)) if columns else result
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing doubles with a tolerance."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows_of(actual), rows_of(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def list_files(directory: Path | str) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}


def final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is not None, type(value).__name__, value)
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
