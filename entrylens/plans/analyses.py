"""Run named queries against a site's shards, date range and settings, and write the results."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from entrylens.catalog import named_queries
from entrylens.dataset import Source
from entrylens.runtime import small_scan_tasks
from entrylens.sources.files import Location


def run_analyses(
    spark: SparkSession, query_names: Sequence[str], source: Source, target: str
) -> None:
    """Write the result of each named query as plain Parquet to `<target>/<name>`.

    Nothing is written if any query name is unknown or any output path already exists.
    """
    if unknown_names := sorted(set(query_names) - named_queries().keys()):
        raise ValueError(f"there is no query named {', '.join(unknown_names)}")
    output_paths = {name: f"{target.rstrip('/')}/{name}" for name in query_names}
    if existing_paths := [
        path for path in output_paths.values() if Location(spark, path).exists()
    ]:
        raise FileExistsError(f"{', '.join(existing_paths)} would be overwritten")
    with small_scan_tasks(spark):
        for name, path in output_paths.items():
            named_queries()[name](spark, source).write.parquet(path)
