"""Helpers for creating and repartitioning small DataFrames."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def create_small_df(
    spark: SparkSession, rows: list[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model coefficients, without starting a Python worker."""
    if not rows:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=schema.names), schema)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions to use all cores. Call before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
