"""Helpers for running this package's NumPy code on Spark executors."""

import io
import uuid
import zipfile
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from entrylens.llm.arrays import iter_slices
from entrylens.runtime import shared_folder
from entrylens.sources.files import Location

_PACKAGE = Path(__file__).parents[1]

_shipped_application_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so that current and future executors can import it without installing it."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_application_ids or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    path = f"{shared_folder(spark).rstrip('/')}/entrylens-{uuid.uuid4().hex}.zip"
    Location(spark, path).write_bytes(buffer.getvalue())
    sc.addPyFile(path)
    _shipped_application_ids.add(sc.applicationId)


def apply_in_slices(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *other_columns: Column,
) -> Column:
    """Apply `func` to the columns as an Arrow UDF, processing a few megabytes of `text` at a time."""
    ship_package(SparkSession.active())

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(array[row_slice] for array in arrays))
                for row_slice in iter_slices(arrays[0])
            ]
        )

    return F.arrow_udf(process_batch, return_type)(text, *other_columns)
