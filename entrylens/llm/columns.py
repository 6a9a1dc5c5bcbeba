"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_LONG = 2**63 - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if it is used repeatedly or inside a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def non_blank_lines(text: Column) -> Column:
    """Return the lines of the text that contain at least one word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null sort key that orders documents by id, nulls last, and distinguishes texts sharing an id."""
    sort_id = F.coalesce(F.col(id_column).cast("long"), F.lit(_MAX_LONG))
    return F.struct(
        sort_id.alias("position"), F.xxhash64(id_column, text_column).alias("variant")
    )


def assign_fold(id_column: str, num_folds: int) -> Column:
    """Assign each row a fold: the CRC-32 of its id as a string, modulo `num_folds`. Null ids get fold -1."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % num_folds, F.lit(-1))
