"""Column expressions for key/value bags: (key, typed value) arrays that may be null or contain nulls or duplicate keys.

These expressions avoid higher-order functions. Spark interprets those outside whole-stage code generation, which
makes them several times slower on the hot path that runs for every hit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _get_first_value(keys: Column, key: str, values: Column) -> Column:
    return F.get(values, F.array_position(keys, key).cast("int") - 1)


def first_integer(entries: Column, key: str) -> Column:
    """Return the integer value of the first entry with the given key."""
    return _get_first_value(entries["key"], key, entries["value"]["int_value"])


def first_string(entries: Column, key: str) -> Column:
    """Return the string value of the first entry with the given key."""
    return _get_first_value(entries["key"], key, entries["value"]["string_value"])


def sorted_string_entries(entries: Column) -> Column:
    """Return (key, text) pairs in descending order, so each key's maximum string value comes first."""
    return F.sort_array(
        F.arrays_zip(
            entries["key"].alias("key"), entries["value"]["string_value"].alias("text")
        ),
        asc=False,
    )


def max_string(sorted_entries: Column, key: str) -> Column:
    """Return the maximum non-null string value for a key, given the output of `sorted_string_entries`."""
    return _get_first_value(sorted_entries["key"], key, sorted_entries["text"])


def entry_count(entries: Column) -> Column:
    """Return the number of entries, or 0 for a null array."""
    return F.coalesce(F.array_size(entries), F.lit(0)).cast("bigint")


def has_duplicate_key(entries: Column, key: str) -> Column:
    """Return whether the key appears more than once. The result is never null."""
    return (
        entry_count(entries["key"]) - entry_count(F.array_remove(entries["key"], key))
        > 1
    )
