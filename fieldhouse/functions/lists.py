"""Column expressions for arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    collect_list,
    element_at,
    lit,
    size,
    sort_array,
    transform,
    when,
)


def collect_sorted_list(value: Column | str) -> Column:
    """Aggregate a group's non-null values into an array in ascending order."""
    return sort_array(collect_list(value))


def is_listed(value: Column, values: Column) -> Column:
    """Check whether the array contains the value. Never null, even for null arrays or elements."""
    return coalesce(array_contains(values, value), lit(False))


def deduplicate_by_field(records: Column, field_name: str) -> Column:
    """Deduplicate an array of structs by a non-null field, keeping the first occurrence."""
    keys = records[field_name]
    distinct_keys = array_distinct(keys)
    deduplicated = transform(
        distinct_keys,
        lambda key: element_at(records, array_position(keys, key).cast("int")),
    )
    return when(size(distinct_keys) < size(records), deduplicated).otherwise(records)
