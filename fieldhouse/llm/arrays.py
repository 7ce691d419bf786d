"""Column expressions for array columns. All are subquadratic in the array length.

A *span* is a struct with a zero-based ``start`` and an exclusive ``end``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    get,
    ifnull,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    An expression inlined in a lambda would be re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from zero (inclusive) to ``count`` (exclusive)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums with a Hillis-Steele scan, doubling the stride each pass."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(sums, lambda x, i: x + ifnull(get(sums, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        return aggregate(
            index_range(ceil(log2(size(values))).cast("int")), values, scan_step
        )

    return let(numbers, scan)


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, keeping the other fields of each group's first span.

    Starts and ends are sorted independently. A new group begins wherever a start is greater than
    the previous end.
    """

    def merge_sorted(sorted_spans: Column, ends: Column) -> Column:
        def is_group_start(i: Column) -> Column:
            return ifnull(get(sorted_spans, i)["start"] > get(ends, i - 1), lit(True))

        return zip_with(
            F.filter(sorted_spans, lambda _, i: is_group_start(i)),
            F.filter(ends, lambda _, i: is_group_start(i + 1)),
            lambda first_span, end: first_span.withField("end", end),
        )

    return let(
        sort_array(spans),
        lambda sorted_spans: let(
            sort_array(sorted_spans["end"]),
            lambda ends: merge_sorted(sorted_spans, ends),
        ),
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the possibly empty gaps before, between and after already merged spans."""
    return transform(
        index_range(size(spans) + 1),
        lambda i: span(
            ifnull(get(spans, i - 1)["end"], lit(0)),
            ifnull(get(spans, i)["start"], length),
        ),
    )


def total_span_length(spans: Column) -> Column:
    """Return the number of positions covered by already merged spans."""
    return total(transform(spans, lambda s: s["end"] - s["start"]))
