"""Build SQL predicates from a table's declared validation rules.

They apply to flat rows or to a response's array of rows, which is named after the table.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from fieldhouse.model.tables import Field, Table

# Returns the SQL predicate for a value violating the field's rule, or None if it has no such rule.
type Rule = Callable[[Field, str], str | None]


def is_missing(field: Field, value: str) -> str | None:
    return f"{value} IS NULL" if field.required else None


def is_out_of_bounds(field: Field, value: str) -> str | None:
    bounds = {"<": field.minimum, ">": field.maximum}
    conditions = [
        f"{value} {op} {bound}" for op, bound in bounds.items() if bound is not None
    ]
    return " OR ".join(conditions) or None


def is_off_pattern(field: Field, value: str) -> str | None:
    return rf"{value} NOT RLIKE r'\A(?:{field.pattern})\z'" if field.pattern else None


def violating_values_sql(table: Table, rule: Rule) -> dict[str, str]:
    """Map each column that has the rule to SQL for its violating values in an array of rows.

    Bounded members of nested arrays are combined and reported under the member's name.
    """
    exprs_by_column = defaultdict(list)
    for field in table.fields:
        if is_violation := rule(field, "value"):
            name, values = field.name, f"{table.name}.{field.name}"
            if field.bounded_member:
                name = field.bounded_member
                values = f"flatten(array_compact({values})).{name}"
            exprs_by_column[name].append(f"filter({values}, value -> {is_violation})")
    return {
        name: f"concat({', '.join(exprs)})" for name, exprs in exprs_by_column.items()
    }


def has_missing_required_sql(table: Table) -> str:
    """Return SQL that checks an array of rows for nulls in required columns."""
    is_null = " OR ".join(f"one.{name} IS NULL" for name in table.required_columns)
    return f"exists({table.name}, one -> {is_null})"


def has_duplicate_key_sql(table: Table) -> str:
    """Return SQL that checks an array of rows for duplicate keys.

    Full keys are compared only if two hashes are equal.
    """
    key = ", ".join(f"one.{name}" for name in table.key)
    return " AND ".join(
        f"size(array_distinct(transform({table.name}, one -> {key_expr}))) < size({table.name})"
        for key_expr in (f"xxhash64({key})", f"to_json(array({key}))")
    )


def value_lists_sql(table: Table, columns: Sequence[str]) -> str:
    """Return SQL that maps each row to an array of ``columns``, skipping rows where any is null."""
    all_not_null = " AND ".join(f"one.{name} IS NOT NULL" for name in columns)
    return f"transform(filter({table.name}, one -> {all_not_null}), one -> {_values_array_sql(columns)})"


def select_with_row_key(df: DataFrame, table: Table, *columns: str) -> DataFrame:
    """Select ``table_name`` and ``row_key``, which identify a row in reports, plus ``columns``."""
    row_key = f"concat_ws('|', {', '.join(table.key)}) AS row_key"
    return df.selectExpr(f"'{table.name}' AS table_name", row_key, *columns)


def _values_array_sql(columns: Sequence[str]) -> str:
    return f"array({', '.join(f'one.{name}' for name in columns)})"
