"""Column expressions for strings."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, substr, when


def fully_matches(text: Column, pattern: str) -> Column:
    """Check whether the regex matches the whole string. Unlike ``$``, rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_int_after_prefix(prefix: str, text: Column) -> Column:
    """Parse ``<prefix><digits>`` as a 32-bit integer, or return null on mismatch or overflow."""
    digits = substr(text, lit(len(prefix) + 1))
    return when(fully_matches(text, rf"\Q{prefix}\E[0-9]+"), digits.try_cast("int"))
