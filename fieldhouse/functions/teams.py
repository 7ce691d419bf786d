"""Column expressions for team keys and alliance names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit

from fieldhouse.functions.text import parse_int_after_prefix

# The source API's prefixes for team keys and seeded alliances, and its placeholder team numbers.
TEAM_KEY_PREFIX = "frc"
ALLIANCE_PREFIX = "Alliance "
FIRST_PLACEHOLDER, LAST_PLACEHOLDER = 9970, 9999


def team_number(team_key: Column) -> Column:
    """Parse the number from a team key, or return null if the key is malformed."""
    return parse_int_after_prefix(TEAM_KEY_PREFIX, team_key)


def is_placeholder(number: Column) -> Column:
    """Check whether ``number`` is in the placeholder range, evaluating it once unlike ``between``."""
    midpoint = (FIRST_PLACEHOLDER + LAST_PLACEHOLDER) / 2
    return F.abs(number - midpoint) <= LAST_PLACEHOLDER - midpoint


def is_real_team(team_key: Column) -> Column:
    """Return a filter predicate that keeps well-formed, non-placeholder team keys."""
    return ~is_placeholder(team_number(team_key))


def alliance_name(name: Column, position: Column) -> Column:
    """Return the alliance's name, defaulting to ``Alliance <position>`` if it is null."""
    return coalesce(name, concat(lit(ALLIANCE_PREFIX), position.cast("string")))


def alliance_order(name: Column) -> Column:
    """Parse the seed from a name like ``Alliance 3``. Null for alliances named after a division."""
    return parse_int_after_prefix(ALLIANCE_PREFIX, name)
