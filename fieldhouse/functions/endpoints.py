"""Column expressions for building and parsing endpoint paths."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, split_part, when

from fieldhouse.functions.text import fully_matches
from fieldhouse.model.feeds import FEEDS, Feed

OTHER_FEED = "other"


def build_endpoint(feed: Feed, param: Column) -> Column:
    """Build the feed's endpoint path for a page, season or tournament."""
    prefix, suffix = feed.template.split("{}")
    return concat(lit(prefix), param.cast("string"), lit(suffix))


def extract_endpoint_param(endpoint: Column) -> Column:
    """Extract the page, season or tournament parameter, which is always the second path segment."""
    return split_part(endpoint, lit("/"), lit(3))


def get_feed_name(endpoint: Column, feeds: Sequence[Feed] = FEEDS) -> Column:
    """Return the name of the endpoint's feed, or ``other`` if it matches none of ``feeds``."""
    cases = [when(_matches_feed(feed, endpoint), feed.name) for feed in feeds]
    return coalesce(*cases, lit(OTHER_FEED))


def _matches_feed(feed: Feed, endpoint: Column) -> Column:
    """Match the feed's template, checking the suffix or prefix first so most paths skip the regex."""
    prefix, suffix = feed.template.split("{}")
    affix_matches = endpoint.endswith(suffix) if suffix else endpoint.startswith(prefix)
    return affix_matches & fully_matches(endpoint, prefix + feed.parameter + suffix)
