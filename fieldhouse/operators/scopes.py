"""Select the team pages, seasons and events covered by each refresh scope."""

from collections.abc import Sequence
from datetime import UTC, datetime
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    expr,
    inline,
    least,
    lit,
    struct,
    when,
)

from fieldhouse.functions.endpoints import build_endpoint, extract_endpoint_param
from fieldhouse.functions.times import local_date
from fieldhouse.model.feeds import DETAIL_FEEDS, FEEDS, TEAM_FEED, Feed
from fieldhouse.model.tables import FIRST_SEASON
from fieldhouse.operators.payloads import IS_WELL_FORMED, is_in_feeds
from fieldhouse.operators.sequences import with_global_row_number

# The maximum number of team pages to request, the season with no events, and the number of days
# before its start and after its end during which an event still counts as active.
MAX_TEAM_PAGES = 50
SKIPPED_SEASONS = (2021,)
GRACE_DAYS = 1


class Scope(StrEnum):
    """The scope of a refresh. Only the live scope covers active events."""

    FULL = "full"
    YEAR = "year"
    LIVE = "live"

    @property
    def feeds(self) -> tuple[Feed, ...]:
        return DETAIL_FEEDS if self is Scope.LIVE else FEEDS


def current_season(run_time: datetime) -> int:
    return run_time.astimezone(UTC).year


def seasons_in_scope(scope: Scope, run_time: datetime) -> list[int]:
    """Return the seasons whose event listings the refresh requests."""
    last = current_season(run_time)
    first = FIRST_SEASON if scope is Scope.FULL else last
    return [
        season for season in range(first, last + 1) if season not in SKIPPED_SEASONS
    ]


def with_scopes(events: DataFrame, run_time: datetime) -> DataFrame:
    """Add each event's ``local_date``, ``is_active`` and an ``in_<scope>`` flag per scope."""
    today = local_date(lit(run_time), col("timezone"))
    is_active = today.between(
        date_sub("start_date", GRACE_DAYS), date_add("end_date", GRACE_DAYS)
    )
    is_current_season = col("year") == current_season(run_time)
    return events.withColumns(
        {
            "local_date": today,
            "is_active": is_active,
            "in_full": ~is_active,
            "in_year": is_current_season & ~is_active,
            "in_live": is_current_season & is_active,
        }
    )


def events_in_scope(events: DataFrame, scope: Scope, run_time: datetime) -> DataFrame:
    """Return the ``event_key`` of each event in the refresh scope."""
    return (
        with_scopes(events, run_time)
        .filter(f"in_{scope}")
        .selectExpr("key AS event_key")
    )


def with_endpoints(requests: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Expand each ``requested`` page, season or event to one row per ``feed`` and ``endpoint``."""
    endpoint_structs = [
        struct(
            lit(feed.name).alias("feed"),
            build_endpoint(feed, col("requested")).alias("endpoint"),
        )
        for feed in feeds
    ]
    return requests.select("*", inline(array(*endpoint_structs)))


def filter_listings_in_scope(
    responses: DataFrame, scope: Scope, run_time: datetime
) -> DataFrame:
    """Keep the team pages and season listings in the refresh scope."""
    page_or_season = col("requested").try_cast("int")
    is_in_scope = when(is_in_feeds([TEAM_FEED]), page_or_season < MAX_TEAM_PAGES)
    return responses.filter(
        is_in_scope.otherwise(page_or_season.isin(seasons_in_scope(scope, run_time)))
    )


def filter_details_in_scope(
    responses: DataFrame, events: DataFrame, scope: Scope, run_time: datetime
) -> DataFrame:
    """Keep the responses for ``events`` that are in the refresh scope."""
    event_keys = events_in_scope(events, scope, run_time).toDF("requested")
    return responses.join(event_keys, "requested", "left_semi")


def get_latest_pages(responses: DataFrame) -> DataFrame:
    """Return the ``seq`` and team count of each ``page``'s latest well-formed response.

    ``responses`` must include the ``teams`` array.
    """
    return (
        responses.filter(IS_WELL_FORMED)
        .groupBy(col("requested").try_cast("int").alias("page"))
        .agg(expr("max(seq) AS seq"), expr("max_by(size(teams), seq) AS n_teams"))
    )


def find_page_cutoff(pages: DataFrame) -> int:
    """Return the first page whose latest version is empty, capped at ``MAX_TEAM_PAGES``."""
    return (
        pages.filter("n_teams = 0")
        .agg(least(F.min("page"), lit(MAX_TEAM_PAGES)))
        .first()[0]
    )


def filter_before_page_cutoff(responses: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop team pages at or after the cutoff, and well-formed versions with no teams.

    Every well-formed page in the ``ledger`` had teams, so an earlier empty version of it is stale.
    """
    is_team_page = is_in_feeds([TEAM_FEED])
    non_empty_pages = ledger.filter(
        is_team_page & ~col("flaw").eqNullSafe("unsound")
    ).select(
        extract_endpoint_param(col("endpoint")).try_cast("int").alias("filled"),
        col("seq").alias("at"),
    )
    pages = get_latest_pages(responses.filter(is_team_page))
    cutoff = find_page_cutoff(
        pages.join(non_empty_pages, expr("page = filled AND seq < at"), "left_anti")
    )
    page_filter = f"try_cast(requested AS int) < {cutoff} AND (size(teams) > 0 OR NOT {IS_WELL_FORMED})"
    return responses.filter(~is_team_page | expr(page_filter))


def with_start_order(events: DataFrame) -> DataFrame:
    """Add ``start_order``, a 1-based row number ordered by start date, then event key."""
    return with_global_row_number(events, ["start_date", "key"], "start_order")
