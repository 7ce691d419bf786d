"""Handling of late-arriving responses.

A response is *late* if a newer one from the same endpoint has already been processed. It is
inserted into the endpoint's etag sequence, and the newer responses are re-evaluated. One that was
skipped for a repeated etag may now be a change, and is loaded. One that was loaded may now repeat
the late response's etag, and no longer counts as the source of its rows. A response's original
validation result and team filtering are not re-evaluated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, expr, min_by

from fieldhouse.operators.frames import (
    large,
    get_latest_per_key,
    aggregate_by_key,
    union_all,
)
from fieldhouse.operators.validation import assign_outcomes


def get_latest_entries(ledger: DataFrame) -> DataFrame:
    """Return the latest revision of each response's ledger entry."""
    return get_latest_per_key(ledger, ["seq"], expr("coalesce(revision, 0)"))


def find_newer_responses(responses: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return ledger entries to revise: those newer than their endpoint's oldest incoming response."""
    oldest = aggregate_by_key(
        responses, ["endpoint"], oldest=F.min("seq"), arrival=F.min("run_time")
    )
    newer = get_latest_entries(
        ledger.join(large(oldest), "endpoint").filter("seq > oldest")
    )
    return (
        newer.withColumn("revision", expr("coalesce(revision, 0) + 1"))
        .drop("oldest", "run_time", "reason", "effect")
        .withColumnsRenamed(
            {
                "arrival": "run_time",
                "previous_etag": "etag_was",
                "outcome": "outcome_was",
            }
        )
    )


def build_ledger_entries(
    validated: DataFrame, newer: DataFrame | None, etags: DataFrame, blocks: str
) -> DataFrame:
    """Build ledger entries for validated responses and ``newer`` ones whose previous etag changes.

    ``newer`` is the output of :func:`find_newer_responses`, or None if there are no such responses.
    """
    if newer is None:
        with_outcomes = assign_outcomes(validated, etags, blocks)
        return with_outcomes.selectExpr(
            "*", "false AS is_late", "int(outcome = 'loaded') AS effect"
        )
    replay_bounds = aggregate_by_key(
        newer, ["endpoint"], start=min_by("etag_was", "seq"), newest=F.max("seq")
    )
    initial_etags = (
        etags.join(replay_bounds, "endpoint", "left_anti")
        .select("endpoint", "etag")
        .union(replay_bounds.select("endpoint", "start"))
    )
    incoming = validated.join(replay_bounds, "endpoint", "left").selectExpr(
        *validated.columns, "(seq < newest) IS TRUE AS is_late"
    )
    return (
        assign_outcomes(union_all([incoming, newer]), initial_etags, blocks)
        .filter("outcome_was IS NULL OR previous_etag IS DISTINCT FROM etag_was")
        .withColumn(
            "effect", expr("int(outcome = 'loaded') - int(outcome_was <=> 'loaded')")
        )
    )


def get_loaded_in_spans(ledger: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the loaded responses within the given ``seq`` ranges.

    A range applies to its ``endpoint`` or, if that is null, to its whole ``feed``. Each response
    gets the ``run_time`` of its range.
    """
    keyed_spans = spans.withColumn("owner", coalesce("endpoint", "feed"))
    bounds = {"low": F.min("low"), "high": F.max("high"), "run_time": F.min("run_time")}
    in_range = (
        ledger.drop("run_time")
        .withColumn("owner", explode(array("endpoint", "feed")))
        .join(aggregate_by_key(keyed_spans, ["owner"], **bounds), "owner")
        .filter("seq BETWEEN low AND high")
    )
    return get_latest_entries(in_range.select(*ledger.columns)).filter(
        "outcome = 'loaded'"
    )
