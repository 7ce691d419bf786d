"""Parse the response log into typed payloads.

A status-200 response is *well-formed* if its body is one complete JSON value that matches its feed's
schema. The bodies ``null`` and ``[]`` are well-formed in every feed and contain no records.
"""

from collections.abc import Callable, Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    count,
    json_object_keys,
    size,
    struct,
    when,
)

from fieldhouse.functions.endpoints import get_feed_name, extract_endpoint_param
from fieldhouse.functions.json_text import (
    get_envelope_value,
    is_intact,
    is_json,
    parse_json_envelope,
)
from fieldhouse.functions.text import fully_matches
from fieldhouse.model.feeds import OK, Feed
from fieldhouse.operators.frames import (
    MAX_BROADCAST_ROWS,
    is_broadcastable,
    large,
    get_latest_per_key,
    repartition_small_scan,
    with_pushdown_barrier,
)
from fieldhouse.runtime import checkpoint, write_with_metrics

IS_WELL_FORMED = "verdict IN ('ok', 'empty')"

_WHITESPACE_PATTERN = r"[ \t\r\n]*"


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per ``seq``."""
    return responses.dropDuplicates(["seq"])


def deduplicate_scan(responses: DataFrame) -> DataFrame:
    """Deduplicate a scan like :func:`deduplicate_responses`, shuffling only the duplicated bodies.

    Duplicates are found from ``seq`` alone. If there are too many to broadcast, all bodies are shuffled.
    """
    duplicates_query = (
        responses.groupBy("seq").count().filter("count > 1").select("seq")
    )
    duplicate_seqs, metrics = write_with_metrics(
        duplicates_query, checkpoint, n_rows=count("*")
    )
    if not metrics["n_rows"]:
        return repartition_small_scan(responses)
    if metrics["n_rows"] > MAX_BROADCAST_ROWS:
        return deduplicate_responses(responses)
    unique, duplicates = (
        responses.join(broadcast(duplicate_seqs), "seq", how)
        for how in ("left_anti", "left_semi")
    )
    return repartition_small_scan(unique).unionByName(deduplicate_responses(duplicates))


def is_in_feeds(feeds: Sequence[Feed]) -> Column:
    """Return a predicate that is true where the ``feed`` column names one of ``feeds``."""
    return col("feed").isin([feed.name for feed in feeds])


def select_feed_responses(log: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Select the feeds' status-200 responses, with their ``feed`` and ``requested`` parameter.

    If the log has a ``feed`` column, as the archive does, only these feeds' partitions are read.
    """
    endpoint = col("endpoint")
    derived_cols = {"requested": extract_endpoint_param(endpoint)}
    if "feed" not in log.columns:
        derived_cols["feed"] = get_feed_name(endpoint, feeds)
    ok_responses = log.filter(f"status = {OK}").drop("status", "fetch_date")
    return ok_responses.withColumns(derived_cols).filter(is_in_feeds(feeds))


def with_bodies(
    headers: DataFrame,
    read_log_since: Callable[[int], DataFrame],
    feeds: Sequence[Feed],
) -> DataFrame:
    """Join each response's ``body`` onto ``headers`` by ``seq``, or null if the feeds have no match.

    ``read_log_since`` must return at least every log row from the given ``seq`` onwards. Selecting
    responses by their headers avoids shuffling bodies and lets the scan skip older row groups.
    """
    headers, metrics = write_with_metrics(
        headers, checkpoint, n_rows=count("*"), first=F.min("seq")
    )
    if not metrics["n_rows"]:
        return headers.selectExpr("*", "string(NULL) AS body")
    recent = select_feed_responses(read_log_since(metrics["first"]), feeds).filter(
        col("seq") >= metrics["first"]
    )
    header_seqs = (broadcast if is_broadcastable(metrics["n_rows"]) else large)(
        headers.select("seq")
    )
    bodies = recent.select("seq", "body").join(header_seqs, "seq", "left_semi")
    return headers.join(deduplicate_responses(bodies), "seq", "left")


def parse_responses(responses: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Parse each body with its own feed's schema, handling multiple feeds in a single pass.

    Adds a ``verdict``: ``ok``, ``empty``, ``missing``, ``malformed`` or ``mistyped``. Where it is
    ``ok``, :func:`get_payload` returns the typed value. Such bodies are parsed once; only the
    others are read again to classify them.
    """
    envelopes, verdict, payloads = _build_parse_expressions(tuple(feeds))
    with_envelopes = with_pushdown_barrier(responses, "envelopes", envelopes)
    classified = with_pushdown_barrier(with_envelopes, "verdict", verdict)
    return classified.withColumn("payloads", payloads).drop("envelopes")


def get_payload(feed: Feed) -> Column:
    """Return a parsed response's typed body, or null if the response belongs to another feed."""
    return col(f"payloads.{feed.name}")


def get_records(feed: Feed) -> Column:
    """Return the array of records in the result of :func:`get_payload`."""
    return (
        get_payload(feed)[feed.list_member] if feed.list_member else get_payload(feed)
    )


def parse_well_formed_deliveries(log: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Parse the feeds' well-formed responses without a shuffle. Callers must tolerate duplicates."""
    return parse_responses(select_feed_responses(log, feeds), feeds).filter(
        IS_WELL_FORMED
    )


def parse_well_formed_responses(log: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the feeds' well-formed responses, deduplicated and parsed."""
    return parse_responses(
        deduplicate_scan(select_feed_responses(log, feeds)), feeds
    ).filter(IS_WELL_FORMED)


def get_latest_versions(responses: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each endpoint's response with the highest ``seq``, projecting ``columns`` pre-shuffle."""
    endpoint_key = ["feed", "requested"]
    return get_latest_per_key(
        responses.select(*endpoint_key, "seq", *columns), endpoint_key
    )


@cache
def _build_parse_expressions(feeds: tuple[Feed, ...]) -> tuple[Column, Column, Column]:
    """Build the ``envelopes``, ``verdict`` and ``payloads`` expressions, in dependency order."""
    body = col("body")
    envelopes, payloads, ok_conditions = [], [], []
    for feed in feeds:
        parsed_body = when(
            col("feed") == feed.name, parse_json_envelope(body, feed.body_type)
        )
        envelope = col(f"envelopes.{feed.name}")
        value = get_envelope_value(envelope)
        envelopes.append(parsed_body.alias(feed.name))
        ok_conditions.append(is_intact(envelope) & _has_content(value, body, feed))
        payloads.append(when(col("verdict") == "ok", value).alias(feed.name))
    verdict = (
        when(reduce(or_, ok_conditions), "ok")
        .when(body.isNull() | fully_matches(body, r"\s*"), "missing")
        .when(
            fully_matches(
                body,
                rf"{_WHITESPACE_PATTERN}(null|\[{_WHITESPACE_PATTERN}\]){_WHITESPACE_PATTERN}",
            ),
            "empty",
        )
        .when(is_json(body), "mistyped")
        .otherwise("malformed")
    )
    return struct(*envelopes), verdict, struct(*payloads)


def _has_content(value: Column, body: Column, feed: Feed) -> Column:
    if feed.list_member is None:
        return size(value) > 0
    # An error object parses as all nulls, so only its keys distinguish it from a null record list.
    has_list_key = array_contains(json_object_keys(body), feed.list_member)
    return value.isNotNull() & (value[feed.list_member].isNotNull() | has_list_key)
