"""Checks on what loads assume about the service: etags identify versions and schemas still match."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    sha2,
    when,
)
from pyspark.sql.types import DataType

from fieldhouse.functions.json_text import (
    get_envelope_value,
    is_intact,
    parse_json_envelope,
)
from fieldhouse.model.feeds import FEEDS, OK, ROSTER_FEED, Feed
from fieldhouse.operators.etags import HAS_ETAG
from fieldhouse.operators.payloads import (
    is_in_feeds,
    select_feed_responses,
    deduplicate_scan,
)
from fieldhouse.sources.log import open_log

# Roster records are plain keys. All other feeds have JSON objects as records.
_OBJECT_FEEDS = tuple(feed for feed in FEEDS if feed is not ROSTER_FEED)


def etag_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the etags that an endpoint reused for different bodies, with their ``seq`` range.

    A load skips a response that repeats the current etag, so each collision may hide a change.
    Only hashes of the bodies are shuffled.
    """
    return (
        open_log(spark, data_dir)
        .filter(f"status = {OK} AND {HAS_ETAG} AND body IS NOT NULL")
        .groupBy("endpoint", "etag")
        .agg(
            count_distinct(sha2("body", 256)).alias("n_bodies"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .filter("n_bodies > 1")
    )


def feed_member_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each JSON field seen per feed, with its counts and ``seq`` range.

    Loads silently ignore a field unless it ``is_declared``, so new or renamed fields show up here.
    Field types are not checked: any body that contains a list of objects is included.
    """
    records = coalesce(
        *[
            when(is_in_feeds([feed]), _parse_untyped_records(feed))
            for feed in _OBJECT_FEEDS
        ]
    )
    declared_fields = [
        f"{feed.name}.{name}"
        for feed in _OBJECT_FEEDS
        for name in _declared_field_names(feed)
    ]
    return (
        deduplicate_scan(
            select_feed_responses(open_log(spark, data_dir), _OBJECT_FEEDS)
        )
        .select("feed", "seq", explode(records).alias("record"))
        .selectExpr("feed", "seq", "explode(record) AS (member, value)")
        .groupBy("feed", "member")
        .agg(
            count("*").alias("n_records"),
            count("value").alias("n_filled"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .withColumn(
            "is_declared", concat_ws(".", "feed", "member").isin(declared_fields)
        )
    )


def _parse_untyped_records(feed: Feed) -> Column:
    """Parse the body's records as string maps, or return null if it has no list of objects."""
    schema = "array<map<string,string>>"
    if feed.list_member:
        schema = f"struct<{feed.list_member}:{schema}>"
    valid_envelopes = F.filter(
        array(parse_json_envelope(col("body"), schema)), is_intact
    )
    value = get_envelope_value(get(valid_envelopes, 0))
    return value[feed.list_member] if feed.list_member else value


def _declared_field_names(feed: Feed) -> list[str]:
    body_type = DataType.fromDDL(feed.body_type)
    records_type = (
        body_type[feed.list_member].dataType if feed.list_member else body_type
    )
    return records_type.elementType.names
