"""ETag-based change detection. A null or empty ETag is treated as an unknown version."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from fieldhouse.model.feeds import OK
from fieldhouse.operators.frames import get_latest_per_key
from fieldhouse.operators.sequences import with_running_aggregates, running_last
from fieldhouse.runtime import checkpoint

HAS_ETAG = "etag <> ''"
IS_NEW_VERSION = "(etag <> '' AND etag = previous_etag) IS NOT TRUE"


def with_stored_etag(df: DataFrame, etags_df: DataFrame, output_col: str) -> DataFrame:
    """Add the stored ETag of each row's endpoint as ``output_col``, or null if there is none."""
    return df.join(
        etags_df.selectExpr("endpoint", f"etag AS {output_col}"), "endpoint", "left"
    )


def with_previous_etag(
    responses_df: DataFrame,
    etags_df: DataFrame,
    condition: str = "true",
    blocks: str | None = None,
) -> DataFrame:
    """Add ``previous_etag``: the endpoint's last ETag before this response, or else the stored one.

    Only responses that satisfy the SQL ``condition`` carry their ETag forward. ``blocks`` is
    passed to :func:`fieldhouse.operators.sequences.with_running_aggregates`.
    """
    eligible_etag = expr(f"IF({HAS_ETAG} AND ({condition}), etag, NULL)")
    lagged_df = with_running_aggregates(
        responses_df,
        ["endpoint"],
        ["seq"],
        blocks,
        previous_etag=running_last(eligible_etag),
    )
    return (
        with_stored_etag(lagged_df, etags_df, "stored_etag")
        .withColumn("previous_etag", coalesce("previous_etag", "stored_etag"))
        .drop("stored_etag")
    )


def filter_new_versions(log_df: DataFrame, etags_df: DataFrame) -> DataFrame:
    """Return HTTP 200 responses that do not repeat the previous ETag, without reading bodies."""
    headers_df = log_df.filter(col("status") == OK).select(
        "seq", "endpoint", "fetched_at", "etag"
    )
    lagged_df = with_previous_etag(checkpoint(headers_df.distinct()), etags_df)
    return lagged_df.filter(IS_NEW_VERSION).select(*headers_df.columns, "previous_etag")


def get_latest_etags(responses_df: DataFrame) -> DataFrame:
    """Return the latest non-empty ETag for each endpoint."""
    tagged_df = responses_df.filter(HAS_ETAG).select("endpoint", "seq", "etag")
    return get_latest_per_key(tagged_df, ["endpoint"]).drop("seq")
