"""Data quality checks on the whole log, before any scope or roster filter. No check rejects data.

The log is scanned once and each body is validated where it is parsed. Only findings are shuffled.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    posexplode,
    when,
)

from fieldhouse.functions.times import is_valid_epoch_seconds
from fieldhouse.model.feeds import EVENT_FEED, FEEDS, MATCH_FEED
from fieldhouse.model.tables import DATA_TABLES, EVENTS, MATCHES
from fieldhouse.operators import payloads, rules
from fieldhouse.operators.frames import get_latest_per_key, union_all
from fieldhouse.operators.normalize import (
    FEED_BY_TABLE,
    exclusion_reason,
    with_row_lists,
)
from fieldhouse.sources.log import open_log, open_log_for_parsing
from fieldhouse.sources.store import Store

_MAX_EPOCH_SECONDS = 253_402_300_799


def check_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse verdict for each status-200 body, with its record count if well-formed.

    This distinguishes a legitimately ``empty`` feed from a body that is ``missing``, is
    ``malformed`` JSON or is ``mistyped``, such as an error object instead of a list.
    """
    responses = payloads.select_feed_responses(
        open_log_for_parsing(spark, data_dir), FEEDS
    )
    record_counts = [array_size(payloads.get_records(feed)) for feed in FEEDS]
    n_records = when(expr(payloads.IS_WELL_FORMED), coalesce(*record_counts, lit(0)))
    return (
        payloads.parse_responses(responses, FEEDS)
        .select("seq", "endpoint", "feed", "verdict", n_records.alias("n_records"))
        .distinct()
    )


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a missing value per response, table and required column.

    Defaults are applied first, and an invalid date counts as missing.
    """
    return _find_violations(spark, data_dir, rules.is_missing, "string").selectExpr(
        "seq",
        "table_name",
        "column_name",
        "endpoint",
        "bigint(size(offending)) AS n_rows",
    )


def check_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and range of out-of-bounds values per response, table and column.

    Only strict loads enforce the bounds, so this shows what non-strict loads let into the store.
    """
    return _find_violations(
        spark, data_dir, rules.is_out_of_bounds, "double"
    ).selectExpr(
        "seq",
        "table_name",
        "column_name",
        "endpoint",
        "bigint(size(offending)) AS n_values",
        "array_min(offending) AS lowest",
        "array_max(offending) AS highest",
    )


def check_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key or code that does not match its pattern, with counts and its first ``seq``.

    A pattern must match the whole value. Like bounds, patterns are enforced only by strict loads.
    """
    return (
        _find_violations(spark, data_dir, rules.is_off_pattern, "string")
        .withColumn("bad_value", explode("offending"))
        .groupBy("table_name", "column_name", "bad_value")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("seq").alias("n_responses"),
            F.min("seq").alias("first_seq"),
        )
    )


def check_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, implausible and invalid epoch values for each match timestamp column.

    Values before 1970 or after 9999, such as epoch milliseconds, count towards ``n_doubtful``, but
    loads still store them. Values that overflow a timestamp count towards ``n_lost``: they are
    null in the flattened rows, and loads reject their response.
    """
    responses = payloads.parse_well_formed_responses(
        open_log(spark, data_dir), [MATCH_FEED]
    )
    matches = responses.select("seq", inline(payloads.get_payload(MATCH_FEED)))
    seconds = col("seconds")
    is_implausible = ~seconds.between(0, _MAX_EPOCH_SECONDS)
    return (
        matches.unpivot("seq", MATCHES.instant_columns, "column_name", "seconds")
        .groupBy("column_name")
        .agg(
            count(seconds).alias("n_values"),
            count_if(is_implausible).alias("n_doubtful"),
            count_if(~is_valid_epoch_seconds(seconds)).alias("n_lost"),
            F.min(when(is_implausible, col("seq"))).alias("first_doubtful_seq"),
        )
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys duplicated within a response, and whether they cause a load to reject it.

    Keys are counted only for the few row lists that contain a duplicate.
    """
    selections = (
        f"""'{table.name}' AS table_name, {bool(table.value_columns)} AS is_fatal,
        IF({rules.has_duplicate_key_sql(table)}, {rules.value_lists_sql(table, table.key)}, NULL) AS keys"""
        for table in DATA_TABLES
    )
    return (
        _select_per_response(_read_well_formed_deliveries(spark, data_dir), selections)
        .filter("keys IS NOT NULL")
        .distinct()
        .withColumn("key", explode("keys"))
        .groupBy("seq", "table_name", "key", "is_fatal")
        .agg(count("*").alias("n_rows"))
        .filter("n_rows > 1")
        .selectExpr(
            "seq", "table_name", "array_join(key, '|') AS row_key", "n_rows", "is_fatal"
        )
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key values in incoming rows that have no parent in the store or the log.

    Child and parent rows are unioned and compared in a single aggregation on the parent key.
    A parent from the same record, such as a side's match, cannot be missing and is not checked.
    """
    foreign_keys = [
        (table, fk)
        for table in DATA_TABLES
        for fk in table.foreign_keys
        if fk.parent_table is table
        or FEED_BY_TABLE[fk.parent_table] is not FEED_BY_TABLE[table]
    ]
    parent_tables = dict.fromkeys(fk.parent_table for _, fk in foreign_keys)
    child_selections = [
        f"""'{table.name}' AS table_name, '{",".join(fk.columns)}' AS column_names,
        '{fk.parent}' AS parent, {rules.value_lists_sql(table, fk.columns)} AS keys"""
        for table, fk in foreign_keys
    ]
    parent_selections = [
        f"""NULL AS table_name, NULL AS column_names,
        '{parent.name}' AS parent, {rules.value_lists_sql(parent, parent.key)} AS keys"""
        for parent in parent_tables
    ]
    responses = payloads.parse_well_formed_responses(open_log(spark, data_dir), FEEDS)
    incoming_keys = _select_per_response(
        responses, child_selections + parent_selections
    ).withColumn("key", explode("keys"))
    store = Store.open(spark, data_dir)
    stored_keys = [
        store.read(parent).select(
            lit(parent.name).alias("parent"), array(*parent.key).alias("key")
        )
        for parent in parent_tables
    ]
    # After the aggregation, each parent key has at most one row per foreign key.
    parent_exists = bool_or(isnull("table_name")).over(
        Window.partitionBy("parent", "key")
    )
    return (
        union_all([incoming_keys, *stored_keys])
        .groupBy("parent", "key", "table_name", "column_names")
        .agg(count("*").alias("n_rows"), F.min("seq").alias("first_seq"))
        .withColumns({"is_held": parent_exists, "missing_key": array_join("key", "|")})
        .filter("NOT is_held")
        .select("table_name", "column_names", "missing_key", "n_rows", "first_seq")
    )


def excluded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tournaments that loads exclude based on their latest listing, with the reason.

    Loads never delete, so ``is_stored`` stays true for a tournament cancelled after it was loaded.
    """
    listings = payloads.parse_well_formed_deliveries(
        open_log_for_parsing(spark, data_dir), [EVENT_FEED]
    )
    exploded_events = posexplode(payloads.get_payload(EVENT_FEED)).alias(
        "place", "event"
    )
    listed_events = listings.select("seq", exploded_events).select(
        col("event.key").alias("event_key"),
        col("event.name").alias("event_name"),
        exclusion_reason(col("event")).alias("reason"),
        "seq",
        "place",
    )
    stored_events = (
        Store.open(spark, data_dir).read(EVENTS).selectExpr("key AS event_key", "key")
    )
    return (
        get_latest_per_key(
            listed_events.dropna(subset="event_key"),
            ["event_key"],
            expr("(seq, -place)"),
        )
        .filter("reason IS NOT NULL")
        .join(stored_events, "event_key", "left")
        .selectExpr(
            "event_key", "event_name", "reason", "seq", "key IS NOT NULL AS is_stored"
        )
    )


def _read_well_formed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.parse_well_formed_deliveries(
        open_log_for_parsing(spark, data_dir), FEEDS
    )


def _select_per_response(parsed_df: DataFrame, selections: Iterable[str]) -> DataFrame:
    """Return one row per response and selection, a SQL select list over the response's row lists."""
    structs = ", ".join(f"struct({selection})" for selection in selections)
    row_lists_df = with_row_lists(parsed_df, DATA_TABLES)
    return row_lists_df.selectExpr("seq", "endpoint", f"inline(array({structs}))")


def _find_violations(
    spark: SparkSession, data_dir: str, rule: rules.Rule, value_type: str
) -> DataFrame:
    """Return the ``offending`` values for each response, table and column that violates the rule.

    Duplicate deliveries are dropped from this small result to avoid shuffling the bodies.
    """
    selections = (
        f"""'{table.name}' AS table_name, '{column}' AS column_name,
        CAST({values_sql} AS array<{value_type}>) AS offending"""
        for table in DATA_TABLES
        for column, values_sql in rules.violating_values_sql(table, rule).items()
    )
    violations = _select_per_response(
        _read_well_formed_deliveries(spark, data_dir), selections
    )
    return violations.filter("size(offending) > 0").distinct()
