"""Statistics per season, district and tournament."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    rank,
    unix_micros,
)

from fieldhouse.functions.times import local_date
from fieldhouse.model import tables
from fieldhouse.operators.frames import large
from fieldhouse.operators.results import (
    read_match_headers,
    read_played_matches,
    join_events,
)
from fieldhouse.operators.sequences import with_running_aggregates, running_last
from fieldhouse.sources.store import Store

LEADERBOARD_SIZE = 10
# A HyperLogLog sketch with 2^14 registers has a standard error below one percent.
REACH_SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
SCORE_PERCENTILES = (10, 50, 90, 99)


def district_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten teams per district by qualification wins, then best rank.

    Tied teams share a place. Spark pushes the rank limit down before the shuffle, so no task sorts
    a whole district.
    """
    store = Store.open(spark, data_dir)
    districts = store.read(tables.DISTRICTS).selectExpr(
        "key AS district_key", "display_name AS district_name"
    )
    rank_window = Window.partitionBy("district_key").orderBy(desc("wins"), "best_rank")
    return (
        join_events(store.read(tables.RANKINGS), store, "district_key")
        .groupBy("district_key", "team_key")
        .agg(
            count("*").alias("n_events"),
            expr("sum(coalesce(wins, 0)) AS wins"),
            F.min("rank").alias("best_rank"),
        )
        .withColumn("place", rank().over(rank_window))
        .filter(col("place") <= LEADERBOARD_SIZE)
        .join(districts, "district_key")
        .select(
            "district_key",
            "team_key",
            "district_name",
            "n_events",
            "wins",
            "best_rank",
            "place",
        )
    )


def season_score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up scores and margins by season, district and tournament, including a grand total.

    ``depth`` is the number of grouping columns, which distinguishes a subtotal row from a row with
    a null district.
    """
    store = Store.open(spark, data_dir)
    rollup_cols = ["year", "district_key", "event_key"]
    event_totals = (
        read_played_matches(store)
        .groupBy("event_key")
        .agg(
            expr("count(*) AS n_matches"),
            expr("sum(red_score) + sum(blue_score) AS points"),
            expr("max(greatest(red_score, blue_score)) AS top_score"),
            expr("sum(abs(red_score - blue_score)) AS margins"),
            expr("count_if(winning_alliance = 'red') AS red_wins"),
        )
    )
    return (
        join_events(event_totals, store, "year", "district_key")
        .rollup(*rollup_cols)
        .agg(
            expr(f"{len(rollup_cols)} - bit_count(grouping_id()) AS depth"),
            expr("sum(n_matches) AS n_matches"),
            expr("sum(points) / (2 * sum(n_matches)) AS mean_score"),
            expr("max(top_score) AS top_score"),
            expr("sum(margins) / sum(n_matches) AS mean_margin"),
            expr("sum(red_wins) AS red_wins"),
        )
        .select(
            "depth",
            *rollup_cols,
            "n_matches",
            "mean_score",
            "top_score",
            "mean_margin",
            "red_wins",
        )
    )


def playoff_seed_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each seed reaches the final and wins, per season.

    Only tournaments with a winning alliance are included, so playoffs that are still in progress
    do not lower the rates.
    """
    store = Store.open(spark, data_dir)
    alliances = store.read(tables.ALLIANCES)
    completed_events = alliances.filter("status = 'won'").select("event_key")
    seeded_alliances = alliances.filter("alliance_order IS NOT NULL").join(
        completed_events, "event_key", "left_semi"
    )
    return (
        join_events(seeded_alliances, store, "year")
        .groupBy("year", "alliance_order")
        .agg(
            expr("count(*) AS n_alliances"),
            expr("count_if(level = 'f') AS n_finalists"),
            expr("count_if(status = 'won') AS n_titles"),
            expr("count(backup_in) AS n_backups"),
            expr("count_if(status = 'won') / count(*) AS title_rate"),
            expr("avg(wins) AS mean_wins"),
        )
    )


def schedule_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute start delays and the median time between matches per tournament and local date.

    The exact median stores one count per distinct interval. The intervals sum to the day's time
    span, so their cardinality stays low even on a day with very many matches.
    """
    store = Store.open(spark, data_dir)
    group_cols = ["event_key", "local_date"]
    timed_matches = store.read(tables.MATCHES).dropna(subset=["time", "actual_time"])
    start_times = join_events(timed_matches, store, "timezone").select(
        "event_key",
        local_date(col("time"), col("timezone")).alias("local_date"),
        unix_micros("actual_time").alias("started"),
        expr("(unix_micros(actual_time) - unix_micros(time)) / 1e6 AS delay"),
    )
    return (
        with_running_aggregates(
            start_times, group_cols, ["started"], previous=running_last(col("started"))
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_matches"),
            avg("delay").alias("mean_delay"),
            F.max("delay").alias("max_delay"),
            expr("median((started - previous) / 1e6) AS median_cycle"),
        )
    )


def approx_season_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly and cumulative number of distinct teams competing in each season.

    One HyperLogLog sketch is built per week. The cumulative count merges those sketches instead of
    re-aggregating the rosters.
    """
    store = Store.open(spark, data_dir)
    cumulative_window = Window.partitionBy("year").orderBy("week")
    return (
        join_events(store.read(tables.ROSTERS), store, "year", "week")
        .filter("week IS NOT NULL")
        .groupBy("year", "week")
        .agg(
            count("*").alias("n_entries"),
            hll_sketch_agg("team_key", REACH_SKETCH_BITS).alias("teams"),
        )
        .select(
            "year",
            "week",
            "n_entries",
            hll_sketch_estimate("teams").alias("teams_in_week"),
            hll_sketch_estimate(hll_union_agg("teams").over(cumulative_window)).alias(
                "teams_to_date"
            ),
        )
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of side scores per season and competition level.

    Scoring rules change every season, so these provide a baseline for comparing individual scores.
    Unplayed sides are excluded.
    """
    store = Store.open(spark, data_dir)
    played_sides = store.read(tables.MATCH_ALLIANCES).filter("score >= 0")
    sides = played_sides.join(large(read_match_headers(store)), "match_key")
    probabilities = [percentile / 100 for percentile in SCORE_PERCENTILES]
    quantiles = percentile_approx("score", probabilities, QUANTILE_ACCURACY)
    return (
        join_events(sides, store, "year")
        .groupBy("year", "comp_level")
        .agg(
            count("*").alias("n_sides"),
            *[
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(SCORE_PERCENTILES)
            ],
        )
    )
