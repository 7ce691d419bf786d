"""Predict the winner of a match from pre-match features."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, when

from fieldhouse.analytics.history import DEFAULT_LOG_START
from fieldhouse.learning import training
from fieldhouse.model.tables import EVENTS
from fieldhouse.operators import results
from fieldhouse.operators.frames import large, union_all
from fieldhouse.operators.scopes import Scope, events_in_scope
from fieldhouse.operators.sequences import preceding_rows_window
from fieldhouse.runtime import new_work_dir, checkpoint_to_parquet
from fieldhouse.sources.log import open_log_for_parsing
from fieldhouse.sources.store import Store
from fieldhouse.streaming.scores import get_latest_scores

# Each feature is the sum over the red teams minus the sum over the blue teams.
FEATURES = ("event_form", "career_form", "overall_form", "n_teams")

# Smooth each team's mean margin toward zero by adding this many tied matches.
_PRIOR_MATCHES = 5
# Weight of a match at an earlier event, relative to one at the current event.
_CAREER_WEIGHT = 0.5

_TEAM_DAY_KEYS = ["team_key", "held_out", "day"]


def build_match_features(
    store: Store, first_held_out_season: int = training.FIRST_HELD_OUT_SEASON
) -> DataFrame:
    """Build features for all matches, played or not. ``label`` is null unless red or blue won.

    A team's form is the mean margin of its alliances, normalized by total points to be comparable
    across seasons. To avoid leakage, it uses only earlier matches of the same event and events
    that had already ended.
    """
    matches_df = results.join_events(
        results.read_scored_matches(store),
        store,
        "year",
        f"year >= {first_held_out_season} AS held_out",
        "start_date AS day",
        "date_add(greatest(start_date, end_date), 1) AS day_after",
    )
    team_margins_df = checkpoint_to_parquet(_compute_team_margins(matches_df, store))
    # A team plays one match at a time, so window partitions stay small even for a huge event.
    prior_matches_window = preceding_rows_window(
        ["event_key", "team_key"], results.PLAY_ORDER
    )
    event_stats = {
        "total": F.sum("margin").over(prior_matches_window),
        "n": count("margin").over(prior_matches_window),
    }
    form_exprs = {
        "event_form": ("total", "n"),
        "career_form": ("career_total", "career_n"),
        "overall_form": [
            f"{name} + {_CAREER_WEIGHT}D * career_{name}" for name in ("total", "n")
        ],
    }
    features_df = (
        team_margins_df.withColumns(event_stats)
        .join(large(_compute_career_margins(team_margins_df)), _TEAM_DAY_KEYS)
        .fillna(0, ["total", "career_total"])
        .groupBy("match_key")
        .agg(
            *[
                expr(
                    f"sum(sign * ({total_expr}) / ({count_expr} + {_PRIOR_MATCHES})) AS {name}"
                )
                for name, (total_expr, count_expr) in form_exprs.items()
            ],
            expr("sum(sign) AS n_teams"),
        )
    )
    has_winner = expr(f"{results.IS_PLAYED} AND winning_alliance IN ('red', 'blue')")
    return (
        matches_df.select(
            "match_key", "year", when(has_winner, results.red_result()).alias("label")
        )
        .join(large(features_df), "match_key", "left")
        .fillna(0.0, list(FEATURES))
    )


def predict_match_winner(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    first_held_out_season: int = training.FIRST_HELD_OUT_SEASON,
) -> DataFrame:
    """Train on earlier seasons and predict red's win probability for labeled held-out matches.

    The model is a logistic regression on :func:`build_match_features`. It is saved in
    ``model_dir`` along with its evaluation metrics on the held-out seasons.
    """
    model_dir = model_dir or new_work_dir(spark, "match-winner")
    examples_df = build_match_features(
        Store.open(spark, data_dir), first_held_out_season
    )
    labeled_df = checkpoint_to_parquet(examples_df.filter("label IS NOT NULL"))
    predictions_df = training.predict_held_out(
        labeled_df,
        FEATURES,
        training.build_classifier(),
        model_dir,
        first_held_out_season,
    ).withColumn("red_probability", training.positive_probability())
    metrics_df = predictions_df.selectExpr(
        "count(*) AS n_matches",
        "avg(pow(red_probability - label, 2)) AS brier_score",
        "avg(int(prediction = label)) AS accuracy",
    )
    training.report_model_metrics(spark, model_dir, metrics_df.first().asDict())
    return predictions_df.selectExpr(
        "match_key", "label = 1 AS red_won", "red_probability"
    )


def forecast(store: Store, model_dir: str, run_time: datetime) -> DataFrame:
    """Predict ``red_probability`` for each unplayed match of a live event using a saved model."""
    live_events_df = events_in_scope(store.read(EVENTS), Scope.LIVE, run_time)
    unplayed_df = results.read_scored_matches(store).filter(
        f"NOT ({results.IS_PLAYED})"
    )
    upcoming_df = unplayed_df.join(live_events_df, "event_key", "left_semi")
    examples_df = upcoming_df.join(large(build_match_features(store)), "match_key")
    red_probability = training.positive_probability().alias("red_probability")
    predictions_df = training.load_model(model_dir).transform(examples_df)
    return predictions_df.select(
        "match_key", "event_key", "comp_level", "time", red_probability
    )


def forecast_unplayed_matches(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_LOG_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save the winner model, then run :func:`forecast` on the store's current state.

    ``red_won`` is the outcome later reported in the log, for evaluating the forecast. It is null
    for ties and for matches without a result.
    """
    model_dir = model_dir or new_work_dir(spark, "match-winner")
    predict_match_winner(spark, data_dir, model_dir)
    outcomes_df = get_latest_scores(open_log_for_parsing(spark, data_dir)).selectExpr(
        "match_key",
        "CASE winning_alliance WHEN 'red' THEN true WHEN 'blue' THEN false END AS red_won",
    )
    forecasts_df = forecast(Store.open(spark, data_dir), model_dir, run_time)
    return forecasts_df.join(large(outcomes_df), "match_key", "left")


def _compute_team_margins(matches_df: DataFrame, store: Store) -> DataFrame:
    """Compute the ``margin`` and ``sign`` (1 for red, -1 for blue) per team and match.

    A team listed on both alliances is aggregated into one row, so that the match's own result
    cannot leak into its features.
    """
    margin_expr = f"IF({results.IS_PLAYED}, (score - other_score) / (score + 1D + other_score), NULL)"
    return (
        results.join_appearances(matches_df, store)
        .groupBy("event_key", *results.PLAY_ORDER, *_TEAM_DAY_KEYS, "day_after")
        .agg(
            expr("sum(IF(alliance_color = 'red', 1D, -1D)) AS sign"),
            expr(f"avg({margin_expr}) AS margin"),
        )
    )


def _compute_career_margins(team_margins_df: DataFrame) -> DataFrame:
    """Sum and count each team's margins at completed events, as of each day it starts an event.

    Training seasons never use held-out data, even where the dates would allow it. Pre-aggregating
    by day limits each window partition to one row per calendar day.
    """
    completed_df = team_margins_df.selectExpr(
        "team_key", "held_out", "day_after AS day", "margin"
    )
    carryover_df = completed_df.filter("NOT held_out").withColumn("held_out", lit(True))
    cumulative_window = Window.partitionBy("team_key", "held_out").orderBy("day")
    return (
        union_all([team_margins_df.select(*_TEAM_DAY_KEYS), completed_df, carryover_df])
        .groupBy(*_TEAM_DAY_KEYS)
        .agg(F.sum("margin").alias("total"), count("margin").alias("n"))
        .select(
            *_TEAM_DAY_KEYS,
            F.sum("total").over(cumulative_window).alias("career_total"),
            F.sum("n").over(cumulative_window).alias("career_n"),
        )
    )
