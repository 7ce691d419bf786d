"""Predict a tournament's playoffs from its qualification matches."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, lit, stddev_pop

from fieldhouse.analytics.ratings import (
    TEAMS_PER_SIDE,
    contributions,
    qualification_sides,
)
from fieldhouse.learning import training
from fieldhouse.model import tables
from fieldhouse.operators import results
from fieldhouse.operators.frames import aggregate_by_key, with_group_aggregates
from fieldhouse.operators.ridge import solve_small_systems
from fieldhouse.runtime import new_work_dir, checkpoint_to_parquet
from fieldhouse.sources.store import Store

SCORE_FEATURES = ("strength", "missing_teams", "is_semifinal", "is_final")
SELECTION_FEATURES = (
    "rank_share",
    "log_rank",
    "log_field",
    "is_large_field",
    "scoring",
)

# Ridge penalty that shrinks contributions to the mean, to avoid overfitting ten matches per team.
_CONTRIBUTION_PENALTY = 2.0
# Eight alliances of three need this many teams; smaller tournaments form fewer alliances.
_FULL_BRACKET_TEAMS = 24


def build_playoff_side_features(store: Store) -> DataFrame:
    """Build features for every playoff side, including unplayed ones.

    ``baseline`` is the tournament's mean qualification score, ``strength`` is the total
    above-average contribution of the side's teams in qualification, and ``label`` is the side's
    score minus the baseline. Scoring rules change every season, so ``strength`` and ``label`` are
    both normalized by the baseline.
    """
    qualification_matches = results.read_played_matches(store).filter(
        results.IS_QUALIFICATION
    )
    baselines = aggregate_by_key(
        qualification_matches,
        ["event_key"],
        baseline=(avg("red_score") + avg("blue_score")) / 2,
    )
    qualification_sides_df = qualification_sides(store)
    ratings = contributions(
        qualification_sides_df, "event_key", _CONTRIBUTION_PENALTY, solve_small_systems
    )
    playoff_matches = results.read_scored_matches(store).filter(
        col("comp_level").isin(*tables.LEVELS[1:])
    )
    side_cols = [
        "match_key",
        "alliance_color",
        "event_key",
        "comp_level",
        "score",
        "is_played",
    ]
    sides = (
        results.explode_sides(results.with_lineups(playoff_matches, store))
        .selectExpr(
            "*", f"{results.IS_PLAYED} AS is_played", "explode_outer(teams) AS team_key"
        )
        .join(ratings, ["event_key", "team_key"], "left")
        .groupBy(*side_cols)
        .agg(
            expr("coalesce(sum(rating - prior), 0) AS added"),
            expr("count(rating) AS n_rated"),
        )
        .join(baselines.withColumn("unit", expr("greatest(baseline, 1)")), "event_key")
    )
    return results.join_events(sides, store, "year").selectExpr(
        *side_cols,
        "year",
        "baseline",
        "unit",
        "added / unit AS strength",
        f"double({TEAMS_PER_SIDE} - n_rated) AS missing_teams",
        "double(comp_level = 'sf') AS is_semifinal",
        "double(comp_level = 'f') AS is_final",
        "IF(is_played, (score - baseline) / unit, NULL) AS label",
    )


def predict_playoff_scores(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    first_held_out: int = training.FIRST_HELD_OUT_SEASON,
) -> DataFrame:
    """Train on earlier seasons and predict playoff side scores for the held-out seasons.

    The model is a linear regression on :func:`build_playoff_side_features`. It is saved in
    ``model_dir`` with the held-out mean absolute error of both the model and the ``baseline``.
    """
    model_dir = model_dir or new_work_dir(spark, "playoff-scores")
    examples = checkpoint_to_parquet(
        build_playoff_side_features(Store.open(spark, data_dir)).filter("is_played")
    )
    regression = LinearRegression(regParam=0.001, solver="normal")
    predictions = training.predict_held_out(
        examples,
        SCORE_FEATURES,
        regression,
        model_dir,
        first_held_out,
        neutral_labels=(-0.1, 0.1),
    ).selectExpr(
        *tables.MATCH_ALLIANCES.key,
        "score",
        "baseline",
        "greatest(baseline + prediction * unit, 0) AS predicted_score",
    )
    metrics = predictions.selectExpr(
        "count(*) AS n_sides",
        "avg(abs(predicted_score - score)) AS mean_absolute_error",
        "avg(abs(baseline - score)) AS baseline_mean_absolute_error",
    )
    training.report_model_metrics(spark, model_dir, metrics.first().asDict())
    return predictions


def build_selection_features(store: Store) -> DataFrame:
    """Build features for every ranking: relative rank, tournament size and standardized score."""
    key_cols = list(tables.RANKINGS.key)
    mean_scores = (
        results.read_played_appearances(store)
        .filter(results.IS_QUALIFICATION)
        .groupBy(*key_cols)
        .agg(avg("score").alias("mean_score"))
    )
    ranks = store.read(tables.RANKINGS).select(*key_cols, "rank")
    ranks_with_stats = with_group_aggregates(
        checkpoint_to_parquet(ranks.join(mean_scores, key_cols, "left")),
        ["event_key"],
        n_ranked=count("*"),
        typical=avg("mean_score"),
        spread=stddev_pop("mean_score"),
    )
    clamped_rank = "least(greatest(rank, 1), n_ranked)"
    return results.join_events(ranks_with_stats, store, "year").selectExpr(
        *key_cols,
        "year",
        f"{clamped_rank} / n_ranked - 0.5D AS rank_share",
        f"ln({clamped_rank} / ({_FULL_BRACKET_TEAMS} / 2)) AS log_rank",
        f"ln(n_ranked / {_FULL_BRACKET_TEAMS}) AS log_field",
        f"double(n_ranked >= {_FULL_BRACKET_TEAMS}) AS is_large_field",
        "coalesce(try_divide(mean_score - typical, spread), 0) AS scoring",
    )


def predict_alliance_selection(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    first_held_out: int = training.FIRST_HELD_OUT_SEASON,
) -> DataFrame:
    """Train on earlier seasons and predict which ranked teams are picked in the held-out seasons.

    The model is a logistic regression on :func:`build_selection_features`, limited to tournaments
    that have made their picks. It is saved in ``model_dir`` with its held-out ROC AUC.
    """
    model_dir = model_dir or new_work_dir(spark, "alliance-selection")
    store = Store.open(spark, data_dir)
    key_cols = list(tables.RANKINGS.key)
    picked_teams = (
        store.read(tables.PICKS)
        .select(*key_cols)
        .distinct()
        .withColumn("label", lit(1.0))
    )
    examples = checkpoint_to_parquet(
        build_selection_features(store)
        .join(
            aggregate_by_key(picked_teams, ["event_key"], n_picks=count("*")),
            "event_key",
            "left_semi",
        )
        .join(picked_teams, key_cols, "left")
        .fillna(0.0, "label")
    )
    predictions = training.predict_held_out(
        examples,
        SELECTION_FEATURES,
        training.build_classifier(),
        model_dir,
        first_held_out,
    )
    n_rankings = predictions.count()
    auc = BinaryClassificationEvaluator().evaluate(predictions) if n_rankings else None
    training.report_model_metrics(
        spark, model_dir, {"n_rankings": n_rankings, "area_under_roc": auc}
    )
    return predictions.select(
        *key_cols,
        expr("label = 1 AS was_picked"),
        training.positive_probability().alias("pick_probability"),
    )
