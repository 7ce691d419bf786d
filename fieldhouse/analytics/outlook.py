"""Monte Carlo forecasts of the final qualification standings at live events."""

import sys
import zlib
from datetime import UTC, datetime

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fieldhouse.analytics import ratings
from fieldhouse.model.tables import EVENTS
from fieldhouse.operators import results
from fieldhouse.operators.frames import large
from fieldhouse.operators.scopes import Scope, events_in_scope
from fieldhouse.runtime import checkpoint, scratch_space
from fieldhouse.sources.excerpts import matches_of
from fieldhouse.sources.store import Store

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Default as-of time for a store whose log has not been loaded yet.
DEFAULT_STORE_TIME = datetime(2024, 2, 17, tzinfo=UTC)

# Number of teams that become alliance captains.
NUM_CAPTAINS = 8
# Enough simulations to keep the standard error of each probability below 0.004.
NUM_SIMULATIONS = 1 << 14

_SIMULATION_BATCH_SIZE = 1 << 10
_PROBABILITY_SCHEMA = "event_key string, team_key string, first_probability double, top_eight_probability double"


def standings_outlook(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_STORE_TIME,
    num_simulations: int = NUM_SIMULATIONS,
) -> DataFrame:
    """Estimate each team's probability of qualifying first or in the top eight, ranked by wins.

    Win probabilities for unplayed matches come from the event's skill ratings. ``expected_wins``
    is exact. Ranks depend on all teams jointly, so they are estimated from ``num_simulations``
    simulations of each event. Tied teams share the better rank, and a surrogate contributes to
    its side's strength but earns no win.
    """
    store = Store.open(spark, data_dir)
    live_events_df = events_in_scope(store.read(EVENTS), Scope.LIVE, run_time)
    with scratch_space(spark) as materialize:
        appearances_df = checkpoint(
            _get_appearances_with_win_probability(
                matches_of(store, live_events_df, materialize)
            )
        )
    join_keys = ["event_key", "team_key"]
    records_df = appearances_df.groupBy(*join_keys).agg(
        expr("count_if(is_won) AS wins_so_far"),
        expr("count(red_chance) AS n_remaining"),
        expr(
            "sum(coalesce(IF(is_red, red_chance, 1 - red_chance), int(is_won))) expected_wins"
        ),
    )
    by_event = appearances_df.groupBy("event_key")
    probabilities_df = by_event.applyInPandas(
        lambda pdf: _simulate_rank_probabilities(pdf, num_simulations),
        _PROBABILITY_SCHEMA,
    )
    return records_df.join(large(probabilities_df), join_keys)


def _get_appearances_with_win_probability(reader: results.TableReader) -> DataFrame:
    """Return non-surrogate qualification appearances, with ``red_chance`` set for unplayed ones."""
    matches_df = results.read_scored_matches(reader).where(results.IS_QUALIFICATION)
    ratings_df = large(ratings.skill_ratings(reader))
    rated_df = results.join_appearances(matches_df, reader).join(
        ratings_df, ["event_key", "team_key"], "left"
    )
    match_window = "OVER (PARTITION BY match_key)"
    skill_diff = (
        f"sum(IF(is_red, 1, -1) * coalesce(mu, {ratings.PRIOR_SKILL}D)) {match_window}"
    )
    variance = f"sum(coalesce(sigma * sigma, {ratings.PRIOR_VARIANCE}D)) {match_window}"
    stddev = f"sqrt({variance} + {2 * ratings.PERFORMANCE_VARIANCE}D)"
    has_both_sides = f"""red_score IS NOT NULL AND blue_score IS NOT NULL
        AND min(is_red) {match_window} <> max(is_red) {match_window}"""
    red_win_prob = (
        f"IF({has_both_sides}, 1 / (1 + exp(-({skill_diff}) / {stddev})), 0.5D)"
    )
    return (
        rated_df.withColumn("is_red", col("alliance_color") == "red")
        .withColumn(
            "red_chance", expr(f"IF({results.IS_PLAYED}, NULL, {red_win_prob})")
        )
        .withColumn("is_won", expr(f"{results.IS_PLAYED} AND won"))
        .where("NOT is_surrogate")
        .select("event_key", "team_key", "match_key", "is_red", "is_won", "red_chance")
    )


def _simulate_rank_probabilities(
    appearances: pd.DataFrame, num_simulations: int
) -> pd.DataFrame:
    """Simulate one event's remaining matches, seeded by its key so retries are deterministic."""
    event_key = appearances.event_key.iloc[0]
    team_idx, teams = pd.factorize(appearances.team_key, sort=True)
    is_unplayed = appearances.red_chance.notna().to_numpy()
    match_idx, matches = pd.factorize(appearances.match_key[is_unplayed], sort=True)
    red_win_prob = np.zeros(len(matches))
    win_deltas = np.zeros((len(matches), len(teams)), np.float32)
    red_win_prob[match_idx] = appearances.red_chance[is_unplayed]
    np.add.at(
        win_deltas,
        (match_idx, team_idx[is_unplayed]),
        np.where(appearances.is_red[is_unplayed], 1, -1),
    )
    wins_if_blue_sweeps = np.bincount(
        team_idx, appearances.is_won | is_unplayed & ~appearances.is_red
    )

    rng = np.random.default_rng(zlib.crc32(event_key.encode()))
    finish_counts = np.zeros((2, len(teams)))
    for batch_start in range(0, num_simulations, _SIMULATION_BATCH_SIZE):
        samples = rng.random(
            (min(_SIMULATION_BATCH_SIZE, num_simulations - batch_start), len(matches))
        )
        wins = (
            wins_if_blue_sweeps
            + (samples < red_win_prob).astype(np.float32) @ win_deltas
        )
        cutoffs = np.sort(wins, axis=1)[:, [-1, -min(NUM_CAPTAINS, len(teams))]]
        finish_counts += (wins[:, None, :] >= cutoffs[:, :, None]).sum(axis=0)
    first_prob, top_eight_prob = finish_counts / num_simulations
    probabilities = {
        "first_probability": first_prob,
        "top_eight_probability": top_eight_prob,
    }
    return pd.DataFrame({"event_key": event_key, "team_key": teams} | probabilities)
