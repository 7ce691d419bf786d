"""Cluster teams into playing styles by the share of points scored in each match phase."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fieldhouse.analytics.breakdowns import PHASES, get_phase_points
from fieldhouse.learning import training
from fieldhouse.model.tables import APPEARANCES, MATCH_ALLIANCES
from fieldhouse.operators.frames import large
from fieldhouse.operators.results import read_match_headers, join_events
from fieldhouse.runtime import checkpoint, new_work_dir
from fieldhouse.sources.store import Store

PHASE_SHARE_COLUMNS = tuple(f"{phase}_share" for phase in PHASES)
N_STYLES = 4


def compute_phase_shares(store: Store) -> DataFrame:
    """Compute each phase's share of the points scored by a team's sides, per season and team."""
    matches = join_events(read_match_headers(store), store, "year")
    total_expr = " + ".join(PHASES)
    return (
        get_phase_points(store)
        .join(large(matches), "match_key")
        .join(large(store.read(APPEARANCES)), list(MATCH_ALLIANCES.key))
        .groupBy("year", "team_key")
        .agg(*[F.sum(phase).alias(phase) for phase in PHASES])
        .filter(f"{total_expr} > 0")
        .selectExpr(
            "year",
            "team_key",
            *[f"{phase} / ({total_expr}) AS {phase}_share" for phase in PHASES],
        )
    )


def cluster_team_styles(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cluster the teams of all seasons into four styles with k-means, and save the centroids."""
    phase_shares = checkpoint(compute_phase_shares(Store.open(spark, data_dir)))
    if phase_shares.isEmpty():
        return phase_shares.withColumn("style", lit(0))
    model_dir = model_dir or new_work_dir(spark, "team-styles")
    kmeans = KMeans(k=N_STYLES, seed=1, tol=0.001, predictionCol="style")
    pipeline_model = training.fit_and_save(
        phase_shares, PHASE_SHARE_COLUMNS, kmeans, model_dir
    )
    kmeans_model = pipeline_model.stages[-1]
    centroids = [
        dict(zip(PHASE_SHARE_COLUMNS, c.tolist(), strict=True))
        for c in kmeans_model.clusterCenters()
    ]
    training.report_model_metrics(
        spark,
        model_dir,
        {"centres": centroids, "squared_distances": kmeans_model.summary.trainingCost},
    )
    return training.load_model(model_dir).transform(phase_shares).drop("features")
