"""Test that sketch estimates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right

from fieldhouse.analytics.polling import approx_hot_endpoints
from fieldhouse.analytics.seasons import approx_score_quantiles, approx_season_reach
from tests.support import run_sql


def assert_finds_hot_endpoints(spark, folder, exact_rows):
    rows = approx_hot_endpoints(spark, folder).collect()
    estimates = {(row.fetch_date, row.endpoint): row for row in rows}
    assert estimates
    for day, endpoint, n_rows, total in exact_rows:
        if estimate := estimates.pop((day, endpoint), None):
            assert n_rows >= 0.008 * total and estimate.day_total == total
            assert abs(estimate.est_rows - n_rows) <= 0.002 * total
        else:
            assert n_rows < 0.01 * total
    assert not estimates


def test_hot_endpoints(spark, folder):
    exact_rows = run_sql(
        folder,
        """SELECT fetched_at::DATE AS day, endpoint, count(*), sum(count(*)) OVER (PARTITION BY day)
        FROM responses GROUP BY day, endpoint""",
    )
    assert_finds_hot_endpoints(spark, folder, [row.values() for row in exact_rows])


def test_hot_endpoints_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    total = 200_000
    log_df = spark.range(total).selectExpr(
        "IF(id % 100 = 0, 'hot', IF(id % 126 = 1, 'warm', string(id))) AS endpoint",
        "TIMESTAMP '2024-03-01 12:00:00Z' AS fetched_at",
    )
    log_df.write.parquet(str(tmp_path / "responses.parquet"))
    counts_df = log_df.groupBy("endpoint").count().filter("count > 1")
    exact_rows = counts_df.selectExpr(
        "DATE '2024-03-01'", "endpoint", "count", str(total)
    ).collect()
    assert_finds_hot_endpoints(spark, str(tmp_path), exact_rows)


def test_season_reach(spark, folder):
    exact_rows = run_sql(
        folder,
        """
        WITH entries AS (FROM event_teams JOIN comp_events ON key = event_key WHERE week NOT NULL)
        SELECT year, week, count(*) AS n_entries, count(DISTINCT team_key) AS teams_in_week, (
            SELECT count(DISTINCT team_key) FROM entries WHERE year = e.year AND week <= e.week
        ) AS teams_to_date
        FROM entries e GROUP BY year, week ORDER BY year, week""",
    )
    estimates = sorted(approx_season_reach(spark, folder).collect())
    for approx, exact in zip(estimates, exact_rows, strict=True):
        assert approx[:3] == (exact["year"], exact["week"], exact["n_entries"])
        for name in ("teams_in_week", "teams_to_date"):
            assert abs(approx[name] - exact[name]) <= max(0.05 * exact[name], 2)


def test_score_quantiles(spark, folder):
    exact_rows = run_sql(
        folder,
        """SELECT year, comp_level, list(score ORDER BY score) AS scores
        FROM match_alliances
        JOIN comp_matches m ON m.key = match_key JOIN comp_events e ON e.key = event_key
        WHERE score >= 0 GROUP BY ALL ORDER BY year, comp_level""",
    )
    estimates = sorted(approx_score_quantiles(spark, folder).collect())
    for approx, exact in zip(estimates, exact_rows, strict=True):
        scores = exact["scores"]
        assert approx[:3] == (exact["year"], exact["comp_level"], len(scores))
        assert list(approx[3:]) == sorted(approx[3:])
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), approx[3:], strict=True):
            ranks = range(
                bisect_left(scores, estimate) + 1, bisect_right(scores, estimate) + 1
            )
            assert any(
                abs(rank - quantile * len(scores)) <= 0.01 * len(scores) + 1
                for rank in ranks
            )
