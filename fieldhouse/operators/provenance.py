"""Row-level provenance: tracking which response supplied a stored row's values.

Each row records its source response, and a merge compares that response with the incoming one.
A key therefore ends up with the values of its highest ``seq``, regardless of which endpoints
return it and the order in which their responses arrive.

A *version* is a row as it appears in one response. Its ``effect`` is 1 if the response is being
loaded, 0 if it was already loaded and is only reread, and -1 if it was loaded but is now withdrawn.
A version may also represent older ones, back to ``oldest_seq``; its ``effect`` then includes them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, sort_array

from fieldhouse.model.tables import Table

_EFFECTIVE_STORED_SEQ = "nullif(old.source_seq, new.withdrawn_seq)"

# SQL expressions over a stored row ``old`` and an incoming row ``new``: whether the incoming
# values take precedence, and the provenance columns of the merged row.
INCOMING_WINS = f"new.source_seq >= coalesce({_EFFECTIVE_STORED_SEQ}, new.source_seq)"
MERGED_PROVENANCE = {
    "source_seq": f"greatest({_EFFECTIVE_STORED_SEQ}, new.source_seq)",
    "source_endpoint": f"IF({INCOMING_WINS}, new.source_endpoint, old.source_endpoint)",
    "first_seq": "least(old.first_seq, new.first_seq)",
    "n_responses": "coalesce(old.n_responses, 0) + coalesce(new.n_responses, 0)",
    "is_shared": """(old.is_shared OR new.is_shared
        OR old.source_endpoint <> new.source_endpoint) IS TRUE""",
    "was_stored": "coalesce(old.was_stored, old._stored, false)",
}


def key_digest(target_tables: Sequence[Table]) -> str:
    """Return SQL that hashes all keys in a response's row arrays for the given tables."""
    key_arrays = ", ".join(
        f"{table.name}.{name}" for table in target_tables for name in table.key
    )
    return f"unhex(sha2(to_json(array({key_arrays})), 256))"


def collapse_superseded_responses(loaded: DataFrame) -> DataFrame:
    """Collapse a run's responses with the same endpoint and ``key_digest`` into the latest one.

    It overwrites every row of the others, so those need only be counted, not merged row by row.
    """
    run_cols = [name for name in ("run_time", "turn") if name in loaded.columns]
    return (
        loaded.withColumn("dropped_teams", sort_array("dropped_teams"))
        .groupBy("endpoint", "key_digest", "dropped_teams", *run_cols)
        .agg(
            *map(
                expr,
                ("min(seq) AS oldest_seq", "max(seq) AS seq", "count(*) AS effect"),
            )
        )
        .select("seq", "oldest_seq", "dropped_teams", "effect")
    )


def get_latest_row_versions(
    versions: DataFrame, table: Table, apart: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version of each key, with its provenance and the ``run_time`` of its values.

    ``withdrawn_seq`` is the latest withdrawn response. A key that appears only in withdrawn
    responses has a null ``source_seq``. ``apart`` lists additional columns to group by.
    """
    group_cols = [*table.key, *apart]
    value_cols = [
        name for name in (*table.value_columns, "run_time") if name not in group_cols
    ]
    oldest_seq_col = "oldest_seq" if "oldest_seq" in versions.columns else "seq"
    with_provenance = versions.selectExpr(
        *group_cols,
        f"struct({', '.join([*value_cols, 'endpoint AS source_endpoint'])}) AS version",
        "IF(effect >= 0, seq, NULL) AS source_seq",
        f"IF(effect >= 0, {oldest_seq_col}, NULL) AS first_seq",
        "IF(effect < 0, seq, NULL) AS withdrawn_seq",
        "effect AS n_responses",
        "false AS is_shared",
    )
    return (
        with_provenance.groupBy(*group_cols)
        .agg(*provenance_aggregates())
        .select("*", "version.*")
        .drop("version")
    )


def provenance_aggregates() -> list[Column]:
    """Return aggregates that merge provenance. Rows hold values and endpoint in a ``version`` struct."""
    endpoint_hash = "xxhash64(version.source_endpoint)"
    return [
        expr("max_by(version, struct(source_seq)) AS version"),
        expr("max(source_seq) AS source_seq"),
        expr("min(first_seq) AS first_seq"),
        expr("max(withdrawn_seq) AS withdrawn_seq"),
        expr("sum(n_responses) AS n_responses"),
        expr(
            f"bool_or(is_shared) OR min({endpoint_hash}) <> max({endpoint_hash}) AS is_shared"
        ),
    ]


def find_successor_spans(
    latest_versions: DataFrame, stored: DataFrame, table: Table
) -> DataFrame:
    """Return ``seq`` ranges to search for replacement values of rows whose source was withdrawn.

    A previously loaded response supersedes the output of :func:`get_latest_row_versions` only if its
    ``seq`` is between ``low`` and ``high``. It must also match ``endpoint``, unless that is null.
    """
    return (
        latest_versions.alias("new")
        .join(stored.alias("old"), list(table.key))
        .filter("old.source_seq = new.withdrawn_seq AND old.n_responses > 1")
        .selectExpr(
            "IF(old.is_shared, NULL, old.source_endpoint) AS endpoint",
            "greatest(new.source_seq + 1, old.first_seq) AS low",
            "old.source_seq - 1 AS high",
            "new.run_time",
        )
        .filter("low <= high")
    )
