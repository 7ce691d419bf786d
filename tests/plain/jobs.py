"""Expected results for the jobs that load, refresh and repair the store in a data folder."""

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from fieldhouse.model.tables import TABLES_BY_NAME
from tests.plain import rules
from tests.plain.loading import (
    DETAIL_FEEDS,
    NOW,
    ROSTERED_TABLES,
    ReferenceStore,
    read_log,
    get_data_values,
)


def grouped(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def loaded(folder, feed):
    return ReferenceStore(folder).refresh(read_log(folder), feeds=[feed])


def load_teams(folder):
    return loaded(folder, "teams").rows("teams")


def load_events(folder):
    store = loaded(folder, "events")
    district_names = {
        row["key"]: row["display_name"] for row in store.rows("event_districts")
    }
    return [
        e | {"district_name": district_names.get(e["district_key"])}
        for e in store.rows("comp_events")
    ]


def load_event_teams(folder):
    return loaded(folder, "event_teams").rows("event_teams")


def load_matches(folder):
    store = loaded(folder, "matches")
    teams_by_alliance = grouped(
        store.rows("match_alliance_teams"), "match_key", "alliance_color"
    )
    for key, alliance in store.tables["match_alliances"].items():
        lineup = {
            "team_keys": ",".join(
                sorted(team["team_key"] for team in teams_by_alliance[key])
            ),
            "n_surrogates": sum(
                team["is_surrogate"] for team in teams_by_alliance[key]
            ),
            "n_dq": sum(team["is_dq"] for team in teams_by_alliance[key]),
        }
        yield store.tables["comp_matches"][key[:1]] | alliance | lineup


def load_rankings(folder):
    store = loaded(folder, "rankings")
    labels = {
        row["event_key"]: row["sort_order_info"]
        for row in store.rows("ranking_event_infos")
    }
    for ranking in store.rows("rankings"):
        label = (labels.get(ranking["event_key"]) or [None])[0]
        value = (ranking["sort_orders"] or [None])[0]
        yield ranking | {
            "first_sort_value": value,
            "first_sort_name": label and label["name"],
        }


def load_alliances(folder):
    store = loaded(folder, "alliances")
    picks = grouped(store.rows("alliance_teams"), "event_key", "alliance_name")
    for key, alliance in store.tables["alliances"].items():
        sorted_picks = sorted(
            (pick["pick_order"], pick["team_key"]) for pick in picks[key]
        )
        yield alliance | {
            "picks": ",".join(f"{order}:{team}" for order, team in sorted_picks)
        }


def load_report(folder):
    report = ReferenceStore(folder).refresh(read_log(folder)).report
    out_of_scope_entry = {"outcome": "out_of_scope", "reason": None, "rows_loaded": 0}
    return [
        vars(r) | report.get(r.seq, out_of_scope_entry)
        for r in read_log(folder)
        if r.verdict
    ]


def compute_event_totals(store):
    tables_by_metric = {
        "n_roster": "event_teams",
        "n_matches": "comp_matches",
        "n_appearances": "match_alliance_teams",
        "n_rankings": "rankings",
        "n_alliances": "alliances",
        "n_picks": "alliance_teams",
    }
    totals = {
        m: Counter(row["event_key"] for row in store.rows(t))
        for m, t in tables_by_metric.items()
    }
    totals |= {"score_total": Counter(), "ranking_wins": Counter()}
    for key, alliance in store.tables["match_alliances"].items():
        totals["score_total"][
            store.tables["comp_matches"][key[:1]]["event_key"]
        ] += alliance["score"]
    for ranking in store.rows("rankings"):
        totals["ranking_wins"][ranking["event_key"]] += ranking["wins"] or 0
    for (event_key,) in store.tables["comp_events"]:
        etag = (
            store.tables["etags"].get((f"/event/{event_key}/matches",), {}).get("etag")
        )
        yield {"event_key": event_key, "matches_etag": etag} | {
            m: totals[m][event_key] for m in totals
        }


def refresh_full(folder):
    return compute_event_totals(
        ReferenceStore(folder).refresh(read_log(folder), "full")
    )


def refresh_year(folder):
    return compute_event_totals(
        ReferenceStore(folder).refresh(read_log(folder), "year")
    )


def refresh_live(folder):
    return compute_event_totals(
        ReferenceStore(folder).refresh(read_log(folder), "live")
    )


def refresh_changes(folder):
    initial_tables = ReferenceStore(folder).tables
    for table, rows in ReferenceStore(folder).refresh(read_log(folder)).tables.items():
        row_pairs = [
            (get_data_values(old), get_data_values(rows[key]))
            for key, old in initial_tables[table].items()
        ]
        for column in TABLES_BY_NAME[table].columns:
            value_pairs = [(old.get(column), new.get(column)) for old, new in row_pairs]
            changes = [
                (old is None, new is None) for old, new in value_pairs if old != new
            ]
            change_counts = map(
                changes.count, [(True, False), (False, True), (False, False)]
            )
            yield table, column, len(row_pairs), len(rows) - len(
                row_pairs
            ), *change_counts, len(changes)


def stream_live_load(folder):
    store = ReferenceStore(folder).stream(read_log(folder))
    live_events = store.events_in("live")
    return [
        row for row in compute_event_totals(store) if row["event_key"] in live_events
    ]


def run_schedule(store, log, start, until, backfill=False):
    """Run each scheduled refresh separately and summarize the runs that processed a response."""
    runs = [("full", start)] if backfill else []
    for minute in range(
        int(start.timestamp()) // 60 + 1, int(until.timestamp()) // 60 + 1
    ):
        now = datetime.fromtimestamp(minute * 60, UTC)
        if minute % (24 * 60) == 0 and (now.day == 1 or now.weekday() == 2):
            runs.append(("full" if now.day == 1 else "year", now))
        if minute % 7 == 0:
            runs.append(("live", now))
    pending, summaries = [response for response in log if response.verdict], []
    available_at, earliest_fetch = {}, {}
    for r in reversed(pending):
        earliest_fetch[r.endpoint] = min(
            r.fetched_at, earliest_fetch.get(r.endpoint, r.fetched_at)
        )
        available_at[r.seq] = (
            earliest_fetch[r.endpoint] if r.feed in DETAIL_FEEDS else r.fetched_at
        )
    for scope, now in runs:
        store.refresh([r for r in pending if available_at[r.seq] <= now], scope, now)
        if processed := [store.report[r.seq] for r in pending if r.seq in store.report]:
            pending = [
                response for response in pending if response.seq not in store.report
            ]
            outcomes = Counter(entry["outcome"] for entry in processed)
            counts = [outcomes[name] for name in ("loaded", "unchanged", "rejected")]
            rows_loaded = sum(entry["rows_loaded"] for entry in processed)
            summaries.append((now, scope, len(processed), *counts, rows_loaded))
    return summaries


def scheduled_refreshes(folder):
    log = read_log(folder)
    return run_schedule(
        ReferenceStore(folder), log, min(r.fetched_at for r in log), NOW
    )


def row_lineage(folder):
    log = {response.seq: response for response in read_log(folder)}
    initial_store = ReferenceStore(folder)
    store = ReferenceStore(folder).refresh(read_log(folder))
    for table in store.tables.keys() - {"etags"}:
        for key in store.tables[table]:
            seqs = list(store.suppliers[table, key])
            was_stored = key in initial_store.tables[table]
            first_seq = min(seqs, default=None)
            source_seq = max(seqs, default=None)
            if table == "event_teams":
                source_seq = None if was_stored else first_seq
            lineage = (
                (log[source_seq].endpoint, log[source_seq].fetched_at)
                if source_seq in log
                else [None] * 2
            )
            yield table, "|".join(key), was_stored, len(
                seqs
            ), first_seq, source_seq, *lineage


def late_responses(folder):
    store, arrivals = ReferenceStore(folder), {}
    store.events_in = lambda scope, now: {key for (key,) in store.tables["comp_events"]}
    store.refresh(read_log(folder))
    for row in pq.read_table(f"{folder}/deliveries.parquet").to_pylist():
        arrivals.setdefault(row["seq"], []).append(row["arrived_at"])
    processed = [r for r in read_log(folder) if r.seq in store.report]
    run_times = {}
    for response in processed:
        arrival = min(arrivals.get(response.seq, [response.fetched_at]))
        run_times[response.seq] = arrival + (NOW - arrival) % timedelta(minutes=7)
    for response in processed:
        run_time = run_times[response.seq]
        if newer_seqs := [
            s
            for s in store.judged[response.endpoint]
            if s > response.seq and run_times[s] < run_time
        ]:
            keys = sorted(
                "|".join((table, *key))
                for (table, key), seqs in store.suppliers.items()
                if table != "etags" and response.seq in seqs
                if not any(
                    seq > response.seq and run_times[seq] <= run_time for seq in seqs
                )
            )
            entry = store.report[response.seq]
            summary = entry["outcome"], entry["rows_loaded"], len(keys)
            yield response.seq, response.endpoint, run_time, max(
                newer_seqs
            ), *summary, ",".join(keys)


def replay_dropped_rows(folder):
    store = ReferenceStore(folder)
    etags = {row["endpoint"]: row["etag"] for row in store.rows("etags")}
    checkpointed_responses = {
        response.endpoint: response
        for response in read_log(folder)
        if response.sound and etags.get(response.endpoint, 0) == response.etag
        if (response.requested,) in store.tables["comp_events"]
    }
    for feed, table in zip(
        DETAIL_FEEDS, ("event_teams", *ROSTERED_TABLES), strict=True
    ):
        for response in sorted(
            checkpointed_responses.values(), key=lambda response: -response.seq
        ):
            for row in response.rows_for(table) if response.feed == feed else []:
                key = rules.get_primary_key(table, row)
                references = rules.get_parent_references(table, row)
                if (
                    key not in store.tables[table]
                    and store.admits(table, row, response.requested)
                    and not rules.find_missing_columns(table, row)
                    and all(
                        parent_key in store.tables[parent]
                        for _, parent, parent_key in references
                    )
                ):
                    store.tables[table][key] = row
                    yield table, "|".join(key), row["event_key"], response.seq


def etag_checkpoint(folder):
    etags = ReferenceStore(folder).tables["etags"]
    latest_etags = {r.endpoint: r.etag for r in read_log(folder) if r.sound and r.etag}
    for endpoint, etag in latest_etags.items():
        old = etags.get(
            (endpoint,), {"endpoint": endpoint, "etag": None, "created_at": NOW}
        )
        if old["etag"] != etag:
            etags[endpoint,] = old | {"etag": etag, "updated_at": NOW}
    return etags.values()


def upsert_partial_columns(folder):
    source_columns = ("key", "team_number", "nickname", "name", "city")
    source = {
        (row["key"],): {column: row[column] for column in source_columns}
        for response in read_log(folder)
        if response.sound
        for row in response.rows_for("teams")
        if not rules.find_missing_columns("teams", row)
    }
    teams = ReferenceStore(folder).tables["teams"]
    for key in teams.keys() | source.keys():
        old = teams.get(key)
        new = (old or {"website": None, "rookie_year": None}) | source.get(key, {})
        yield new | {
            "outcome": (
                "inserted" if not old else "unchanged" if new == old else "updated"
            )
        }


def publish_database(folder):
    store = loaded(folder, "teams")
    for table in store.tables:
        rows = store.rows(table)
        min_created_at = min((row["created_at"] for row in rows), default=None)
        yield table, len(rows), sum(
            row["updated_at"] == NOW for row in rows
        ), min_created_at
