"""Expected results for the extracts, checks and reports that read response bodies from the log."""

import json
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import groupby, pairwise
from statistics import fmean

from tests.plain import rules
from tests.plain.feeds import (
    FEED_SCHEMAS,
    get_nested,
    get_exclusion_reason,
    is_real,
    parse_prefixed_int,
)
from tests.plain.loading import DETAIL_FEEDS, ROSTERED_TABLES, read_log, read_table

COLORS = ("red", "blue")


def sound(folder, feed=None):
    return [r for r in read_log(folder) if r.sound and feed in (None, r.feed)]


def latest(folder, feed):
    return {response.requested: response for response in sound(folder, feed)}


def get_incoming_rows(folder):
    return [pair for response in sound(folder) for pair in response.rows]


def rows_for(folder, table):
    return [row for response in sound(folder) for row in response.rows_for(table)]


def deduplicate_by_key(records, key_field):
    return {
        record[key_field]: record
        for record in reversed(records)
        if record[key_field] is not None
    }


def scores(match):
    return tuple(get_nested(match, "alliances", color, "score") for color in COLORS)


def is_played(match):
    return all(score is not None and score >= 0 for score in scores(match))


def get_match_team_keys(match, colors=COLORS):
    return [
        team
        for color in colors
        for team in get_nested(match, "alliances", color, "team_keys") or []
    ]


def _apply_if_not_null(function, value):
    return None if value is None else function(value)


def _join_non_null(separator, values):
    return (
        None
        if values is None
        else separator.join(value for value in values if value is not None)
    )


def normalize_teams(folder):
    return rows_for(folder, "teams")


def normalize_events(folder):
    events = rows_for(folder, "comp_events")
    return [
        row | {"division_keys": _join_non_null(",", row["division_keys"])}
        for row in events
    ]


def normalize_districts(folder):
    return rows_for(folder, "event_districts")


def normalize_event_teams(folder):
    entries = rows_for(folder, "event_teams")
    return [
        row | {"team_number": parse_prefixed_int("frc", row["team_key"])}
        for row in entries
    ]


def normalize_matches(folder):
    matches = rows_for(folder, "comp_matches")
    return [
        row | {"requested_event_key": row["endpoint"].split("/")[2]} for row in matches
    ]


def normalize_match_alliances(folder):
    alliances = rows_for(folder, "match_alliances")
    return [
        row | {"has_breakdown": row["score_breakdown"] is not None} for row in alliances
    ]


def normalize_match_teams(folder):
    return rows_for(folder, "match_alliance_teams")


def normalize_rankings(folder):
    array_columns = ("extra_stats", "sort_orders")
    for row in rows_for(folder, "rankings"):
        sizes = {
            f"n_{name}": _apply_if_not_null(len, row[name]) for name in array_columns
        }
        yield row | sizes | {
            name: _apply_if_not_null(json.dumps, row[name]) for name in array_columns
        }


def normalize_ranking_info(folder):
    for row in rows_for(folder, "ranking_event_infos"):
        arrays = row["extra_stats_info"], row["sort_order_info"]
        names = _apply_if_not_null(
            lambda labels: [get_nested(label, "name") for label in labels], arrays[1]
        )
        sizes, json_strings = (
            [_apply_if_not_null(func, array) for array in arrays]
            for func in (len, json.dumps)
        )
        yield row["seq"], row["event_key"], *sizes, _join_non_null(
            "|", names
        ), *json_strings


def normalize_alliances(folder):
    return rows_for(folder, "alliances")


def normalize_alliance_teams(folder):
    return rows_for(folder, "alliance_teams")


def check_payloads(folder):
    checked_responses = [response for response in read_log(folder) if response.verdict]
    return [
        vars(r) | {"n_records": len(r.records) if r.sound else None}
        for r in checked_responses
    ]


def check_required(folder):
    counts = Counter(
        (row["seq"], table, column, row["endpoint"])
        for table, row in get_incoming_rows(folder)
        for column in rules.find_missing_columns(table, row)
    )
    return [(*key, n_rows) for key, n_rows in counts.items()]


def check_bounds(folder):
    violations = defaultdict(list)
    for table, row in get_incoming_rows(folder):
        for column, value in rules.find_bounds_violations(row):
            violations[row["seq"], table, column, row["endpoint"]].append(float(value))
    return [
        (*key, len(values), min(values), max(values))
        for key, values in violations.items()
    ]


def check_patterns(folder):
    violations = defaultdict(list)
    for table, row in get_incoming_rows(folder):
        for column, value in rules.find_pattern_violations(table, row):
            violations[table, column, value].append(row["seq"])
    return [
        (*key, len(seqs), len(set(seqs)), min(seqs)) for key, seqs in violations.items()
    ]


def check_unique_keys(folder):
    counts = Counter(
        (row["seq"], table, rules.get_primary_key(table, row))
        for table, row in get_incoming_rows(folder)
    )
    return [
        (seq, table, "|".join(key), n_rows, table != "event_teams")
        for (seq, table, key), n_rows in counts.items()
        if n_rows > 1 and None not in key
    ]


def check_foreign_keys(folder):
    incoming_keys = {
        (table, rules.get_primary_key(table, row))
        for table, row in get_incoming_rows(folder)
    }
    violations = defaultdict(list)
    for table, row in get_incoming_rows(folder):
        for columns, parent, key in rules.get_parent_references(table, row):
            if (parent, key) not in incoming_keys and key not in read_table(
                folder, parent
            ):
                violations[table, ",".join(columns), "|".join(key)].append(row["seq"])
    return [(*key, len(seqs), min(seqs)) for key, seqs in violations.items()]


def excluded_events(folder):
    latest_events = {
        key: (event["name"], get_exclusion_reason(event), response.seq)
        for response in sound(folder, "events")
        for key, event in deduplicate_by_key(response.records, "key").items()
    }
    stored_events = read_table(folder, "comp_events")
    return [
        (key, *details, (key,) in stored_events)
        for key, details in latest_events.items()
        if details[1]
    ]


def feed_member_drift(folder):
    observations_by_field = defaultdict(list)
    for response in read_log(folder):
        if response.verdict not in ("ok", "mistyped") or response.feed == "event_teams":
            continue
        records, schema = json.loads(response.body), FEED_SCHEMAS[response.feed]
        if response.feed == "rankings":
            records = records.get("rankings") if isinstance(records, dict) else None
            schema = schema["rankings"]
        if isinstance(records, list) and all(
            isinstance(record, dict | None) for record in records
        ):
            for record in filter(None, records):
                for name, value in record.items():
                    observations_by_field[
                        response.feed, name, name in schema[0]
                    ].append((response.seq, value))
    for (feed, name, is_declared), observations in observations_by_field.items():
        seqs, values = zip(*observations, strict=True)
        n_non_null = sum(value is not None for value in values)
        yield feed, name, len(observations), n_non_null, min(seqs), max(
            seqs
        ), is_declared


def team_page_cutoff(folder):
    pages = {int(page): response for page, response in latest(folder, "teams").items()}
    cutoff = min([50, *(page for page, response in pages.items() if not response.rows)])
    return [(page, r.seq, len(r.rows), page < cutoff) for page, r in pages.items()]


def audit_store(folder):
    for table in rules.PRIMARY_KEYS:
        for key, row in read_table(folder, table).items():
            for column, value in rules.find_bounds_violations(row):
                yield table, "|".join(key), column, "bound", float(value), None
            for column, value in rules.find_pattern_violations(table, row):
                yield table, "|".join(key), column, "pattern", None, value


def get_referenced_team_keys(response):
    return {
        "event_teams": lambda records: records,
        "matches": lambda records: [
            team for match in records for team in get_match_team_keys(match)
        ],
        "rankings": lambda records: [ranking["team_key"] for ranking in records],
        "alliances": lambda records: [
            team for alliance in records for team in alliance["picks"] or []
        ],
    }[response.feed](response.records)


def dropped_team_keys(folder):
    teams = read_table(folder, "teams")
    rosters = read_table(folder, "event_teams")
    dropped = defaultdict(list)
    for feed in DETAIL_FEEDS:
        for event, response in latest(folder, feed).items():
            for team in get_referenced_team_keys(response):
                reasons = {
                    "missing": team is None,
                    "placeholder": parse_prefixed_int("frc", team)
                    in range(9970, 10000),
                    "malformed": not is_real(team),
                    "unknown_team": (team,) not in teams,
                    "off_roster": feed != "event_teams"
                    and (event, team) not in rosters,
                }
                if reason := next(filter(reasons.get, reasons), None):
                    dropped[event, feed, reason].append(team)
    return [
        (*key, len(team_keys), len(set(team_keys) - {None}))
        for key, team_keys in dropped.items()
    ]


def stale_rows(folder):
    for feed, table in zip(
        DETAIL_FEEDS, ("event_teams", *ROSTERED_TABLES), strict=True
    ):
        latest_responses = latest(folder, feed)
        current_keys = {
            (event, rules.get_primary_key(table, row))
            for event, response in latest_responses.items()
            for row in response.rows_for(table)
        }
        for key, row in read_table(folder, table).items():
            if (event := row["event_key"]) in latest_responses and (
                event,
                key,
            ) not in current_keys:
                yield table, "|".join(key), event, latest_responses[event].seq


def ranking_metrics(folder):
    label_fields = {"sort_orders": "sort_order_info", "extra_stats": "extra_stats_info"}
    for event, response in latest(folder, "rankings").items():
        for team, ranking in deduplicate_by_key(
            response.rows_for("rankings"), "team_key"
        ).items():
            for kind, label_field in label_fields.items():
                labels = dict(enumerate(response.value[label_field] or [], 1))
                for pos, value in enumerate(ranking[kind] or [], 1):
                    label = labels.get(pos)
                    yield event, team, kind, pos, get_nested(label, "name"), get_nested(
                        label, "precision"
                    ), value


def score_corrections(folder):
    observations = defaultdict(list)
    for response in sound(folder, "matches"):
        for key, match in deduplicate_by_key(response.records, "key").items():
            if is_played(match):
                winner = match["winning_alliance"] or ""
                observations[key].append((response.seq, scores(match), winner))
    for key, history in observations.items():
        for (old_seq, old_scores, old_winner), (seq, new_scores, winner) in pairwise(
            history
        ):
            if old_scores != new_scores:
                yield key, seq, old_seq, *old_scores, *new_scores, old_winner != winner


def _get_rank_observations(folder):
    observations = defaultdict(list)
    for response in sound(folder, "rankings"):
        ranked_rows = [
            row for row in response.rows_for("rankings") if row["rank"] is not None
        ]
        for team, row in deduplicate_by_key(ranked_rows, "team_key").items():
            observation = (response.fetched_at, response.seq, row["rank"])
            observations[response.requested, team].append(observation)
    return observations


def ranking_history(folder):
    for key, history in _get_rank_observations(folder).items():
        runs = [
            list(run) for _, run in groupby(history, lambda observation: observation[2])
        ]
        for run, next_run in pairwise([*runs, [(None, None, None)]]):
            (valid_from, from_seq, rank), (valid_to, to_seq, _) = run[0], next_run[0]
            yield *key, from_seq, rank, valid_from, to_seq, valid_to, len(run)


def rank_at_match_time(folder):
    observations = _get_rank_observations(folder)
    for event, response in latest(folder, "matches").items():
        started_matches = [
            row for row in response.rows_for("comp_matches") if row["actual_time"]
        ]
        for key, row in deduplicate_by_key(started_matches, "key").items():
            for team in set(
                filter(is_real, get_match_team_keys(response.records[row["pos"] - 1]))
            ):
                prior_observations = [
                    obs
                    for obs in observations[event, team]
                    if obs[0] <= row["actual_time"]
                ]
                _, seq, rank = max(prior_observations, default=(None, None, None))
                yield event, key, team, row["actual_time"], rank, seq


def result_latency(folder):
    first_results, latencies = {}, defaultdict(list)
    for response in sound(folder, "matches"):
        for match, row in zip(
            response.records, response.rows_for("comp_matches"), strict=True
        ):
            if row["key"] is not None and row["post_result_time"] and is_played(match):
                timestamps = row["post_result_time"], response.fetched_at
                first_results.setdefault((response.requested, row["key"]), timestamps)
    for (event, _), (posted_at, fetched_at) in first_results.items():
        if posted_at >= datetime(2024, 2, 17, tzinfo=UTC):
            latencies[event].append((fetched_at - posted_at).total_seconds())
    for event, seconds in latencies.items():
        yield event, len(seconds), fmean(seconds), max(seconds), sum(
            latency <= 420 for latency in seconds
        )


def stream_scoreboard(folder):
    scoreboard = {}
    for response in sound(folder, "matches"):
        for key, row in deduplicate_by_key(
            response.rows_for("comp_matches"), "key"
        ).items():
            match = response.records[row["pos"] - 1]
            scoreboard[key] = row | dict(
                zip(("red_score", "blue_score"), scores(match), strict=True)
            )
            scoreboard[key] |= {"match_key": key, "is_played": is_played(match)}
    return scoreboard.values()


def stream_team_records(folder):
    results_by_team = defaultdict(list)
    for event, response in latest(folder, "matches").items():
        for match in filter(
            is_played, deduplicate_by_key(response.records, "key").values()
        ):
            for color, opponent_color, score in zip(
                COLORS, reversed(COLORS), scores(match), strict=True
            ):
                won, lost = (
                    match["winning_alliance"] == side
                    for side in (color, opponent_color)
                )
                for team in set(filter(is_real, get_match_team_keys(match, [color]))):
                    results_by_team[event, team].append(
                        (1, won, lost, not (won or lost), score)
                    )
    return [
        (*key, *map(sum, zip(*results, strict=True)))
        for key, results in results_by_team.items()
    ]


def stream_roster_wait(folder):
    first_seqs = {"matches": {}, "event_teams": {}}
    for feed, seqs in first_seqs.items():
        for response in sound(folder, feed):
            for team in filter(is_real, get_referenced_team_keys(response)):
                seqs.setdefault((response.requested, team), response.seq)
    for key, match_seq in first_seqs["matches"].items():
        if key not in read_table(folder, "event_teams"):
            roster_seq = first_seqs["event_teams"].get(key)
            outcome = (
                "never"
                if roster_seq is None
                else "in_time" if roster_seq < match_seq else "late"
            )
            yield *key, match_seq, roster_seq, outcome
