"""An in-memory reference store, backed by dictionaries, that loads one response at a time."""

import json
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from tests.plain import rules
from tests.plain.feeds import ENDPOINT_PATTERNS, Response

NOW = datetime(2024, 3, 10, 3, tzinfo=UTC)
FEEDS = list(ENDPOINT_PATTERNS)
DETAIL_FEEDS = FEEDS[2:]
ROSTERED_TABLES = ("match_alliance_teams", "rankings", "alliance_teams")

_METADATA_COLUMNS = (
    "seq",
    "pos",
    "seat",
    "endpoint",
    "lost_times",
    "created_at",
    "updated_at",
)


@cache
def read_log(folder):
    """Return the responses, deduplicated by seq and in ascending seq order."""
    rows = {
        row["seq"]: row
        for row in pq.read_table(f"{folder}/responses.parquet").to_pylist()
    }
    return [Response(**rows[seq]) for seq in sorted(rows)]


@cache
def read_table(folder, table):
    path = Path(folder, f"{table}.parquet")
    rows = pq.read_table(path).to_pylist() if path.exists() else []
    return {rules.get_primary_key(table, row): row for row in rows}


def get_data_values(row):
    values = {
        column: value
        for column, value in row.items()
        if column not in _METADATA_COLUMNS
    }
    if values.get("score_breakdown") is not None:
        try:
            values["score_breakdown"] = [json.loads(values["score_breakdown"])]
        except ValueError:
            pass
    return values


class ReferenceStore:
    def __init__(self, folder, tables=tuple(rules.PRIMARY_KEYS)):
        self.tables = {
            name: dict(read_table(folder, name)) if name in tables else {}
            for name in rules.PRIMARY_KEYS
        }
        self.report = {}
        self.judged = defaultdict(dict)
        self.first_etags = {}
        self.sound_pages = {}
        self.suppliers = defaultdict(dict)
        self._begin(NOW)

    def rows(self, table):
        return list(self.tables[table].values())

    def events_in(self, scope, now=NOW):
        def is_in_scope(event):
            today = now.astimezone(ZoneInfo(event["timezone"] or "UTC")).date()
            one_day = timedelta(days=1)
            is_active = (
                event["start_date"] - one_day <= today <= event["end_date"] + one_day
            )
            return is_active == (scope == "live") and (
                scope == "full" or event["year"] == now.year
            )

        return {
            event["key"] for event in self.rows("comp_events") if is_in_scope(event)
        }

    def refresh(self, log, scope="full", now=NOW, feeds=None):
        log = [r for r in log if r.status == 200 and r.seq not in self.report]
        self._begin(now)
        for feed in feeds or (DETAIL_FEEDS if scope == "live" else FEEDS):
            if responses := [response for response in log if response.feed == feed]:
                for response in self._with_overtakers(
                    self._in_scope(responses, feed, scope)
                ):
                    self._apply(response)
        return self

    def stream(self, log):
        live_events = self.events_in("live")
        for response in log:
            if (
                response.verdict
                and response.feed in DETAIL_FEEDS
                and response.requested in live_events
            ):
                self._apply(response)
        return self

    def admits(self, table, row, event_key):
        if table == "event_teams":
            return (row["team_key"],) in self.tables["teams"]
        if table in ROSTERED_TABLES:
            return (event_key, row["team_key"]) in self.tables["event_teams"]
        return True

    def _begin(self, now):
        self.now, self.at_start = now, {}

    def _in_scope(self, responses, feed, scope):
        if feed == "teams":
            self.sound_pages |= {r.seq: r for r in responses if r.sound}
            latest_by_page = {
                int(r.requested): r for _, r in sorted(self.sound_pages.items())
            }
            cutoff = min(
                [50, *(page for page, r in latest_by_page.items() if not r.rows)]
            )
            return [
                r
                for r in responses
                if int(r.requested) < cutoff and (r.rows or not r.sound)
            ]
        if feed == "events":
            first_season = 1992 if scope == "full" else self.now.year
            seasons = set(range(first_season, self.now.year + 1)) - {2021}
            return [
                response for response in responses if int(response.requested) in seasons
            ]
        event_keys = self.events_in(scope, self.now)
        return [response for response in responses if response.requested in event_keys]

    def _with_overtakers(self, responses):
        """Add the newer responses from the same endpoint that must be replayed after a late one."""
        batch = {response.seq: response for response in responses}
        for response in responses:
            processed = self.judged[response.endpoint].values()
            batch |= {
                newer.seq: newer
                for newer, _, _ in processed
                if newer.seq > response.seq
            }
        return [batch[seq] for seq in sorted(batch)]

    def _etag_before(self, response):
        stored_etag = self.tables["etags"].get((response.endpoint,), {}).get("etag")
        initial_etag = self.first_etags.setdefault(response.endpoint, stored_etag)
        valid_responses = [
            r
            for r, _, rejection_reason in self.judged[response.endpoint].values()
            if not rejection_reason
        ]
        earlier_etags = [
            (r.seq, r.etag) for r in valid_responses if r.etag and r.seq < response.seq
        ]
        return max(earlier_etags)[1] if earlier_etags else initial_etag

    def _apply(self, response):
        entry = self.report[response.seq] = {
            "reason": None,
            "rows_loaded": 0,
            "run_time": self.now,
        }
        processed = self.judged[response.endpoint]
        if response.seq not in processed:
            eligible_rows = [
                pair for pair in response.rows if self.admits(*pair, response.requested)
            ]
            processed[response.seq] = (
                response,
                eligible_rows,
                self._flaw(response, eligible_rows),
            )
        _, eligible_rows, rejection_reason = processed[response.seq]
        rows = {
            (table, rules.get_primary_key(table, row)): row
            for table, row in eligible_rows
        }
        if response.etag and response.etag == self._etag_before(response):
            entry["outcome"] = "unchanged"
        elif rejection_reason:
            entry.update(outcome="rejected", reason=rejection_reason)
        else:
            entry.update(outcome="loaded", rows_loaded=len(rows))
        if response.etag:
            etag_row = {"endpoint": response.endpoint, "etag": response.etag}
            rows["etags", (response.endpoint,)] = etag_row
        for (table, key), row in rows.items():
            versions = self.suppliers[table, key]
            versions.pop(response.seq, None)
            if entry["outcome"] == "loaded":
                versions[response.seq] = row
            if versions:
                self._put(table, versions[max(versions)])

    def _flaw(self, response, eligible_rows):
        if not response.sound:
            return "unsound"
        if any(rules.find_missing_columns(*pair) for pair in eligible_rows):
            return "required"
        keys = [
            (table, rules.get_primary_key(table, row))
            for table, row in eligible_rows
            if table != "event_teams"
        ]
        if len(distinct_keys := set(keys)) < len(keys):
            return "repeated_key"
        for table, row in eligible_rows:
            for _, parent, key in rules.get_parent_references(table, row):
                parent_row = self.tables[parent].get(key)
                if parent == table:
                    parent_row = self.at_start.get((parent, key), parent_row)
                if not parent_row and (parent, key) not in distinct_keys:
                    return "reference"
        return (
            "instant"
            if any(row.get("lost_times") for _, row in eligible_rows)
            else None
        )

    def _put(self, table, row):
        key = rules.get_primary_key(table, row)
        old = self.at_start.setdefault((table, key), self.tables[table].get(key))
        is_unchanged = old and get_data_values(old) == get_data_values(row)
        self.tables[table][key] = row | {
            "created_at": old["created_at"] if old else self.now,
            "updated_at": old["updated_at"] if is_unchanged else self.now,
        }
