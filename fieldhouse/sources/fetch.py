"""Fetch endpoints in parallel with conditional (etag) requests, and log the responses."""

import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fieldhouse.model.feeds import HAS_FAILED, LOG_COLUMNS, MAX_ATTEMPTS, OK
from fieldhouse.operators.frames import union_all
from fieldhouse.operators.sequences import with_global_row_number
from fieldhouse.runtime import checkpoint_to_parquet
from fieldhouse.sources.archive import append_to_log

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a DataFrame of requests (with ``endpoint`` and ``sent_etag``) and the attempt number.
# Returns the same rows with each response's ``status``, ``etag`` and ``body``.
Transport = Callable[[DataFrame, int], DataFrame]

# Status, etag and body. The status is None if the service did not respond.
HttpResponse = tuple[int | None, str | None, str | None]

BACKOFF_SECONDS = 2.0

# Bodies can be large, so tasks emit responses in small batches.
_RESPONSES_PER_BATCH = 64


def fetch(
    requests: DataFrame,
    transport: Transport,
    log_dir: str,
    run_time: datetime,
    first_seq: int = 1,
    backoff_seconds: float = BACKOFF_SECONDS,
) -> DataFrame:
    """Send every request, retry failures, and append the final responses to the log.

    Pending requests are retried together, with exponential backoff. Each attempt is checkpointed
    before it is read, so later actions never resend a request. Returns the responses with the log
    columns, ``sent_etag`` and the number of ``attempts``. ``seq`` is assigned in order of the
    requests' ``place`` column, if present, and then their endpoint.
    """
    sort_columns = [name for name in ("place", "endpoint") if name in requests.columns]
    pending = with_global_row_number(requests, sort_columns, "number").select(
        "endpoint", "sent_etag", "number"
    )
    completed_dfs = []
    for attempt in range(1, MAX_ATTEMPTS + 1):
        attempt_df = checkpoint_to_parquet(transport(pending, attempt)).withColumn(
            "attempts", lit(attempt)
        )
        pending = attempt_df.where(HAS_FAILED).select(*pending.columns)
        if attempt == MAX_ATTEMPTS or pending.isEmpty():
            completed_dfs.append(attempt_df)
            break
        completed_dfs.append(attempt_df.where(f"NOT ({HAS_FAILED})"))
        time.sleep(backoff_seconds * 2 ** (attempt - 1))
    responses = union_all(completed_dfs).withColumns(
        {"seq": col("number") + (first_seq - 1), "fetched_at": lit(run_time)}
    )
    append_to_log(responses, log_dir)
    return responses.select(*LOG_COLUMNS, "sent_etag", "attempts")


def fetch_summary(responses: DataFrame) -> DataFrame:
    """Return the outcome of each :func:`fetch` request, with the etag and body length on a 200."""
    return responses.selectExpr(
        "endpoint",
        "sent_etag",
        "attempts",
        "status",
        f"IF(status = {OK}, etag, NULL) AS etag",
        f"IF(status = {OK}, bigint(length(body)), NULL) AS body_length",
    )


def make_executor_transport(
    get: Callable[[str, str | None], HttpResponse], num_connections: int
) -> Transport:
    """Build a transport that calls ``get(endpoint, etag)`` from ``num_connections`` executor tasks."""

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _RESPONSES_PER_BATCH):
                chunk = batch.iloc[start : start + _RESPONSES_PER_BATCH]
                status, etag, body = zip(
                    *map(get, chunk.endpoint, chunk.sent_etag), strict=True
                )
                yield chunk.assign(
                    status=pd.array(status, "Int32"), etag=etag, body=body
                )

    def transport(requests: DataFrame, attempt: int) -> DataFrame:
        schema = f"{requests.schema.toDDL()}, status int, etag string, body string"
        return requests.repartition(num_connections, "endpoint").mapInPandas(
            fetch_partition, schema
        )

    return transport


@dataclass(frozen=True)
class HttpGet:
    """A conditional GET for :func:`make_executor_transport`, throttled by a pause after each call.

    Pass the service's API key in ``headers``.
    """

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30.0
    pause_seconds: float = 0.5
    send: Callable = urlopen

    def __call__(self, endpoint: str, etag: str | None) -> HttpResponse:
        request = Request(self.base_url.rstrip("/") + quote(endpoint))
        for name, value in self.headers.items():
            request.add_unredirected_header(name, value)
        if etag:
            request.add_header("If-None-Match", etag)
        try:
            with self.send(request, timeout=self.timeout_seconds) as response:
                return (
                    response.status,
                    response.headers["ETag"],
                    response.read().decode(errors="replace"),
                )
        except HTTPError as error:
            return error.code, error.headers["ETag"], None
        except (OSError, HTTPException):
            return None, None, None
        finally:
            time.sleep(self.pause_seconds)
