"""Call a JSON web service for each row of a DataFrame, with retries."""

from __future__ import annotations

import http.client
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Executor, ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from queue import SimpleQueue
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, posexplode
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from martspark.runtime import run_concurrently, materialize, session_setting
from martspark.sources.files import JSON_LINES
from martspark.sources.warehouse import Warehouse

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (HTTP status, body). The status is None after a timeout or connection error.
Response = tuple[int | None, str | None]
# Takes a request and an attempt number. Returns the response, or None to stop retrying that request.
Service = Callable[[Mapping[str, Any], int], Response | None]

SUCCESS = "success"
PERMANENT_ERROR = "permanent_error"
GAVE_UP = "gave_up"

_RESULT_SCHEMA = pa.schema(
    [
        ("outcome", pa.string()),
        ("statuses", pa.list_(pa.int32())),
        ("body", pa.string()),
    ]
)
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_REQUESTS_IN_MEMORY = 2_000
# Approximate size of a task's input batches (bytes of requests) and output batches (characters of response bodies).
_RESULT_CHUNK_BYTES = 2 << 20
# Calls queued beyond one per thread, to keep the pool busy while responses are validated and yielded.
_PREFETCH_CALLS = 16
# Spark reads thousands of rows of a row group at once regardless of their size, so store responses in small row groups.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}


class ServiceError(Exception):
    """Raised when a service fails to return a required response."""


@dataclass(frozen=True)
class HttpService:
    """Sends GET requests to a URL template whose ``{fields}`` are filled from the request's columns."""

    url: str
    timeout_seconds: float = 30.0

    def __str__(self) -> str:
        """Return the URL for logging, without the query string and credentials, which may contain secrets."""
        url_parts = urllib.parse.urlsplit(self.url)
        return f"{url_parts.scheme}://{url_parts.netloc.rpartition('@')[2]}{url_parts.path}"

    def __call__(self, request: Mapping[str, Any], attempt_no: int) -> Response:
        fields = {
            name: urllib.parse.quote(str(value), safe="")
            for name, value in request.items()
        }
        try:
            with urllib.request.urlopen(
                self.url.format(**fields), timeout=self.timeout_seconds
            ) as response:
                return response.status or 200, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, None
        except (OSError, http.client.HTTPException):
            return None, None


@dataclass(frozen=True)
class FetchPolicy:
    """Retry, concurrency and validation settings. At most ``tasks * threads`` calls run concurrently.

    ``answer_type`` is ``dict`` for a service that returns JSON objects and ``list`` for arrays.
    An object without the ``required_array`` field is invalid, even if the HTTP status indicates success.
    """

    attempts: int = 3
    first_wait_seconds: float = 2.0
    tasks: int = 4
    threads: int = 8
    answer_type: type = dict
    required_array: str | None = None

    def wait_before(self, attempt_no: int) -> float:
        """Return the exponential backoff delay in seconds, which is zero for the first attempt."""
        return (
            0.0 if attempt_no == 1 else self.first_wait_seconds * 2 ** (attempt_no - 2)
        )


def fetch(
    requests_df: DataFrame,
    keys: Sequence[str],
    service: Service,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Call the service for each request and return its ``keys``, ``outcome``, ``statuses`` and ``body``.

    An attempt succeeds with a status below 400 and a valid JSON body. A 4xx status other than 429 is a
    permanent error; all other failures are retried. ``statuses`` has one entry per attempt. Results are
    materialized, so reusing them does not call the service again. Each task processes requests and
    responses in small chunks, which bounds memory use regardless of input size.
    """
    schema = StructType(
        [*requests_df.select(*keys).schema, *from_arrow_schema(_RESULT_SCHEMA)]
    )
    fetch_fn = partial(
        _fetch_partition, keys=list(keys), service=service, policy=policy
    )
    results_df = requests_df.repartition(policy.tasks, *keys).mapInArrow(
        fetch_fn, schema
    )
    with session_setting(
        requests_df.sparkSession, _ARROW_BATCH_SETTING, str(_RESULT_CHUNK_BYTES)
    ):
        return materialize(results_df, "answers", _SMALL_ROW_GROUP_OPTIONS).rows


def fetch_and_record(
    warehouse: Warehouse,
    name: str,
    requests_df: DataFrame,
    keys: Sequence[str],
    service: Service,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Fetch the requests, then store successful responses as JSON and log every attempt, both under ``raw/<name>``.

    Returns each request's ``outcome``, its number of ``attempts``, the last ``http_status`` and the ``body``.
    """
    results_df = fetch(requests_df, keys, service, policy).withColumn(
        "run_id", lit(warehouse.log.run_id)
    )
    responses_df = results_df.where(col("outcome") == SUCCESS).select(
        "run_id", *keys, "body"
    )
    statuses_df = results_df.select(
        "run_id", *keys, posexplode("statuses").alias("attempt_no", "http_status")
    )
    attempts_df = statuses_df.withColumn("attempt_no", col("attempt_no") + 1)
    run_concurrently(
        warehouse.spark,
        partial(
            warehouse.table(f"raw/{name}/answers", file_format=JSON_LINES).append,
            responses_df,
        ),
        partial(warehouse.table(f"raw/{name}/attempts").append, attempts_df),
    )
    return results_df.selectExpr(
        *keys,
        "outcome",
        "size(statuses) AS attempts",
        "try_element_at(statuses, -1) AS http_status",
        "body",
    )


def fetch_all_or_fail(
    warehouse: Warehouse,
    name: str,
    requests_df: DataFrame,
    service: Service,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Return each request with its response ``body``, raising :class:`ServiceError` if any request fails.

    Logged as the step ``extract_<name>``. Use this when downstream steps would treat a missing response as empty.
    """
    with warehouse.log.step(f"extract_{name}") as log_entry:
        results_df = fetch_and_record(
            warehouse, name, requests_df, requests_df.columns, service, policy
        )
        log_entry.rows_received, log_entry.rows_loaded = results_df.agg(
            count("*"), count("body")
        ).first()
        if log_entry.rows_loaded < log_entry.rows_received:
            raise ServiceError(
                f"Only {log_entry.rows_loaded} of {log_entry.rows_received} requests for {name} succeeded."
            )
    return results_df.select(*requests_df.columns, "body")


def _fetch_partition(
    batches: Iterator[pa.RecordBatch],
    keys: list[str],
    service: Service,
    policy: FetchPolicy,
) -> Iterator[pa.RecordBatch]:
    with ThreadPoolExecutor(policy.threads) as pool:
        for batch in batches:
            for offset in range(0, batch.num_rows, _MAX_REQUESTS_IN_MEMORY):
                requests = batch.slice(offset, _MAX_REQUESTS_IN_MEMORY)
                for chunk in _chunk_results(
                    _fetch_with_retries(requests.to_pylist(), service, policy, pool)
                ):
                    request_keys = requests.select(keys).take(list(chunk))
                    results = pa.RecordBatch.from_pylist(
                        list(chunk.values()), _RESULT_SCHEMA
                    )
                    yield pa.record_batch(
                        [*request_keys.columns, *results.columns],
                        names=[*keys, *_RESULT_SCHEMA.names],
                    )


def _chunk_results(
    results: Iterable[tuple[int, dict[str, Any]]],
) -> Iterator[dict[int, dict[str, Any]]]:
    """Group results into chunks, flushing when the total body length reaches ``_RESULT_CHUNK_BYTES``."""
    chunk, chunk_size = {}, 0
    for index, result in results:
        chunk[index] = result
        chunk_size += len(result["body"] or "")
        if chunk_size >= _RESULT_CHUNK_BYTES:
            yield chunk
            chunk, chunk_size = {}, 0
    if chunk:
        yield chunk


def _fetch_with_retries(
    requests: list[dict[str, Any]],
    service: Service,
    policy: FetchPolicy,
    pool: Executor,
) -> Iterator[tuple[int, dict[str, Any]]]:
    """Yield each request's index and final result as it completes.

    Failed requests are retried in rounds, so the backoff delay applies once per round rather than per request.
    """
    pending = {
        index: {"outcome": GAVE_UP, "statuses": [], "body": None}
        for index in range(len(requests))
    }
    for attempt_no in range(1, policy.attempts + 1):
        if not pending:
            break
        time.sleep(policy.wait_before(attempt_no))
        calls = {
            index: partial(service, requests[index], attempt_no) for index in pending
        }
        for index, response in _iter_completed_responses(
            calls, pool, policy.threads + _PREFETCH_CALLS
        ):
            result = pending[index]
            if response is not None:
                status, body = response
                outcome = _classify_outcome(status, body, policy)
                result["statuses"].append(status)
                result.update(
                    outcome=outcome, body=body if outcome == SUCCESS else None
                )
            if response is None or result["outcome"] != GAVE_UP:
                yield index, pending.pop(index)
    yield from pending.items()


def _iter_completed_responses(
    calls: Mapping[int, Callable[[], Response | None]],
    pool: Executor,
    max_in_flight: int,
) -> Iterator[tuple[int, Response | None]]:
    """Yield responses in completion order, with at most ``max_in_flight`` calls submitted but not yet consumed."""
    in_flight, completed = {}, SimpleQueue()

    def wait_for_next_response() -> tuple[int, Response | None]:
        future = completed.get()
        return in_flight.pop(future), future.result()

    for index, call in calls.items():
        if len(in_flight) == max_in_flight:
            yield wait_for_next_response()
        submitted_future = pool.submit(call)
        in_flight[submitted_future] = index
        submitted_future.add_done_callback(completed.put)
    while in_flight:
        yield wait_for_next_response()


def _classify_outcome(status: int | None, body: str | None, policy: FetchPolicy) -> str:
    """Return the request's outcome, assuming this attempt is its last."""
    if status is None:
        return GAVE_UP
    if 400 <= status < 500 and status != http.HTTPStatus.TOO_MANY_REQUESTS:
        return PERMANENT_ERROR
    return (
        SUCCESS if status < 400 and _is_valid_response_body(body, policy) else GAVE_UP
    )


def _is_valid_response_body(body: str | None, policy: FetchPolicy) -> bool:
    try:
        # ``int`` rejects NaN and Infinity, which Python accepts by default but which are not valid JSON.
        payload = json.loads(
            body or "", parse_constant=int, parse_int=str, parse_float=str
        )
    except (ValueError, RecursionError):
        return False
    if not isinstance(payload, policy.answer_type):
        return False
    return policy.required_array is None or isinstance(
        payload.get(policy.required_array), list
    )
