"""Fetching daily weather from an archive service as a distributed Spark job.

Requests (one per grid cell and date span) are spread over tasks with ``repartition`` (which also
caps how many run at once) and fetched by ``mapInPandas``; each request gets a fixed number of
attempts with a fixed wait between them, and a request that never succeeds is kept as a row with
its error instead of failing the job. The transport is injected: a plain HTTPS GET for the live
service, or a replay of recorded responses. Because Spark may rerun a task, callers write the
fetched rows once and read them back before using them.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType, DateType, DoubleType, IntegerType, StringType, StructField, StructType,
)

from orderlens.settings import (
    FETCH_ATTEMPTS, FETCH_RETRY_WAIT_SECONDS, FETCH_TIMEOUT_SECONDS, LOCAL_TIMEZONE,
    WEATHER_DAILY_MEASURES,
)

# Executors run this module's fetch function; ship it by value so they need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARCHIVE_URL = "https://archive-api.open-meteo.com/v1/archive"

FETCHED = StructType([
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("start_date", DateType()),
    StructField("end_date", DateType()),
    StructField("attempts", IntegerType()),
    StructField("http_status", IntegerType()),
    StructField("body", StringType()),
    StructField("error", StringType()),
])

# A recorded attempt of a request: its status and body, in the order they happened.
RECORDING = ArrayType(StructType([StructField("http_status", IntegerType()),
                                  StructField("body", StringType())]))

Transport = Callable[[str, dict, float], tuple[int, str]]


def http_get(url: str, params: dict, timeout: float) -> tuple[int, str]:
    """GET ``url`` with query ``params``; returns (status, body text). Network errors raise."""
    query = urllib.parse.urlencode(params, doseq=True)
    try:
        with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def request_params(lat: float, lon: float, start, end, timezone: str = LOCAL_TIMEZONE,
                   measures: Sequence[str] = WEATHER_DAILY_MEASURES) -> dict:
    """Query parameters of one archive request: a point, a day span, daily measures, a zone."""
    return {"latitude": lat, "longitude": lon, "start_date": str(start), "end_date": str(end),
            "daily": list(measures), "timezone": timezone}


def with_retries(call: Callable[[], tuple[int, str]], attempts: int = FETCH_ATTEMPTS,
                 wait: float = FETCH_RETRY_WAIT_SECONDS, sleep=time.sleep
                 ) -> tuple[int, int | None, str | None, str | None]:
    """Call until a 200 or ``attempts`` calls; wait between attempts but not after the last.

    Returns (attempts used, last status, last body, error or None).
    """
    status = body = error = None
    for attempt in range(1, attempts + 1):
        try:
            status, body = call()
            if status == 200:
                return attempt, status, body, None
            error = f"HTTP {status}"
        except Exception as exc:  # the request is kept as a failed row, never raised
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        if attempt < attempts:
            sleep(wait)
    return attempts, status, body, error


class Replay:
    """A transport that answers with recorded attempts in order, then fails."""

    def __init__(self, recorded):
        self._answers = [] if recorded is None else list(recorded)

    def __call__(self, url: str, params: dict, timeout: float) -> tuple[int, str]:
        if not self._answers:
            raise ConnectionError("no recorded response left")
        answer = self._answers.pop(0)
        return int(answer["http_status"]), answer["body"]


def _fetcher(transport: Transport | None, url: str, attempts: int, wait: float, timeout: float,
             timezone: str, measures: Sequence[str]):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for req in pdf.to_dict("records"):
                send = transport or Replay(req.get("recorded"))
                params = request_params(req["latitude"], req["longitude"], req["start_date"],
                                        req["end_date"], timezone, measures)
                used, status, body, error = with_retries(
                    lambda: send(url, params, timeout), attempts, wait)
                rows.append((req["latitude"], req["longitude"], req["start_date"],
                             req["end_date"], used, status, body, error))
            yield pd.DataFrame(rows, columns=FETCHED.fieldNames())
    return fetch


def fetch_weather(requests: DataFrame, transport: Transport | None = http_get,
                  url: str = ARCHIVE_URL, concurrency: int | None = None,
                  attempts: int = FETCH_ATTEMPTS, wait: float = FETCH_RETRY_WAIT_SECONDS,
                  timeout: float = FETCH_TIMEOUT_SECONDS, timezone: str = LOCAL_TIMEZONE,
                  measures: Sequence[str] = WEATHER_DAILY_MEASURES) -> DataFrame:
    """One row per request (latitude, longitude, start_date, end_date): attempts, status, body.

    With ``transport=None`` each request replays its ``recorded`` attempts (see ``RECORDING``).
    ``concurrency`` bounds the number of tasks, and so the number of simultaneous requests.
    """
    spread = requests.repartition(concurrency) if concurrency else requests
    fn = _fetcher(transport, url, attempts, wait, timeout, timezone, list(measures))
    return spread.mapInPandas(fn, FETCHED)


def response_body(daily: dict) -> str:
    """A response body holding ``daily`` arrays, as the archive service returns it."""
    return json.dumps({"daily": daily})
