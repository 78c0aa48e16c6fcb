"""Live fetching of observation payloads on the executors.

A transport turns a DataFrame of requests ``(request_id, series_id,
observation_start, observation_end)`` into answers shaped like the logged API answers
``(request_id, series_id, observation_start, observation_end, requested_at,
http_status, body)``.  Requests are spread over tasks and fetched with
``mapInPandas``; the only per-row Python is the request itself, which waits on the
network.  Failures become answers (status and text, or a NULL body), never job
failures, so one bad series cannot stop a run.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

ANSWER_SCHEMA = ("request_id string, series_id string, observation_start date, observation_end date, "
                 "requested_at timestamp, http_status int, body string")


class UrlFetcher:
    """GET a URL; returns ``(status, body)``.  Network errors give status 0 and no body."""

    def __init__(self, timeout: float = 30.0):
        self.timeout = timeout

    def __call__(self, url: str) -> tuple[int, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return 0, None


class RequestUrls:
    """Builds the request URL of a series and an inclusive date range."""

    def __init__(self, base_url: str, api_key: str | None = None, file_type: str = "json"):
        self.base_url = base_url
        self.api_key = api_key
        self.file_type = file_type

    def __call__(self, series_id: str, start: dt.date, end: dt.date) -> str:
        params = {"series_id": series_id, "observation_start": start.isoformat(),
                  "observation_end": end.isoformat(), "file_type": self.file_type}
        if self.api_key:
            params["api_key"] = self.api_key
        return f"{self.base_url}?{urllib.parse.urlencode(params)}"


def _fetch_partition(urls: Callable, fetcher: Callable) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                start, end = pd.Timestamp(r.observation_start).date(), pd.Timestamp(r.observation_end).date()
                at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                status, body = fetcher(urls(r.series_id, start, end))
                rows.append((str(r.request_id), r.series_id, start, end, at, status, body))
            yield pd.DataFrame(rows, columns=["request_id", "series_id", "observation_start", "observation_end",
                                              "requested_at", "http_status", "body"])
    return run


def http_transport(urls: Callable[[str, dt.date, dt.date], str], fetcher: Callable | None = None,
                   parallelism: int | None = None) -> Callable[[DataFrame], DataFrame]:
    """A transport fetching every request with ``fetcher`` (HTTP GET by default).

    ``parallelism`` caps the number of concurrent tasks (and so requests in flight),
    which keeps the fetch within an API's rate limit.
    """
    fetcher = fetcher or UrlFetcher()

    def fetch(requests: DataFrame) -> DataFrame:
        r = requests.select("request_id", "series_id", "observation_start", "observation_end")
        if parallelism:
            r = r.repartition(parallelism, "request_id")
        return r.mapInPandas(_fetch_partition(urls, fetcher), ANSWER_SCHEMA)
    return fetch


class FileFetcher:
    """Answers a request URL from a folder of saved answers named
    ``<series_id>_<start>_<end>.json``; a missing file is a 404."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, url: str) -> tuple[int, str | None]:
        q = urllib.parse.parse_qs(urllib.parse.urlparse(url).query)
        name = f"{q['series_id'][0]}_{q['observation_start'][0]}_{q['observation_end'][0]}.json"
        try:
            with open(f"{self.folder}/{name}", encoding="utf-8") as f:
                return 200, f.read()
        except FileNotFoundError:
            return 404, '{"error_code": 404, "error_message": "not found"}'
