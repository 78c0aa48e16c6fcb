"""``spark.read.format("observations")``: a parallel scan of a series API.

The requests to send are a table of ``request_id, series_id, observation_start,
observation_end`` (an inclusive range), written as Parquet in the folder that the option
``requests`` names.  Each of its files is one input partition, whose task sends the requests
and gives one string row for each element of an answer's ``observations`` array.

Filters on ``series_id``, ``request_id`` and ``obs_date`` reach the requests: those that no
row could pass are not sent, and the others ask only for the dates wanted.

Other options: ``base_url`` and ``api_key`` for HTTP, or ``folder`` to answer from saved
answers (see :class:`obsflow.sources.http.FileFetcher`).
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Iterator

import pyarrow.dataset
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as D
from pyspark.sql.types import StructType

from obsflow.session import new_workspace
from obsflow.sources.http import FileFetcher, RequestUrls, UrlFetcher

SCHEMA = ("request_id string, series_id string, position int, obs_date string, obs_value string, "
          "http_status int")
REQUEST_SCHEMA = "request_id string, series_id string, observation_start date, observation_end date"
REQUESTS_PER_TASK = 100


def whole_date(text: object) -> dt.date | None:
    """The date that ``yyyy-MM-dd`` names, as only such texts sort like dates."""
    try:
        day = dt.date.fromisoformat(str(text))
    except ValueError:
        return None
    return day if day.isoformat() == text else None


class ObservationsReader(D.DataSourceReader):
    def __init__(self, options: dict):
        self.requests = options["requests"]
        self.base_url = options.get("base_url", "http://localhost/series/observations")
        self.api_key = options.get("api_key")
        self.folder = options.get("folder")
        self.names: dict[str, set] = {}
        self.first_day, self.last_day = dt.date.min, dt.date.max

    def pushFilters(self, filters: list[D.Filter]) -> Iterable[D.Filter]:
        for f in filters:
            column = f.attribute[0] if getattr(f, "attribute", None) else None
            if column in ("series_id", "request_id") and isinstance(f, (D.EqualTo, D.In)):
                wanted = set(f.value) if isinstance(f, D.In) else {f.value}
                self.names[column] = self.names.get(column, wanted) & wanted
                continue  # holds for all rows of the requests left
            day = whole_date(f.value) if column == "obs_date" and hasattr(f, "value") else None
            if day and isinstance(f, (D.EqualTo, D.GreaterThan, D.GreaterThanOrEqual)):
                self.first_day = max(self.first_day, day)
            if day and isinstance(f, (D.EqualTo, D.LessThan, D.LessThanOrEqual)):
                self.last_day = min(self.last_day, day)
            yield f

    def partitions(self) -> list[D.InputPartition]:
        store, path = FileSystem.from_uri(self.requests)
        return [D.InputPartition(name) for name in pyarrow.dataset.dataset(path, filesystem=store).files]

    def needed(self, file: str) -> Iterator[tuple[str, str, dt.date, dt.date]]:
        """The requests of a file that are left, each for the dates wanted."""
        rows = pyarrow.dataset.dataset(file, filesystem=FileSystem.from_uri(self.requests)[0]).to_table().to_pylist()
        for r in rows:
            start, end = max(r["observation_start"], self.first_day), min(r["observation_end"], self.last_day)
            if start <= end and all(r[column] in wanted for column, wanted in self.names.items()):
                yield r["request_id"], r["series_id"], start, end

    def read(self, partition: D.InputPartition) -> Iterator[tuple]:
        fetcher = FileFetcher(self.folder) if self.folder else UrlFetcher()
        url = RequestUrls(self.base_url, self.api_key)
        for request_id, series_id, start, end in self.needed(partition.value):
            status, body = fetcher(url(series_id, start, end))
            try:
                payload = json.loads(body) if body else None
            except ValueError:
                payload = None
            observations = payload.get("observations") if isinstance(payload, dict) else None
            for position, o in enumerate(observations if isinstance(observations, list) else []):
                o = o if isinstance(o, dict) else {}
                yield request_id, series_id, position, o.get("date"), o.get("value"), status


class ObservationsDataSource(D.DataSource):
    @classmethod
    def name(cls) -> str:
        return "observations"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> D.DataSourceReader:
        return ObservationsReader(self.options)


def register(spark: SparkSession) -> None:
    """Make the format known to the session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ObservationsDataSource)


def read_observations(spark: SparkSession, requests: DataFrame, **options) -> DataFrame:
    """Send the requests of a table in parallel, up to ``REQUESTS_PER_TASK`` in a file and task."""
    register(spark)
    path = new_workspace(spark, "requests")
    path = path if "://" in path else "file://" + path.removeprefix("file:")
    requests = requests.selectExpr("string(request_id) request_id", "series_id", "date(observation_start) observation_start", "date(observation_end) observation_end")
    requests.write.option("maxRecordsPerFile", REQUESTS_PER_TASK).parquet(path)
    return spark.read.format("observations").option("requests", path).options(**options).load()
