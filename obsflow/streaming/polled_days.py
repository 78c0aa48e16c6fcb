"""Follow a data source day by day, as a stream whose position is the last day fetched.

The stream source itself only counts days; each batch sends the requests of its days through
a transport (see :mod:`obsflow.plans.ingest`) and keeps what they return.  Spark records the
days of a batch in the checkpoint before it runs and commits them afterwards.  A batch that
was stopped in between runs again with the same days: answers that were saved are used
again, not fetched again, and its rows replace themselves.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as D
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from obsflow import fs
from obsflow.plans.ingest import Transport, with_request_ids
from obsflow.sources import payloads as P

ONE_DAY = dt.timedelta(days=1)


class DaysReader(D.DataSourceStreamReader):
    """The days up to the option ``last_day`` that no batch has had yet, from ``first_day`` on."""

    def __init__(self, options: dict):
        self.first_day, self.last_day = (dt.date.fromisoformat(options[name]) for name in ("first_day", "last_day"))

    def initialOffset(self) -> dict:
        return {"fetched": (self.first_day - ONE_DAY).isoformat()}

    def latestOffset(self) -> dict:
        return {"fetched": self.last_day.isoformat()}

    def partitions(self, start: dict, end: dict) -> list[D.InputPartition]:
        return [D.InputPartition((start["fetched"], end["fetched"]))]

    def read(self, partition: D.InputPartition) -> Iterator[tuple]:
        before, last = map(dt.date.fromisoformat, partition.value)
        for k in range((last - before).days):
            yield (before + (k + 1) * ONE_DAY,)


class DaysSource(D.DataSource):
    @classmethod
    def name(cls) -> str:
        return "days_to_fetch"

    def schema(self) -> str:
        return "day date"

    def streamReader(self, schema: StructType) -> D.DataSourceStreamReader:
        return DaysReader(self.options)


def latest_observations(answers: DataFrame) -> DataFrame:
    """One row for each series and date of the answers' ranges, from the latest answer that has
    it: request ids rise with the time of the answer."""
    return (P.observation_scan(answers).groupBy("series_id", "data_date")
            .agg(F.max_by("value", F.struct("request_id", "position")).alias("value")))


def fetched_days(spark: SparkSession, root: str) -> dt.date | None:
    """The last day whose rows are stored."""
    days = [name.split("_")[-1] for name in fs.list_names(spark, f"{root}/raw")
            if name.startswith("days=") and fs.exists(spark, f"{root}/raw/{name}/_SUCCESS")]
    return max(map(dt.date.fromisoformat, days), default=None)


def poll_days(spark: SparkSession, root: str, series: DataFrame, transport: Transport, first_day: dt.date, last_day: dt.date) -> int:
    """Fetch every day up to ``last_day`` that the stream in the folder ``root`` lacks, for all
    ``series`` (``series_id``), and append the observations to its raw table.  Returns the number
    of batches that ran: none if all days are there."""
    stored = fetched_days(spark, root)
    if stored and stored >= last_day and fs.exists(spark, f"{root}/checkpoint"):
        last_day = stored  # the position never goes back; a batch not committed yet is finished
    spark.dataSource.register(DaysSource)
    ran = []

    def fetch(batch: DataFrame, batch_id: int) -> None:
        first, last = batch.agg(F.min("day"), F.max("day")).first()
        if first is None:
            return
        name = f"{first}_{last}"
        answers = f"{root}/answers/{name}"
        if not fs.exists(spark, f"{answers}/_SUCCESS"):
            requests = series.select("series_id", F.lit(first).alias("observation_start"), F.lit(last).alias("observation_end")).distinct()
            transport(with_request_ids(requests)).write.mode("overwrite").parquet(answers)
        latest_observations(spark.read.parquet(answers)).write.mode("overwrite").parquet(f"{root}/raw/days={name}")
        ran.append(batch_id)

    days = spark.readStream.format("days_to_fetch").options(first_day=first_day.isoformat(), last_day=last_day.isoformat()).load()
    polling = first_day <= last_day
    while polling:
        query = days.writeStream.foreachBatch(fetch).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        # A restart may only finish the batch that was stopped; the next round takes the days after it.
        polling = (fetched_days(spark, root) or first_day) < last_day
    return len(ran)


def read_days(spark: SparkSession, root: str) -> DataFrame:
    """The observations fetched so far: ``series_id, data_date, value``."""
    return spark.read.schema("series_id string, data_date date, value decimal(5,2), days string").parquet(f"{root}/raw").drop("days")
