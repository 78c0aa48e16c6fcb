"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from obsflow.session import new_workspace


def written(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write a DataFrame as a table in a new folder and read it back; also returns the folder,
    for jobs that remove a table once they are done with it."""
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame as a table and read it back: later steps neither repeat its work
    nor depend on the executors that did it."""
    return written(df, name)[0]
