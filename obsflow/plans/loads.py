"""Loading staged CSV files into the append-only raw table.

Every file gets its own load id and one load-history row (path, size, modification
time, rows loaded, errors seen, status).  The parse of all lines is written once to a
work table, which cuts its lineage: the raw append, the history rows, the rejects and
the returned rows are all read from it instead of re-parsing the files.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.dates import as_timestamp_lit
from obsflow import fs
from obsflow.plans.layers import Layers, append_raw, read_load_history, read_raw
from obsflow.sources import staged as S

LOADED, PARTIAL, FAILED = "LOADED", "PARTIALLY_LOADED", "LOAD_FAILED"


class LoadResult(NamedTuple):
    """The rows a load appended and the lines it rejected, both read from the parsed lines."""

    rows: DataFrame
    rejects: DataFrame


def files_to_load(staged: DataFrame, history: DataFrame, tried_after: int | None = None) -> DataFrame:
    """Per staged data file: ``to_load`` unless a load that did not fail already took the
    same path, size and modification time; ``last_load_id`` is the latest load of the
    path whatever its outcome.  Loads with an id above ``tried_after`` count even if they failed,
    so that successive runs try a bad file once."""
    files = S.data_files(staged).select("file_path", "size_bytes", "modified_at")
    counts = F.col("status") != FAILED
    if tried_after is not None:
        counts = counts | (F.col("load_id") > tried_after)
    done = (history.filter(counts)
            .select("file_path", F.col("file_size").alias("size_bytes"),
                    F.col("file_modified_at").alias("modified_at"))
            .distinct().withColumn("_done", F.lit(True)))
    last = history.groupBy("file_path").agg(F.max("load_id").alias("last_load_id"))
    return (files.join(done, on=["file_path", "size_bytes", "modified_at"], how="left")
            .join(last, on="file_path", how="left")
            .select("file_path", F.col("_done").isNull().alias("to_load"), "last_load_id"))


def parse_to_work_table(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Parse every line once and keep the result as a table."""
    S.parse_lines(lines).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def assign_load_ids(spark: SparkSession, staged: DataFrame, first_id: int, path: str) -> DataFrame:
    """One new load id per file, fixed by writing it out: ids rise with the files'
    modification times (equal ones by path), so that of two new files the newer wins.

    After a global sort, ``monotonically_increasing_id`` rises across partitions; the
    ids are unique and ordered though not dense, and no single task sees all files.
    """
    files = (S.data_files(staged).select("file_path", "size_bytes", "modified_at")
             .orderBy("modified_at", "file_path")
             .withColumn("_load_id", F.lit(first_id) + F.monotonically_increasing_id()))
    files.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def next_load_id(used: DataFrame) -> int:
    """The id after all of ``used`` (a column ``load_id``)."""
    row = used.agg(F.max("load_id")).collect()[0][0]
    return (row or 0) + 1


def reserve_load_ids(spark: SparkSession, layers: Layers, staged: DataFrame, history: DataFrame, path: str) -> DataFrame:
    """New load ids after all of ``history`` (a column ``load_id``), reserved before raw is
    written: a load that stops before its history rows has used its ids too.  Its rows stay
    without history, and so unmerged, while the retry gets ids of its own."""
    reserved = [int(name) for name in fs.list_names(spark, layers.reserved_load_ids)]
    if not reserved:  # an environment from before ids were reserved
        history = history.unionByName(read_raw(spark, layers).select(F.col("_load_id").alias("load_id")))
    files = assign_load_ids(spark, staged, max(next_load_id(history), *[i + 1 for i in reserved], 1), path)
    last = files.agg(F.max("_load_id")).first()[0]
    if last is not None:
        fs.write_text(spark, f"{layers.reserved_load_ids}/{last}", "")
    return files


def load_staged(spark: SparkSession, layers: Layers, staged: DataFrame, loaded_at=None,
                strict: bool = False, forced: bool = True, work: str | None = None,
                quarantine: bool = True, known_history: DataFrame | None = None, stage_dir: str | None = None) -> LoadResult:
    """Load staged data files into raw.  Those listed without their ``content`` are read from
    the folder ``stage_dir``, large ones in splits.

    Tolerant (default): valid lines are appended and bad lines are skipped and written
    to the quarantine folder.  Strict: each file is all or nothing.  Every line is validated
    before anything is written; a file with a bad line appends nothing and is recorded as
    failed with 0 rows, and the other files load in full.

    New load ids follow the greatest id of the environment's load history and of
    ``known_history`` (loads recorded elsewhere), so the newest load always wins.

    Returns the loaded rows (``file_path, line_number, series_id, data_date, value``) and the
    rejected lines (``file_path, line_number, line, reason``), which name each failed file.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    work = work or f"{layers.work}/load-{dt.datetime.now().strftime('%Y%m%d%H%M%S%f')}"
    lines = S.file_lines(S.data_files(staged))
    if stage_dir is not None:
        unread = S.data_files(staged).filter("content is null").select("file_path")
        lines = lines.unionByName(S.folder_lines(spark, stage_dir, f"{work}/lines").join(unread, "file_path", "left_semi"))
    parsed = parse_to_work_table(spark, lines, f"{work}/parsed")
    history = read_load_history(spark, layers).select("load_id")
    if known_history is not None:
        history = history.unionByName(known_history.select("load_id"))
    files = reserve_load_ids(spark, layers, staged, history, f"{work}/files")

    rows, rejects = S.valid_rows(parsed), S.rejected_lines(parsed)
    if strict:
        rows = rows.join(rejects.select("file_path").distinct(), "file_path", "left_anti")
    append_raw(layers, rows.join(files.select("file_path", "_load_id"), on="file_path", how="inner"), files)

    per_file = parsed.groupBy("file_path").agg(
        F.count(F.when(F.col("valid"), 1)).alias("rows_loaded"),
        F.count(F.when(~F.col("valid"), 1)).alias("errors_seen"))
    if strict:
        per_file = per_file.withColumn("rows_loaded", F.when(F.col("errors_seen") == 0, F.col("rows_loaded")).otherwise(0))
    status = (F.when(F.col("errors_seen") == 0, LOADED)
              .when(F.col("rows_loaded") > 0, PARTIAL).otherwise(FAILED))
    (files.join(per_file, on="file_path", how="left")
     .select(F.col("_load_id").alias("load_id"), "file_path", F.col("size_bytes").alias("file_size"),
             F.col("modified_at").alias("file_modified_at"), as_timestamp_lit(loaded_at).alias("loaded_at"),
             F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
             F.coalesce("errors_seen", F.lit(0)).cast("long").alias("errors_seen"),
             F.when(F.col("rows_loaded").isNull(), F.lit(LOADED)).otherwise(status).alias("status"),
             F.lit(forced).alias("forced"))
     .write.mode("append").parquet(layers.load_history))

    if quarantine:
        rejects.write.mode("append").parquet(layers.quarantine)
    return LoadResult(rows, rejects)
