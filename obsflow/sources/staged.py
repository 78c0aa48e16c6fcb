"""Staged CSV files: listing, line splitting, field parsing and validation.

The stage listing is a table of ``(file_path, modified_at, size_bytes, content)``; the lines
of files in a real folder come from :func:`folder_lines`, which reads large files in splits.
Lines are exploded on the JVM (``split`` + ``posexplode``) and fields are split with a
quote-aware regular expression, so no Python runs per line.  Each line is validated
independently; the verdict is a column, so tolerant loads, strict loads and reject
lists are filters over one parse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.functions.parsing import (
    parse_iso_date, parse_value, split_csv_fields, strip_bom, unquote,
)

HEADER = "series_id,date,value"
# Daily run files: stage/prod/obs/run_date=YYYY-MM-DD/part-NNNNN-<8 hex>.csv
RUN_FILE_PATTERN = r"stage/prod/obs/run_date=[0-9]{4}-[0-9]{2}-[0-9]{2}/part-[0-9]{5}-[0-9a-f]{8}[.]csv"


def is_data_file(path="file_path") -> Column:
    """A staged data file ends in ``.csv`` and has no ``_temporary/`` segment."""
    p = F.col(path) if isinstance(path, str) else path
    return p.endswith(".csv") & ~p.contains("_temporary/")


def data_files(staged: DataFrame) -> DataFrame:
    return staged.filter(is_data_file())


def matching_files(staged: DataFrame, pattern: str) -> DataFrame:
    """Files whose whole path matches ``pattern`` (anchored)."""
    return staged.filter(F.col("file_path").rlike(f"^(?:{pattern})$"))


def file_lines(files: DataFrame, keep_empty: bool = True, more: Sequence[str] = ()) -> DataFrame:
    """One row per line: ``file_path, line_number`` (1-based) and ``line`` without its
    line end, with the columns of its file named in ``more``.  A byte-order mark and ``\\r`` before
    line ends are stripped; a final empty line (after a trailing line end) is not a line."""
    parts = files.select("file_path", *more, F.split(strip_bom("content"), "\n", -1).alias("_all"))
    # The final line is judged here, so that the rows of lines need not carry their whole file.
    ended = F.regexp_replace(F.element_at("_all", -1), "\r$", "") == ""
    lines = F.when(ended, F.slice("_all", F.lit(1), F.size("_all") - 1)).otherwise(F.col("_all"))
    exploded = parts.select("file_path", *more, F.posexplode(lines).alias("_pos", "_raw"))
    out = exploded.select("file_path", *more, (F.col("_pos") + 1).cast("int").alias("line_number"),
                          F.regexp_replace("_raw", "\r$", "").alias("line"))
    return out if keep_empty else out.filter(F.col("line") != "")


def folder_lines(spark: SparkSession, path: str, work: str) -> DataFrame:
    """The lines of all CSV files below a folder, as :func:`file_lines` gives them, with many
    tasks for a large file.

    A task that reads a block of a file does not know how many lines come before it.  So the
    lines are written once to the folder ``work`` with their block and order, and each block's
    first line number is the sum of the counts of the blocks before it.
    """
    block = F.col("_metadata.file_block_start")
    file_path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(path)
     .select(file_path.alias("file_path"), block.alias("block"), F.monotonically_increasing_id().alias("row"), "value").write.parquet(work))
    lines = spark.read.parquet(work)
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file_path", "block").agg(F.min("row").alias("first"), F.count("*").alias("n"))
              .select("file_path", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    number = (F.col("before") + F.col("row") - F.col("first") + 1).cast("int")
    text = F.regexp_replace(F.when(number == 1, strip_bom("value")).otherwise(F.col("value")), "\r$", "")
    return lines.join(blocks, ["file_path", "block"]).select("file_path", number.alias("line_number"), text.alias("line"))


def _is_header(line: Column) -> Column:
    return F.regexp_replace(line, '"', "") == F.lit(HEADER)


def parsed_lines(staged: DataFrame) -> DataFrame:
    """Every data line of every data file in a listing, parsed by :func:`parse_lines`."""
    return parse_lines(file_lines(data_files(staged)))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line but a header in the first one with its parse and verdict.

    Columns: ``file_path, line_number, line, field_count, series_id, data_date, value,
    valid, reason``.  A line is valid when it has three fields, a non-empty trimmed
    series id, a ``yyyy-MM-dd`` calendar date and a value that is a null token or a
    plain decimal within +-999.99 after rounding half up to two places.
    """
    lines = lines.filter(~((F.col("line_number") == 1) & _is_header(F.col("line"))))
    fields = split_csv_fields("line")
    d = lines.select("file_path", "line_number", "line", fields.alias("_f"))
    sid = F.trim(unquote(F.get(F.col("_f"), 0)))
    date_text = unquote(F.get(F.col("_f"), 1))
    value_text = unquote(F.get(F.col("_f"), 2))
    value, value_ok = parse_value(value_text)
    d = d.select("file_path", "line_number", "line", F.size("_f").alias("field_count"),
                 sid.alias("series_id"), parse_iso_date(date_text).alias("data_date"),
                 value.alias("value"), value_ok.alias("_value_ok"))
    reason = (F.when(F.col("field_count") != 3, F.lit("field count"))
              .when(F.col("series_id") == "", F.lit("empty series id"))
              .when(F.col("data_date").isNull(), F.lit("bad date"))
              .when(~F.col("_value_ok"), F.lit("bad value")))
    return (d.withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .drop("_value_ok"))


def valid_rows(parsed: DataFrame) -> DataFrame:
    return (parsed.filter("valid")
            .select("file_path", "line_number", "series_id", "data_date", "value"))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("valid")).select("file_path", "line_number", "line", "reason")


def raw_fields(staged: DataFrame, pattern: str = RUN_FILE_PATTERN) -> DataFrame:
    """Lines of the files matching ``pattern`` as raw string fields ``f1..f3`` (quotes
    removed, white space kept), after dropping the header line 1."""
    lines = file_lines(matching_files(staged, pattern)).filter(F.col("line_number") > 1)
    d = lines.select("file_path", "line_number", split_csv_fields("line").alias("_f"))
    n = F.size("_f")
    return d.select("file_path", "line_number", n.cast("int").alias("field_count"),
                    *[F.when(n > i, unquote(F.get(F.col("_f"), i))).alias(f"f{i + 1}") for i in range(3)])


def columns_by_header(staged: DataFrame, columns=("date", "value")) -> DataFrame:
    """Columns picked by header name (not position) from every data file: one row per
    later non-empty line with ``file_path, line_number`` and the named fields as text."""
    fields = F.transform(split_csv_fields("line"), lambda f: unquote(f))
    # Each file's lines carry the places of the columns in its header.  An empty header line
    # names no column, so its file's fields are NULL.
    first = F.regexp_replace(F.substring_index(strip_bom("content"), "\n", 1), "\r$", "")
    places = [f"_pos_{c}" for c in columns]
    files = (data_files(staged).select("file_path", "content", first.alias("line")).withColumn("_header", fields)
             .select("file_path", "content", *[F.array_position("_header", c).cast("int").alias(p) for c, p in zip(columns, places)]))
    body = file_lines(files, keep_empty=False, more=places).filter(F.col("line_number") > 1).withColumn("_f", fields)
    picked = [F.when((F.col(p) > 0) & (F.col(p) <= F.size("_f")), F.element_at("_f", F.col(p))).alias(c) for c, p in zip(columns, places)]
    return body.select("file_path", "line_number", *picked)


def run_file_summary(staged: DataFrame, pattern: str = RUN_FILE_PATTERN) -> DataFrame:
    """Per daily run file: its run date and the number of non-empty lines after the
    first, counted without exploding lines."""
    files = matching_files(staged, pattern)
    lines = F.split(F.regexp_replace(strip_bom("content"), "\r\n", "\n"), "\n", -1)
    data_lines = F.size(F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(1))),
                                 lambda x: x != ""))
    run_date = F.to_date(F.regexp_extract("file_path", r"run_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1))
    return files.select("file_path", run_date.alias("run_date"), data_lines.cast("long").alias("data_lines"))
