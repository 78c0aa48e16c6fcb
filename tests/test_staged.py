"""Staged CSV jobs against a plain-Python reading of the same files."""

import datetime as dt
import decimal
import re

import pandas as pd
import pytest

from obsflow.jobs import staging as J
from obsflow.plans.ingest import stage_listing
from obsflow.sources import staged as S
from tests.helpers import assert_same_rows, data_dir, rows_of_spark

NULLS = {".", "", "NULL", "NONE"}


def py_lines(content):
    c = content[1:] if content.startswith("\ufeff") else content
    parts = c.split("\n")
    out = []
    for i, raw in enumerate(parts):
        line = raw[:-1] if raw.endswith("\r") else raw
        if i == len(parts) - 1 and line == "":
            continue
        out.append((i + 1, line))
    return out


def py_fields(line):
    fields, cur, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur += ch
        elif ch == "," and not quoted:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
    fields.append(cur)
    return fields


def py_unquote(f):
    if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
        f = f[1:-1]
    return f.replace('""', '"')


def py_value(text):
    t = text.strip()
    if t in NULLS:
        return True, None
    if not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", t):
        return False, None
    v = decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return (abs(v) <= decimal.Decimal("999.99")), v


def py_date(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def is_data(path):
    return path.endswith(".csv") and "_temporary/" not in path


def py_parse(folder):
    files = pd.read_parquet(f"{folder}/staged_files.parquet")
    good, bad = [], []
    for path, content in zip(files.file_path, files.content):
        if not is_data(path):
            continue
        for no, line in py_lines(content):
            if no == 1 and line.replace('"', "") == "series_id,date,value":
                continue
            f = py_fields(line)
            ok = len(f) == 3
            sid = py_unquote(f[0]).strip() if ok else None
            date = py_date(py_unquote(f[1])) if ok else None
            vok, val = py_value(py_unquote(f[2])) if ok else (False, None)
            ok = ok and sid != "" and date is not None and vok
            if ok:
                good.append((path, no, sid, date.isoformat(), None if val is None else round(float(val), 6)))
            else:
                bad.append((path, no, line))
    return good, bad


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tolerant_load_rows(spark, scale):
    good, _ = py_parse(data_dir(scale))
    assert_same_rows(rows_of_spark(J.staged_csv_tolerant_load(spark, data_dir(scale))), good)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rejected_lines(spark, scale):
    _, bad = py_parse(data_dir(scale))
    got = rows_of_spark(J.staged_csv_rejects(spark, data_dir(scale)), ["file_path", "line_number", "line"])
    assert_same_rows(got, bad)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_strict_load_takes_whole_files(spark, scale):
    good, bad = py_parse(data_dir(scale))
    failed = {r[0] for r in bad}
    loaded = J.load_stage(spark, data_dir(scale), strict=True)
    assert_same_rows(rows_of_spark(loaded.rows), [r for r in good if r[0] not in failed])
    assert {r.file_path for r in loaded.rejects.collect()} == failed


def _stage(spark, rows):
    return spark.createDataFrame(rows, "file_path string, modified_at timestamp, size_bytes long, content string")


def test_dirty_lines_built_here(spark):
    # Made-up staged files for the test, with each kind of dirt a stage can hold.
    content = ("\ufeffseries_id,date,value\r\n"
               "A,2024-01-01,0.12\r\nA,2024-01-02,.\r\nA,2024-01-03,\r\n\"A\",\"2024-01-04\",\"0.5\"\r\n"
               "A,2024-01-05,0.125\r\nA,bad,1\r\nA,2024-01-08,1000\r\nA,2024-01-09,1,2\r\nA,2024-01-10\r\n"
               "A,2024-01-11,\"1,5\"\r\nA,.,0.2\r\nA,2024-01-12, 0.3\r\nA,2024-02-30,1\r\n")
    now = dt.datetime(2024, 1, 15)
    staged = _stage(spark, [("stage/x/part-1.csv", now, len(content), content),
                            ("stage/x/_temporary/0/part-2.csv", now, 3, "a,b"),
                            ("stage/x/_SUCCESS", now, 0, "")])
    parsed = S.parsed_lines(staged)
    good = sorted((r.line_number, str(r.value)) for r in S.valid_rows(parsed).collect())
    assert good == [(2, "0.12"), (3, "None"), (4, "None"), (5, "0.50"), (6, "0.13"), (13, "0.30")]
    bad = sorted(r.line_number for r in S.rejected_lines(parsed).collect())
    assert bad == [7, 8, 9, 10, 11, 12, 14]


def test_columns_by_header_follow_names(spark):
    # Made-up file for the test whose columns are in another order than usual.
    content = "value,series_id,date\n1.5,A,2024-01-01\n\n2.5,A\n"
    staged = _stage(spark, [("stage/y.csv", dt.datetime(2024, 1, 1), len(content), content)])
    got = sorted(tuple(r) for r in S.columns_by_header(staged).collect())
    assert got == [("stage/y.csv", 2, "2024-01-01", "1.5"), ("stage/y.csv", 4, None, "2.5")]


def test_lines_do_not_carry_their_whole_file(spark):
    # Made-up file for the test.  Rows that hold all lines of their file grow with the square of its length.
    content = "series_id,date,value\nA,2024-01-01,1\r\n\r"
    staged = _stage(spark, [("stage/y.csv", dt.datetime(2024, 1, 1), len(content), content)])
    for lines in (S.file_lines(staged), S.columns_by_header(staged)):
        plan = lines._jdf.queryExecution().executedPlan().toString()
        carried = re.findall(r"\[([^\[\]]*)\], false, \[_pos", plan)
        assert len(carried) == 1 and not re.search("_all|_lines|content", carried[0])
    assert [r.line for r in S.file_lines(staged).collect()] == ["series_id,date,value", "A,2024-01-01,1"]


def test_run_check_counts_lines(spark):
    # Made-up run files for the test: one with two data lines, one with a header only.
    a = "series_id,date,value\r\nA,2024-01-01,1\r\nB,2024-01-01,2\r\n"
    b = "series_id,date,value\n"
    staged = _stage(spark, [
        ("stage/prod/obs/run_date=2026-12-01/part-00000-0123abcd.csv", dt.datetime(2026, 12, 1), len(a), a),
        ("stage/prod/obs/run_date=2026-12-01/part-00001-0123abce.csv", dt.datetime(2026, 12, 1), len(b), b),
        ("stage/prod/obs/run_date=2026-12-01/_SUCCESS", dt.datetime(2026, 12, 1), 0, "")])
    s = S.run_file_summary(staged)
    got = sorted((r.file_path[-18:], r.data_lines) for r in s.collect())
    assert got == [("00000-0123abcd.csv", 2), ("00001-0123abce.csv", 0)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_load_once_plan(spark, scale):
    folder = data_dir(scale)
    files = pd.read_parquet(f"{folder}/staged_files.parquet")
    hist = pd.read_parquet(f"{folder}/load_history.parquet")
    expected = []
    for path, size, mod in zip(files.file_path, files.size_bytes, files.modified_at):
        if not is_data(path):
            continue
        h = hist[hist.file_path == path]
        done = ((h.file_size == size) & (h.file_modified_at == mod) & (h.status != "LOAD_FAILED")).any()
        last = int(h.load_id.max()) if len(h) else None
        expected.append((path, not bool(done), last))
    assert_same_rows(rows_of_spark(J.staged_csv_load_once(spark, folder)), expected)


def test_columns_by_header_with_empty_header(spark):
    # Made-up file for the test whose first line is empty.
    content = "\nA,2024-01-01,1.5\n"
    staged = _stage(spark, [("stage/z.csv", dt.datetime(2024, 1, 1), len(content), content)])
    got = [tuple(r) for r in S.columns_by_header(staged).collect()]
    assert got == [("stage/z.csv", 2, None, None)]


def test_large_files_are_read_in_splits_with_the_same_line_numbers(spark, tmp_path):
    # Made-up staged files: Windows line ends, a byte-order mark, empty lines and no last line end.
    lines = [f"S{k % 7},2024-01-{k % 28 + 1:02},{k % 90}.5" for k in range(4000)]
    (tmp_path / "a b+%41").mkdir()
    (tmp_path / "a b+%41" / "large.csv").write_bytes(("\ufeffseries_id,date,value\r\n" + "\r\n".join(lines) + "\r\n").encode())
    (tmp_path / "small.csv").write_bytes("é\n\n\nlast".encode())
    (tmp_path / "empty.csv").write_bytes(b"")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        found = S.folder_lines(spark, str(tmp_path), str(tmp_path / "work")).collect()
        blocks = spark.read.parquet(str(tmp_path / "work")).select("file_path", "block").distinct().count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    whole = S.file_lines(stage_listing(spark, str(tmp_path))).collect()
    assert blocks > 5 and len(found) == 4005
    assert_same_rows([tuple(r) for r in found], [tuple(r) for r in whole])
