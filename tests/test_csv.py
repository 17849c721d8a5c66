import csv
import datetime as dt
import io
import os
import re
import tempfile
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tidewater.operators import sales as ops
from tidewater.plans.sales_etl import sales_etl_typed
from tidewater.sources.csv import csv_scan_typed

INT_RE = re.compile(r"^[+-]?\d+$")
NUM_RE = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def land(order_csv_path, root):
    """Write each path's lines (line_no order, copies once) as one file under root."""
    files = {}
    for r in pq.read_table(order_csv_path).to_pylist():
        files.setdefault(r["path"], {})[r["line_no"]] = r["line"]
    for path, lines in files.items():
        u = urlparse(path)
        target = os.path.join(root, u.netloc, u.path.lstrip("/"))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as f:
            for n in sorted(lines):
                f.write(lines[n] + "\n")
    return files


def _int(v):
    if v is None or not INT_RE.match(v):
        return None
    n = int(v)
    return n if -2**31 <= n < 2**31 else None


def _float(v):
    return float(v) if v is not None and NUM_RE.match(v) else None


def _date(v):
    if v is None or not DATE_RE.match(v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def expected_rows(files):
    out = []
    for path, lines in files.items():
        for n in sorted(lines)[1:]:
            line = lines[n]
            if line.strip() == "":
                continue
            f = next(csv.reader(io.StringIO(line)))
            f = [x if x != "" else None for x in f] + [None] * 8
            out.append((_int(f[0]), f[1], f[2], f[3], _int(f[4]), _float(f[5]), _date(f[6]), f[7]))
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_typed_scan_matches_field_rules(spark, data_root, which):
    root = tempfile.mkdtemp(prefix="landing-")
    files = land(f"{data_root}/{which}/order_csv.parquet", root)
    got = [tuple(r) for r in csv_scan_typed(spark, root).collect()]
    exp = expected_rows(files)
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(got, key=key) == sorted(exp, key=key)


def test_inferred_types_do_not_break_cleaning(spark):
    df = spark.createDataFrame([("1", "A", "x", "r", "two", "3"), ("2", "A", "x", "r", "2", "1.5")],
                               "order_id string, product string, category string, region string, "
                               "quantity string, unit_price string")
    rows = ops.clean_sales(df).collect()
    assert [(r.order_id, r.total_amount) for r in rows] == [("2", 3.0)]


def test_many_folders_are_listed_by_few_tasks(spark, scratch_dir):
    """Each task costs a start and a result, however short its list is."""
    for k in range(60):
        os.makedirs(f"{scratch_dir}/{k}")
        with open(f"{scratch_dir}/{k}/sales.csv", "w") as file:
            file.write(f"order_id\n{k}\n")
    context = spark.sparkContext
    context.setJobGroup(scratch_dir, "listing")
    try:
        sales = csv_scan_typed(spark, scratch_dir)
        tracker = context.statusTracker()
        tasks = [tracker.getStageInfo(stage).numTasks for job in tracker.getJobIdsForGroup(scratch_dir)
                 for stage in tracker.getJobInfo(job).stageIds]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert tasks and max(tasks) <= 32
    assert sorted(row.order_id for row in sales.collect()) == list(range(60))


def test_clean_table_of_many_small_files_has_few(spark, scratch_dir):
    """Each run and each reader of the table would otherwise open a file for every few that landed."""
    os.makedirs(f"{scratch_dir}/in")
    for k in range(60):
        with open(f"{scratch_dir}/in/{k}.csv", "w") as file:
            file.write("order_id,customer_id,product,category,quantity,unit_price,order_date,region\n"
                       f"{k},C1,Pen,Office,2,1.50,2025-01-02,North\n{k},C1,Pen,Office,0,1.50,2025-01-02,North\n")
    result = sales_etl_typed(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert (result.raw_count, result.clean_count, result.read_back_count) == (120, 60, 60)
    assert sorted(row.order_id for row in result.clean.collect()) == list(range(60))
    assert len(result.clean.inputFiles()) == 1
