import collections
import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.plans import line_ops, merge
from skein.sources.lines import LINE_TABLES, all_tagged_lines
from skein.sources.textfiles import read_numbered_lines


def test_audits_against_brute_force(spark, odd_dir):
    exp_late, exp_gap, exp_prof = set(), {}, {}
    for table, fid in LINE_TABLES.items():
        rows = pq.read_table(f"{odd_dir}/{table}.parquet").to_pylist()
        per = collections.defaultdict(list)
        for r in rows:
            per[(r[fid], r["line_no"])].append(r)
        files = collections.defaultdict(list)
        for (f, n), rs in per.items():
            files[f].append((n, rs))
        late = 0
        for f, lst in files.items():
            start = min(r["loaded_at"] for _, rs in lst for r in rs)
            for n, rs in lst:
                first = min(r["loaded_at"] for r in rs)
                if first - start > dt.timedelta(hours=1):
                    late += 1
                    exp_late.add((table, f, n, first, int((first - start).total_seconds() // 1)))
            ns = [n for n, _ in lst]
            exp_gap[(table, f)] = (
                len(ns), min(ns), max(ns), max(ns) - min(ns) + 1 - len(ns),
                sum(rs[0]["line"] is None for _, rs in lst), sum(len(rs) for _, rs in lst) - len(ns),
                min(r["loaded_at"] for _, rs in lst for r in rs), max(r["loaded_at"] for _, rs in lst for r in rs),
            )
        texts = [rs[0]["line"] for rs in per.values()]
        exp_prof[table] = (
            len(rows), len(files), len(per), len(rows) - len(per), sum(t is None for t in texts), sum(t == "" for t in texts),
            max([len(t) for t in texts if t is not None] or [0]), late, max(len(v) for v in files.values()) / len(per),
            min(r["loaded_at"] for r in rows), max(r["loaded_at"] for r in rows),
        )
    tagged = all_tagged_lines(spark, odd_dir)
    assert {tuple(r) for r in line_ops.late_lines(tagged).collect()} == exp_late
    assert {(r[0], r[1]): tuple(r[2:]) for r in line_ops.gap_audit(tagged).collect()} == exp_gap
    assert {r[0]: tuple(r[1:]) for r in line_ops.table_profile(tagged).collect()} == exp_prof
    assert line_ops.dedup(tagged).count() == sum(v[2] for v in exp_prof.values())


SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)


def test_merge_resume_and_rerun(spark):
    day = dt.datetime(2026, 5, 1, 9)
    rows = [
        ("t", 1, 1, "a", day),
        ("t", 1, 2, "b", day),
        ("t", 1, 1, "a2", day + dt.timedelta(days=1)),
        ("t", 1, 3, None, day + dt.timedelta(days=2)),
        ("t", 1, 2, "b-old", day - dt.timedelta(days=3)),
        ("u", 7, 1, "z", day + dt.timedelta(days=2, hours=3)),
    ]
    arrivals = spark.createDataFrame(rows, SCHEMA)
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/target"
    assert merge.merge_days(spark, arrivals, target, through=dt.date(2026, 5, 1)) == 2
    assert merge.last_merged_date(spark, target) == dt.date(2026, 5, 1)
    merge.merge_days(spark, arrivals, target)
    final = {tuple(r) for r in merge.read_target(spark, target).collect()}
    merge.merge_days(spark, arrivals, target, only=dt.date(2026, 5, 2))
    assert {tuple(r) for r in merge.read_target(spark, target).collect()} == final
    assert final == {
        ("t", 1, 1, "a2", day + dt.timedelta(days=1)),
        ("t", 1, 2, "b", day),
        ("t", 1, 3, None, day + dt.timedelta(days=2)),
        ("u", 7, 1, "z", day + dt.timedelta(days=2, hours=3)),
    }
    fresh = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/target"
    merge.merge_days(spark, arrivals, fresh)
    assert {tuple(r) for r in merge.read_target(spark, fresh).collect()} == final


def test_merge_finds_rows_added_to_a_merged_day(spark):
    day = dt.datetime(2026, 5, 1, 9)
    first = [("t", 1, 1, "a", day), ("t", 1, 2, "b", day + dt.timedelta(days=1))]
    added = [("t", 1, 1, "a2", day + dt.timedelta(hours=1)), ("t", 1, 3, "c", day)]
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/target"
    assert merge.read_target(spark, target).count() == 0
    assert merge.merge_days(spark, spark.createDataFrame(first, SCHEMA), target) == 2
    assert merge.merge_days(spark, spark.createDataFrame(first, SCHEMA), target) == 0
    assert merge.merge_days(spark, spark.createDataFrame(first + added, SCHEMA), target) == 1
    assert {tuple(r) for r in merge.read_target(spark, target).collect()} == {first[1], *added}


def test_merge_keeps_the_days_before_a_stop(spark, monkeypatch):
    monkeypatch.setattr(merge, "ARRIVALS_PER_WRITE", 7)
    days = [dt.datetime(2026, 5, 1, 9) + dt.timedelta(days=n) for n in range(10)]
    arrivals = spark.createDataFrame([("t", 1, n, "a", day) for n, day in enumerate(days)], SCHEMA)
    stop = F.when(F.col("loaded_at") == F.lit(days[9]), F.raise_error(F.lit("stop")).cast("string"))
    stopped = arrivals.withColumn("line", stop.otherwise(F.col("line")))
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/target"
    with pytest.raises(Exception, match="stop"):
        merge.merge_days(spark, stopped, target)
    assert merge.last_merged_date(spark, target) == days[6].date()
    assert merge.merge_days(spark, arrivals, target) == 3
    assert merge.read_target(spark, target).count() == 10


def test_merge_skips_other_days_in_the_scan(spark, tmp_path, capsys):
    spark.createDataFrame([("t", 1, 1, "a", dt.datetime(2026, 5, 1))], SCHEMA).write.parquet(f"{tmp_path}/lines")
    dated = spark.read.parquet(f"{tmp_path}/lines").withColumn("day", F.to_date("loaded_at"))
    merge.of_days(dated, [dt.date(2026, 5, 1)]).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(loaded_at,2026-05-01" in plan and "LessThan(loaded_at,2026-05-02" in plan


def test_numbering_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {
        "11": [f"line {i} é" if i % 7 else "" for i in range(1, 3001)],
        "22": ["only", "two\r"],
        "33": [""],
    }
    for name, lines in files.items():
        with open(os.path.join(folder, f"{name}.txt"), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(t + "\n" for t in lines))
    with open(os.path.join(folder, "skip.csv"), "w") as fh:
        fh.write("not a line file\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = {(r.file, r.line_no): r.line for r in read_numbered_lines(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {(name, i + 1): t for name, lines in files.items() for i, t in enumerate(lines)}
    assert got == expected
