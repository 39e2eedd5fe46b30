"""Helpers for building small raw line tables in tests and reading parquet tables in Python."""

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import types as T

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def raw_lines(spark, file_col, files):
    """Raw table from {file_id: [line, ...]}; line_no is the list position, loaded_at fixed."""
    schema = T.StructType(
        [
            T.StructField(file_col, T.LongType(), False),
            T.StructField("line_no", T.LongType(), False),
            T.StructField("line", T.StringType(), True),
            T.StructField("loaded_at", T.TimestampNTZType(), False),
        ]
    )
    rows = [
        (fid, i + 1, line, T0 + dt.timedelta(minutes=i))
        for fid, lines in files.items()
        for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, schema)


def distinct_py(folder, table, file_col):
    """{(file_id, line_no): line} from a parquet table, read without Spark."""
    out = {}
    for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
        out[(r[file_col], r["line_no"])] = r["line"]
    return out


def as_set(df):
    return {tuple(r) for r in df.collect()}
