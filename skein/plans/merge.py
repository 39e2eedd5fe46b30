"""Keyed merge of daily arrivals into a curated line table, resumable and safe to rerun.

The target lives in a folder with two parts:

* ``batches/<run>/day=<date>``: what one day brought, one row per key (Parquet);
* ``log/<run>``: a JSON row per merged day with its folder and how many arrivals it had.

Days are merged in date order, as many at a time as hold a bounded number of arrivals, and logged
as soon as they are written. So each arrival is read about once, and a run that stops loses little.
A day counts once its log row is written: a crash leaves files that nothing refers to, and the next
run goes on with the first day that is not logged. A day is merged again when its arrivals have grown
since, and its new log row replaces the old one; files of other days are never rewritten. Readers
take the latest arrival of every key over all merged days, so merging a day again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.sources.sinks import new_run_id

KEY = ["source", "file_id", "line_no"]
ARRIVALS_PER_WRITE = 50_000_000
_LOG_SCHEMA = "version bigint, day date, folder string, arrivals bigint"
_TARGET_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)


def _merged_days(spark: SparkSession, target: str) -> dict[dt.date, T.Row]:
    """The latest log row of every merged day: one small row per calendar day."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).json(f"{target}/log/*")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":  # nothing merged yet
            return {}
        raise
    return {row["day"]: row for row in log.orderBy("version").collect()}


def latest(rows: DataFrame, *more: str) -> DataFrame:
    """Per key (and the columns ``more``), the row with the latest ``loaded_at``."""
    best = rows.groupBy(*KEY, *more).agg(F.max_by(F.struct("line", "loaded_at"), "loaded_at").alias("_r"))
    return best.select(*KEY, "_r.line", "_r.loaded_at", *more)


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The curated table over all merged days (empty before the first)."""
    folders = [row["folder"] for row in _merged_days(spark, target).values()]
    if not folders:
        return spark.createDataFrame([], _TARGET_SCHEMA)
    return latest(spark.read.schema(_TARGET_SCHEMA).parquet(*folders))


def last_merged_date(spark: SparkSession, target: str) -> dt.date | None:
    return max(_merged_days(spark, target), default=None)


def merge_days(
    spark: SparkSession,
    arrivals: DataFrame,
    target: str,
    through: dt.date | None = None,
    only: dt.date | None = None,
) -> int:
    """Merge every day of ``arrivals`` that is new or has grown since it was merged.

    ``arrivals`` has the target's columns and is only ever appended to; a row's day is the
    calendar date of ``loaded_at``. ``through`` leaves later days for another run; ``only`` merges
    that one day again whatever the log says. Returns the number of days merged.
    """
    merged = _merged_days(spark, target)
    dated = arrivals.select(*_TARGET_SCHEMA.fieldNames(), F.to_date("loaded_at").alias("day"))
    counts = {row["day"]: row["count"] for row in dated.groupBy("day").count().collect()}
    if only is not None:
        pending = [only] if only in counts else []
    else:
        pending = sorted(
            day
            for day, count in counts.items()
            if (through is None or day <= through) and (day not in merged or merged[day]["arrivals"] != count)
        )
    if not pending:
        return 0
    version = 1 + max((row["version"] for row in merged.values()), default=0)
    batch: dict[dt.date, int] = {}
    for day in pending:
        if batch and sum(batch.values()) + counts[day] > ARRIVALS_PER_WRITE:
            _merge_batch(spark, dated, target, version, batch)
            batch = {}
        batch[day] = counts[day]
    _merge_batch(spark, dated, target, version, batch)
    return len(pending)


def of_days(arrivals: DataFrame, days: list[dt.date]) -> DataFrame:
    """Arrivals of some days; the range of ``loaded_at`` lets the scan skip files and row groups."""
    first, after = (F.lit(str(day)).cast("timestamp_ntz") for day in (min(days), max(days) + dt.timedelta(days=1)))
    return arrivals.where((F.col("loaded_at") >= first) & (F.col("loaded_at") < after) & F.col("day").isin(days))


def _merge_batch(spark: SparkSession, dated: DataFrame, target: str, version: int, counts: dict[dt.date, int]) -> None:
    """Write the days in ``counts`` (arrivals of each) and then their log rows."""
    run = new_run_id()
    batches = f"{target}/batches/{run}"
    # Ranges split a large day over tasks and put small neighbouring days into one.
    latest(of_days(dated, list(counts)), "day").repartitionByRange("day", *KEY).write.partitionBy(
        "day"
    ).parquet(batches)
    entries = [(version, day, f"{batches}/day={day}", arrivals) for day, arrivals in counts.items()]
    spark.createDataFrame(entries, _LOG_SCHEMA).coalesce(1).write.json(f"{target}/log/{run}")
