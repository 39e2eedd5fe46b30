"""Operations over all raw line tables: profiles, completeness audits, late lines, dedup, merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.plans import merge
from skein.sources.lines import LINE_TABLES, all_tagged_lines, read_table, tagged_lines
from skein.sources.sinks import save_table, table_path
from skein.sources.textfiles import read_numbered_lines

KEY = ["source", "file_id", "line_no"]
FILE_CHUNK = 1 << 16


def _per_line(tagged: DataFrame) -> DataFrame:
    """One row per (source, file_id, line_no) with its text, earliest arrival and row count."""
    return tagged.groupBy(*KEY).agg(
        F.first("line", ignorenulls=True).alias("line"),
        F.min("loaded_at").alias("first_at"),
        F.count("*").alias("copies"),
    )


def _with_file_start(lines: DataFrame) -> DataFrame:
    """Add the first arrival of each line's file.

    A file is joined in chunks of line numbers, so a file that fills much of its table is spread over many tasks.
    """
    chunked = lines.withColumn("chunk", F.floor(F.col("line_no") / FILE_CHUNK))
    chunks = chunked.groupBy("source", "file_id", "chunk").agg(F.min("first_at").alias("chunk_start"))
    of_file = F.min("chunk_start").over(Window.partitionBy("source", "file_id"))
    starts = chunks.select("source", "file_id", "chunk", of_file.alias("file_start"))
    return chunked.join(starts, ["source", "file_id", "chunk"]).drop("chunk")


def _delay_micros() -> F.Column:
    """Microseconds from a file's first arrival to the line's, whatever the session's time zone."""
    return F.timestamp_diff("MICROSECOND", F.col("file_start"), F.col("first_at"))


def late_lines(tagged: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Lines whose earliest arrival is more than ``lateness_seconds`` after their file's first."""
    lines = _with_file_start(_per_line(tagged))
    delay = _delay_micros()
    late = lines.where(delay > F.lit(int(lateness_seconds) * 1_000_000).cast("bigint"))
    return late.select(
        *KEY,
        F.col("first_at").alias("loaded_at"),
        F.floor(delay / 1_000_000).cast("bigint").alias("delay_seconds"),
    )


def table_profile(tagged: DataFrame) -> DataFrame:
    """Per source table: volume, files, redeliveries, null/empty/longest lines, late lines, skew."""
    lines = _with_file_start(_per_line(tagged))
    late_flag = _delay_micros() > F.lit(3600 * 1_000_000).cast("bigint")
    per_file = lines.groupBy("source", "file_id").agg(F.count("*").alias("n"))
    busiest = per_file.groupBy("source").agg(F.max("n").alias("top"), F.count("*").alias("files"))
    per_source = lines.groupBy("source").agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("lines"),
        F.count_if(F.col("line").isNull()).alias("null_lines"),
        F.count_if(F.col("line") == "").alias("empty_lines"),
        F.coalesce(F.max(F.length("line")), F.lit(0)).cast("int").alias("longest_line"),
        F.count_if(late_flag).alias("late_lines"),
    )
    span = tagged.groupBy("source").agg(F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))
    return per_source.join(busiest, "source").join(span, "source").select(
        "source",
        F.col("rows").cast("bigint"),
        F.col("files").cast("bigint"),
        F.col("lines").cast("bigint"),
        (F.col("rows") - F.col("lines")).cast("bigint").alias("repeated_rows"),
        F.col("null_lines").cast("bigint"),
        F.col("empty_lines").cast("bigint"),
        "longest_line",
        F.col("late_lines").cast("bigint"),
        (F.col("top") / F.col("lines")).cast("double").alias("top_file_share"),
        "first_loaded",
        "last_loaded",
    )


def gap_audit(tagged: DataFrame) -> DataFrame:
    """Per file: distinct lines, line number range, missing numbers, nulls, copies, arrival span."""
    lines = _per_line(tagged)
    per_file = lines.groupBy("source", "file_id").agg(
        F.count("*").alias("n_lines"),
        F.min("line_no").alias("min_line"),
        F.max("line_no").alias("max_line"),
        F.count_if(F.col("line").isNull()).alias("null_lines"),
        F.sum("copies").alias("rows"),
    )
    span = tagged.groupBy("source", "file_id").agg(
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded")
    )
    return per_file.join(span, ["source", "file_id"]).select(
        "source",
        "file_id",
        F.col("n_lines").cast("bigint"),
        "min_line",
        "max_line",
        (F.col("max_line") - F.col("min_line") + 1 - F.col("n_lines")).cast("bigint").alias("missing"),
        F.col("null_lines").cast("bigint"),
        (F.col("rows") - F.col("n_lines")).cast("bigint").alias("repeated"),
        "first_loaded",
        "last_loaded",
    )


def dedup(tagged: DataFrame) -> DataFrame:
    """One row per (source, file_id, line_no); copies are identical, so any row stands for it."""
    return tagged.dropDuplicates(KEY)


def run_table_profile(spark: SparkSession, root: str) -> DataFrame:
    return table_profile(all_tagged_lines(spark, root))


def run_gap_audit(spark: SparkSession, root: str) -> DataFrame:
    return gap_audit(all_tagged_lines(spark, root))


def run_late_lines(spark: SparkSession, root: str, lateness_seconds: int = 3600) -> DataFrame:
    return late_lines(all_tagged_lines(spark, root), lateness_seconds)


def run_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Write one deduplicated table per source and return their union."""
    out = None
    for table in LINE_TABLES:
        written = save_table(dedup(tagged_lines(read_table(spark, root, table), table)), f"{table}_dedup")
        out = written if out is None else out.unionByName(written)
    return out


MERGE_TABLES = ("calibration_lines", "hand_lines", "game_records")


def run_upsert_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the daily arrivals of three line tables into a keyed target (default: a new one); return it.

    Closed days are merged first. The newest day may still be filling: it goes in by a second merge,
    which resumes from the log of the first.
    """
    arrivals = all_tagged_lines(spark, root, MERGE_TABLES)
    target = target or table_path(spark, "line_upsert_target")
    newest = arrivals.agg(F.to_date(F.max("loaded_at"))).first()[0]
    if newest is not None:
        merge.merge_days(spark, arrivals, target, through=newest - dt.timedelta(days=1))
        merge.merge_days(spark, arrivals, target)
    return merge.read_target(spark, target)


def run_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Number the lines of every text file in ``folder`` and store them as a table."""
    return save_table(read_numbered_lines(spark, folder), "numbered_lines")


def _tagged_sql() -> str:
    return "\n    UNION ALL ".join(
        f"SELECT '{t}' AS source, {fid} AS file_id, line_no, line, loaded_at FROM {t}"
        for t, fid in LINE_TABLES.items()
    )


# Reference SQL (DuckDB, tables registered as views under their names) for the audits above.
TAGGED_LINES_SQL = _tagged_sql()

LATE_LINES_SQL = f"""
WITH tagged AS ({TAGGED_LINES_SQL}),
lines AS (SELECT source, file_id, line_no, min(loaded_at) AS first_at FROM tagged GROUP BY ALL),
files AS (SELECT source, file_id, min(first_at) AS file_start FROM lines GROUP BY ALL)
SELECT l.source, l.file_id, l.line_no, l.first_at AS loaded_at,
       CAST(floor(epoch_us(l.first_at - f.file_start) / 1000000) AS BIGINT) AS delay_seconds
FROM lines l JOIN files f USING (source, file_id)
WHERE l.first_at - f.file_start > INTERVAL 1 HOUR
"""

GAP_AUDIT_SQL = f"""
WITH tagged AS ({TAGGED_LINES_SQL}),
lines AS (SELECT source, file_id, line_no, any_value(line) AS line, count(*) AS copies FROM tagged GROUP BY ALL)
SELECT l.source, l.file_id, count(*)::BIGINT AS n_lines, min(line_no) AS min_line, max(line_no) AS max_line,
       (max(line_no) - min(line_no) + 1 - count(*))::BIGINT AS missing,
       count(*) FILTER (WHERE line IS NULL)::BIGINT AS null_lines,
       (sum(copies) - count(*))::BIGINT AS repeated,
       (SELECT min(loaded_at) FROM tagged t WHERE t.source = l.source AND t.file_id = l.file_id) AS first_loaded,
       (SELECT max(loaded_at) FROM tagged t WHERE t.source = l.source AND t.file_id = l.file_id) AS last_loaded
FROM lines l GROUP BY l.source, l.file_id
"""

DEDUP_SQL = f"""
WITH tagged AS ({TAGGED_LINES_SQL})
SELECT source, file_id, line_no, any_value(line) AS line, any_value(loaded_at) AS loaded_at
FROM tagged GROUP BY source, file_id, line_no
"""
