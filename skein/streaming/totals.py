"""Streaming totals over raw line tables arriving as Parquet files in a landing folder.

Every job reads the landing folder as a stream, drops redelivered lines with Spark's
streaming deduplication on (file id, line_no) (state in the checkpoint, so a redelivery counts
once however late it comes), keeps its per-key aggregates as streaming state, and writes each
micro-batch's updated rows to a sink folder tagged with the batch id. A restarted query resumes
from its checkpoint; a replayed batch rewrites the same rows, and readers keep the newest row
per key, so nothing is counted twice.

Sinks are folders of ``epoch=<micro-batch id>/attempt=<id>`` Parquet parts. ``read_*`` returns the current
table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skein.functions.exact import DEC, exact_sum
from skein.plans import calibration, games, hands, readings
from skein.sources.lines import LINE_TABLES
from skein.sources.sinks import new_run_id

RAW_SCHEMA = "{fid} bigint, line_no bigint, line string, loaded_at timestamp_ntz"


def _source(spark: SparkSession, folder: str, table: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMA.format(fid=LINE_TABLES[table]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    df.write.mode("errorifexists").parquet(f"{sink}/epoch={batch_id}/attempt={new_run_id()}")


def _latest(spark: SparkSession, sink: str, key: list[str], columns: list[str]) -> DataFrame:
    """Newest row per key over all written batches (replayed attempts are identical)."""
    rows = spark.read.parquet(sink)
    best = rows.groupBy(*key).agg(F.max_by(F.struct(*columns), "epoch").alias("_r"))
    return best.select(*key, *[F.col(f"_r.{c}").alias(c) for c in columns])


def _start(
    updates: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], mode: str, available_now: bool
) -> StreamingQuery:
    writer = updates.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_calibration_totals(
    spark: SparkSession, source: str, checkpoint: str, sink: str, files_per_batch: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Per-document valued lines and digit totals, kept current as lines stream in."""
    lines = _source(spark, source, "calibration_lines", files_per_batch)
    valued = calibration.digit_values(lines).where(F.col("value").isNotNull())
    agg = valued.groupBy("doc_id").agg(F.count("*").alias("lines"), F.sum("value").alias("total"))
    return _start(agg, checkpoint, lambda b, i: _write_batch(b, sink, i), "update", available_now)


def read_calibration_totals(spark: SparkSession, sink: str) -> DataFrame:
    t = _latest(spark, sink, ["doc_id"], ["lines", "total"])
    return t.select("doc_id", F.col("lines").cast("bigint"), F.col("total").cast("bigint"))


def start_reading_totals(
    spark: SparkSession, source: str, checkpoint: str, sink: str, files_per_batch: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Per-sensor counts and sums of next and previous predictions, kept current."""
    lines = _source(spark, source, "reading_lines", files_per_batch)
    ext = readings.extrapolations(lines).where(F.col("n") >= 2)
    agg = ext.groupBy("sensor_id").agg(
        F.count("*").alias("lines"),
        exact_sum(F.col("next")).alias("next_total"),
        exact_sum(F.col("previous")).alias("previous_total"),
    )
    return _start(agg, checkpoint, lambda b, i: _write_batch(b, sink, i), "update", available_now)


def read_reading_totals(spark: SparkSession, sink: str) -> DataFrame:
    t = _latest(spark, sink, ["sensor_id"], ["lines", "next_total", "previous_total"])
    return t.select(
        "sensor_id", F.col("lines").cast("bigint"), F.col("next_total").cast(DEC), F.col("previous_total").cast(DEC)
    )


def start_game_totals(
    spark: SparkSession, source: str, checkpoint: str, sink: str, files_per_batch: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Per-batch game answers kept current; per-game colour maxima are the streaming state.

    Each micro-batch writes the maxima it changed to ``<sink>/maxima`` and recomputes the
    totals of the batches it touched from all maxima of those batches into ``<sink>/totals``.
    """
    lines = _source(spark, source, "game_records", files_per_batch)
    maxima = games.colour_maxima(games.draw_facts(lines))

    def handle(updated: DataFrame, batch_id: int) -> None:
        spark_ = updated.sparkSession
        updated.persist()
        _write_batch(updated, f"{sink}/maxima", batch_id)
        touched = updated.select("batch_id").distinct()
        all_max = (
            spark_.read.parquet(f"{sink}/maxima")
            .join(touched, "batch_id")
            .groupBy("batch_id", "game_id", "colour")
            .agg(F.max("peak").alias("peak"), F.max("too_large").alias("too_large"))
        )
        _write_batch(games.totals_from_maxima(all_max), f"{sink}/totals", batch_id)
        updated.unpersist()

    return _start(maxima, checkpoint, handle, "update", available_now)


def read_game_totals(spark: SparkSession, sink: str) -> DataFrame:
    t = _latest(spark, f"{sink}/totals", ["batch_id"], ["games", "id_total", "power_total"])
    return t.select("batch_id", F.col("games").cast("bigint"), "id_total", F.col("power_total").cast(DEC))


def start_hand_winnings(
    spark: SparkSession, source: str, checkpoint: str, sink: str, files_per_batch: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Per-table winnings kept current as hands arrive; the hands seen so far are the state.

    New distinct hands are appended to ``<sink>/hands``; the winnings of every table a batch
    touched are recomputed from all its hands with the batch ranking job and written to
    ``<sink>/winnings``.
    """
    lines = _source(spark, source, "hand_lines", files_per_batch).dropDuplicates(["table_id", "line_no"])

    def handle(new: DataFrame, batch_id: int) -> None:
        spark_ = new.sparkSession
        new.persist()  # used twice; without it the source and its state are read again
        _write_batch(new, f"{sink}/hands", batch_id)
        touched = new.select("table_id").distinct()
        seen = spark_.read.parquet(f"{sink}/hands").drop("epoch", "attempt").dropDuplicates(["table_id", "line_no"])
        current = seen.join(touched, "table_id")
        _write_batch(hands.winnings(current, "standard"), f"{sink}/winnings", batch_id)
        new.unpersist()

    return _start(lines, checkpoint, handle, "append", available_now)


def read_hand_winnings(spark: SparkSession, sink: str) -> DataFrame:
    t = _latest(spark, f"{sink}/winnings", ["table_id"], ["hands", "winnings"])
    return t.select("table_id", F.col("hands").cast("bigint"), F.col("winnings").cast(DEC))


def start_pipe_loop_check(
    spark: SparkSession, source: str, checkpoint: str, sink: str, files_per_batch: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Re-evaluate each pipe grid's loop whenever rows of that grid arrive.

    Rows seen so far are appended to ``<sink>/rows``. For every grid a micro-batch touched, the
    grid is checked (no missing row numbers, rectangular, exactly one start); only grids that
    pass get their loop recomputed from all their rows, and the result is written to
    ``<sink>/loops`` with the rows it was computed from. A late row reopens its grid; while the grid
    fails the check, a row without a row count withdraws its earlier result.
    """
    from skein.plans import grids, pipes

    lines = _source(spark, source, "pipe_rows", files_per_batch).dropDuplicates(["grid_id", "line_no"])

    def handle(new: DataFrame, batch_id: int) -> None:
        spark_ = new.sparkSession
        new.persist()
        _write_batch(new, f"{sink}/rows", batch_id)
        touched = new.select("grid_id").distinct()
        seen = spark_.read.parquet(f"{sink}/rows").drop("epoch", "attempt").dropDuplicates(["grid_id", "line_no"])
        current = seen.join(touched, "grid_id")
        checks = grids.shape_checks({"pipe_rows": current}).where("valid").select("grid_id", F.col("height").alias("rows"))
        ready = current.join(checks.select("grid_id"), "grid_id")
        loops = touched.join(checks, "grid_id", "left").join(pipes.loop_farthest(ready), "grid_id", "left").select(
            "grid_id", "rows", "length", "farthest", F.lit(batch_id).cast("bigint").alias("evaluated_at")
        )
        _write_batch(loops, f"{sink}/loops", batch_id)
        new.unpersist()

    return _start(lines, checkpoint, handle, "append", available_now)


def read_pipe_loop_check(spark: SparkSession, sink: str) -> DataFrame:
    """Latest loop result per grid: rows evaluated, loop length, farthest (null when no loop)."""
    latest = _latest(spark, f"{sink}/loops", ["grid_id"], ["rows", "length", "farthest", "evaluated_at"])
    return latest.where(F.col("rows").isNotNull())
