"""Character grids of all kinds: the cell table and shape/alphabet validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.grids import grid_cells as _grid_cells
from skein.sources.lines import LINE_TABLES, distinct_lines, read_table
from skein.sources.sinks import save_table

GRID_TABLES = ("schematic_rows", "pipe_rows", "sky_rows")

# Characters outside each table's alphabet; schematics accept anything but white space.
BAD_CHARS = {
    "schematic_rows": r"(?U)\s",
    "pipe_rows": r"[^|\-LJ7F.S]",
    "sky_rows": r"[^.#]",
}


def _rows(raw: DataFrame, table: str) -> DataFrame:
    fid = LINE_TABLES[table]
    return distinct_lines(raw, fid).select(F.lit(table).alias("source"), F.col(fid).alias("grid_id"), "line_no", "line")


def grid_cells(raws: dict[str, DataFrame]) -> DataFrame:
    out = None
    for table, raw in raws.items():
        cells = _grid_cells(_rows(raw, table), ["source", "grid_id"])
        out = cells if out is None else out.unionByName(cells)
    return out


def shape_checks(raws: dict[str, DataFrame]) -> DataFrame:
    """Per (source, grid): height, width, raggedness, missing rows, bad characters, starts."""
    out = None
    for table, raw in raws.items():
        r = _rows(raw, table)
        n = F.length("line")
        bad = n - F.length(F.regexp_replace("line", BAD_CHARS[table], ""))
        starts = n - F.length(F.regexp_replace("line", "S", "")) if table == "pipe_rows" else F.lit(None)
        agg = r.groupBy("source", "grid_id").agg(
            F.count("*").alias("height"),
            F.max(n).cast("bigint").alias("width"),
            (F.min(n) != F.max(n)).alias("ragged"),
            (F.max("line_no") - F.count("*")).alias("gaps"),
            F.sum(bad).cast("bigint").alias("bad_chars"),
            F.sum(starts).cast("bigint").alias("starts"),
        )
        out = agg if out is None else out.unionByName(agg)
    valid = (
        ~F.col("ragged")
        & (F.col("gaps") == 0)
        & (F.col("bad_chars") == 0)
        & ((F.col("source") != "pipe_rows") | (F.coalesce(F.col("starts"), F.lit(0)) == 1))
    )
    return out.withColumn("valid", valid)


def _raws(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in GRID_TABLES}


def run_grid_cells(spark: SparkSession, root: str) -> DataFrame:
    return grid_cells(_raws(spark, root))


def run_shape_validation(spark: SparkSession, root: str) -> DataFrame:
    """Check every grid; invalid grids are written to a quarantine table."""
    checked = save_table(shape_checks(_raws(spark, root)), "grid_shape_checks")
    save_table(checked.where(~F.col("valid")), "grid_quarantine")
    return checked
