"""Rasters and point sets: cells, character positions, adjacency, gap expansion, L1 sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.text import token_spans

_STRIP_BITS = 4


def grid_cells(df: DataFrame, by: Sequence[str], text: str = "line", y: str = "line_no") -> DataFrame:
    """One row per character: ``by``, ``y``, ``x`` (1-based), ``cell``; none for an empty line."""
    return df.where(F.col(text) != "").select(
        *by, F.col(y).alias("y"), F.posexplode(F.split(F.col(text), "", -1)).alias("x", "cell")
    ).withColumn("x", (F.col("x") + 1).cast("bigint")).select(*by, "y", "x", "cell")


def char_positions(df: DataFrame, by: Sequence[str], char_class: str, text: str = "line", y: str = "line_no") -> DataFrame:
    """Cells whose character is in ``char_class``: ``by``, ``y``, ``x``, ``cell``.

    Only runs of matching characters are exploded, so sparse grids stay cheap.
    """
    runs = token_spans(df.withColumnRenamed(y, "y"), text, char_class, [*by, "y"])
    return runs.select(
        *by, "y", "x_start", F.posexplode(F.split("token", "", -1)).alias("i", "cell")
    ).select(*by, "y", (F.col("x_start") + F.col("i")).cast("bigint").alias("x"), "cell")


def adjacency_pairs(
    spans: DataFrame, markers: DataFrame, by: Sequence[str], marker_cols=("y", "x", "cell"), loose: bool = False
) -> DataFrame:
    """Pair spans ``(y, x_start, x_end)`` with markers at most one cell away, diagonals included.

    Rows are cut into strips of 16 columns. A marker looks for spans in its strip of three rows, a span
    is listed in every strip that its surroundings reach, so each pair meets once and no strip holds
    more than a few. Returns span columns plus ``marker_y``, ``marker_x``, ``marker`` for touching pairs;
    with ``loose`` also each span that touches no marker, once, with null in these.
    """
    my, mx, mc = marker_cols
    first, last = F.shiftright(F.col("x_start") - 1, _STRIP_BITS), F.shiftright(F.col("x_end") + 1, _STRIP_BITS)
    listed = spans.withColumn("_strip", F.explode(F.sequence(first, last)))
    near = markers.select(
        *[F.col(c).alias(f"_{c}") for c in by],
        F.explode(F.sequence(F.col(my) - 1, F.col(my) + 1)).alias("_y"),
        F.shiftright(mx, _STRIP_BITS).alias("_at"),
        F.col(my).alias("marker_y"),
        F.col(mx).alias("marker_x"),
        F.col(mc).alias("marker"),
    )
    touch = F.col("marker_x").between(F.col("x_start") - 1, F.col("x_end") + 1)
    for c in (*by, "y"):
        touch = (F.col(c) == F.col(f"_{c}")) & touch
    # Both sides have many times the rows of the text they come from: too many to broadcast.
    pairs = listed.join(near.hint("merge"), touch & (F.col("_strip") == F.col("_at")), "left" if loose else "inner")
    if loose:
        touching = F.count("marker").over(Window.partitionBy(*by, "y", "x_start"))
        pairs = pairs.withColumn("_touching", touching).where(
            F.col("marker").isNotNull() | ((F.col("_touching") == 0) & (F.col("_strip") == first))
        )
    return pairs.select(*spans.columns, "marker_y", "marker_x", "marker")


def empty_before(occupied: DataFrame, by: Sequence[str], coord: str, present: DataFrame | None = None) -> DataFrame:
    """For each occupied coordinate, the number of empty lines before it.

    ``occupied`` holds distinct ``(by, coord)`` with at least one point. When ``present`` (all
    existing lines ``(by, coord, has_point)``) is given, empty lines are the present lines without
    points; otherwise every integer position from 1 is a line. Windows are per instance and
    axis, so a window holds at most one value per row or column of one grid.
    """
    if present is not None:
        w = Window.partitionBy(*by).orderBy(coord).rowsBetween(Window.unboundedPreceding, -1)
        lines = present.withColumn(
            "empty_before", F.coalesce(F.count_if(~F.col("has_point")).over(w), F.lit(0))
        )
        return lines.where("has_point").select(*by, coord, "empty_before")
    w = Window.partitionBy(*by).orderBy(coord)
    return occupied.withColumn(
        "empty_before", F.col(coord) - 1 - (F.row_number().over(w) - 1)
    ).select(*by, coord, "empty_before")


def axis_l1_sum(points: DataFrame, by: Sequence[str], coord: str) -> DataFrame:
    """Per instance, the sum of |a - b| over unordered pairs of points along one axis.

    Sum over gaps between consecutive distinct values: gap * k * (n - k), k points before
    the gap. Works on per-value counts, never on pairs.
    """
    counts = points.groupBy(*by, coord).agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*by).orderBy(coord)
    wall = Window.partitionBy(*by)
    g = (
        counts.withColumn("_k", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_n", F.sum("_c").over(wall))
        .withColumn("_next", F.lead(coord).over(w))
    )
    part = F.coalesce((F.col("_next") - F.col(coord)) * F.col("_k") * (F.col("_n") - F.col("_k")), F.lit(0))
    return g.groupBy(*by).agg(F.sum(part).cast("bigint").alias(f"sum_{coord}"))


def straight_links(cells: DataFrame, by: Sequence[str], opens, axis: str) -> DataFrame:
    """Links between tiles of a grid that face each other along one axis, with only straight tiles between.

    ``cells`` has ``by``, ``y``, ``x``, ``cell``; ``axis`` is the coordinate that changes. ``opens(cell, step)``
    tells whether a tile opens towards the larger (+1) or smaller (-1) coordinate. A tile that opens both ways
    is passed, unless ``opens(cell, 0)`` makes it an end all the same. Returns ``by``, the fixed coordinate,
    ``first`` and ``last`` end. Windows hold one row or column of one grid.
    """
    fixed = "x" if axis == "y" else "y"
    line = Window.partitionBy(*by, fixed).orderBy(axis)
    up, down = opens(F.col("cell"), 1), opens(F.col("cell"), -1)
    open_cells = cells.where(up | down).withColumn("_n", F.row_number().over(line))
    ends = open_cells.where(~(up & down) | opens(F.col("cell"), 0)).select(
        *by, fixed, axis, "_n", up.alias("_up"), down.alias("_down")
    )
    before = F.lag(F.struct(axis, "_n", "_up")).over(line)
    return (
        ends.withColumn("_b", before)
        # No cell is missing between the ends if their numbers are as far apart as their places.
        .where(F.col("_b._up") & F.col("_down") & (F.col(axis) - F.col(f"_b.{axis}") == F.col("_n") - F.col("_b._n")))
        .select(*by, fixed, F.col(f"_b.{axis}").alias("first"), F.col(axis).alias("last"))
    )


def scanline_runs(boundary: DataFrame, rows: DataFrame, by: Sequence[str], text: str = "line", y: str = "line_no") -> DataFrame:
    """Runs of cells off a closed boundary, flagged inside by the crossings to their left.

    ``boundary`` has ``by``, ``y``, ``x`` and ``crosses`` (whether the scan line crosses the boundary there).
    Returns ``by``, ``y``, ``x`` of the first cell, ``run`` (its text) and ``inside``, for all ``rows``.
    """
    row = Window.partitionBy(*by, "y").orderBy("x")
    odd = F.count_if("crosses").over(row.rowsBetween(Window.unboundedPreceding, 0)) % 2 == 1
    gaps = boundary.select(*by, "y", (F.col("x") + 1).alias("x"), (F.lead("x").over(row) - 1).alias("to"), odd.alias("inside"), F.row_number().over(row).alias("_n"))
    listed = gaps.groupBy(*by, "y").agg(
        F.collect_list(F.struct("x", "to", "inside")).alias("gaps"), F.min_by("x", "_n").alias("first")
    )
    start = F.struct(F.lit(1).cast("bigint").alias("x"), (F.col("first") - 2).alias("to"), F.lit(False).alias("inside"))
    whole = F.struct(F.lit(1).cast("bigint").alias("x"), F.lit(None).cast("bigint").alias("to"), F.lit(False).alias("inside"))
    texts = rows.select(*by, F.col(y).alias("y"), F.col(text).alias("_text"))
    length = F.coalesce(F.col("to"), F.length("_text")) - F.col("x") + 1
    return (
        texts.join(listed, [*by, "y"], "left")
        .select(*by, "y", "_text", F.inline(F.when(F.col("gaps").isNull(), F.array(whole)).otherwise(F.concat(F.array(start), "gaps"))))
        .where(length > 0)
        .select(*by, "y", "x", F.substring("_text", F.col("x").cast("int"), length.cast("int")).alias("run"), "inside")
    )


def assemble_rows(cells: DataFrame, by: Sequence[str], cell: F.Column | str = "cell") -> DataFrame:
    """Text rows of a grid from its cells or runs of cells: ``by``, ``y``, ``line``, ordered by ``x``."""
    pieces = cells.select(*by, "y", "x", (F.col(cell) if isinstance(cell, str) else cell).alias("_piece"))
    return pieces.groupBy(*by, "y").agg(F.expr("listagg(_piece, '') within group (order by x)").alias("line"))
