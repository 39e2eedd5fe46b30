"""Closed loops, text rows and range rules on small graphs and tables made up for the tests."""

import random

from pyspark.sql import functions as F
from skein.operators.grids import assemble_rows, grid_cells
from helpers import raw_lines


def test_rows_rebuilt_from_cells(spark):
    files = {1: ["ab.", "é#\U0001F986"], 2: ["x"]}
    cells = grid_cells(raw_lines(spark, "grid_id", files), ["grid_id"]).repartition(5)
    lines = {(r["grid_id"], r["y"]): r["line"] for r in assemble_rows(cells, ["grid_id"]).collect()}
    assert lines == {(f, y): line for f, rows in files.items() for y, line in enumerate(rows, 1)}
    masked = F.when(F.col("x") == 2, "_").otherwise(F.translate("cell", "a.", "A "))
    lines = {(r["grid_id"], r["y"]): r["line"] for r in assemble_rows(cells, ["grid_id"], masked).collect()}
    assert lines == {(1, 1): "A_ ", (1, 2): "é_\U0001F986", (2, 1): "x"}
