import collections
import itertools
import re

from helpers import  raw_lines
from skein.plans import grids


def test_shape_checks(spark):
    raws = {
        "schematic_rows": raw_lines(spark, "grid_id", {1: ["..1", "*..", ". ."]}),
        "pipe_rows": raw_lines(spark, "grid_id", {2: ["S-7", "|.|", "L-J"], 3: ["S.", "SX"]}),
        "sky_rows": raw_lines(spark, "image_id", {4: ["#..", "..", "..."]}),
    }
    got = {(r.source, r.grid_id): r for r in grids.shape_checks(raws).collect()}
    assert got[("schematic_rows", 1)].bad_chars == 1 and not got[("schematic_rows", 1)].valid
    assert got[("pipe_rows", 2)].valid and got[("pipe_rows", 2)].starts == 1
    assert got[("pipe_rows", 3)].starts == 2 and got[("pipe_rows", 3)].bad_chars == 1
    assert got[("sky_rows", 4)].ragged and got[("sky_rows", 4)].width == 3
    cells = grids.grid_cells(raws).where("source = 'pipe_rows' and grid_id = 2").count()
    assert cells == 9


def _stored(spark, folder):
    raw_lines(spark, "grid_id", {1: ["12.5..", "..*...", "7....9"]}).write.parquet(f"{folder}/rows")
    return spark.read.parquet(f"{folder}/rows")


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out
