"""Values at the edge of their type, malformed lines and time zones. All lines are made up."""

import datetime

import pytest
from pyspark.sql import functions as F

from skein.functions.exact import lcm_of
from skein.operators.grids import grid_cells
from skein.plans import  line_ops

NOW = datetime.datetime(2026, 3, 8, 1, 30)


def lines(spark, key, *texts, at=NOW):
    rows = [(1, i, text, at) for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, f"{key} long, line_no long, line string, loaded_at timestamp_ntz")


def test_empty_line_has_no_cells(spark):
    assert grid_cells(lines(spark, "grid_id", "", "ab"), ["grid_id"]).count() == 2


def test_lcm_beyond_double_precision(spark):
    a, b = 3037000499, 3037000493 * 2
    got = spark.range(1).select(lcm_of(F.array(F.lit(a * 3), F.lit(b * 3)))).first()[0]
    assert got == a * b * 3


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_results_do_not_depend_on_the_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        late = NOW + datetime.timedelta(minutes=100)
        tagged = spark.createDataFrame(
            [("t", 1, 1, "a", NOW), ("t", 1, 2, "b", late)],
            "source string, file_id long, line_no long, line string, loaded_at timestamp_ntz",
        )
        assert line_ops.late_lines(tagged).first()["delay_seconds"] == 6000
        cut = spark.range(1).select(F.lit(str(late)).cast("timestamp_ntz")).first()[0]
        assert cut == late
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
