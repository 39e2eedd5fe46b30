import tempfile

from helpers import raw_lines
from skein.streaming import totals

RING = [".F-S-7.", ".|...|.", ".L---J."]


def test_loop_results_are_withdrawn_while_a_grid_has_a_gap(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = raw_lines(spark, "grid_id", {1: [*RING, ".......", "......."], 2: RING})

    def arrive(part):
        part.coalesce(1).write.mode("append").parquet(f"{folder}/in")
        totals.start_pipe_loop_check(spark, f"{folder}/in", f"{folder}/state", f"{folder}/out").awaitTermination()
        return {(r.grid_id, r.rows, r.length) for r in totals.read_pipe_loop_check(spark, f"{folder}/out").collect()}

    assert arrive(rows.where("line_no <= 3")) == {(1, 3, 12), (2, 3, 12)}
    assert arrive(rows.where("line_no = 5")) == {(2, 3, 12)}
    assert arrive(rows.where("line_no = 4")) == {(1, 5, 12), (2, 3, 12)}
