"""Jobs compared with reference SQL run by DuckDB over the same Parquet tables."""

import decimal

import duckdb
import pytest

from skein.plans import line_ops
from skein.sources.lines import LINE_TABLES, all_tagged_lines, read_table


def duck(folder, sql):
    con = duckdb.connect()
    for t in LINE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return {tuple(int(v) if isinstance(v, decimal.Decimal) else v for v in row) for row in con.execute(sql).fetchall()}


@pytest.mark.parametrize(
    "job,sql",
    [
        (lambda s, d: line_ops.late_lines(all_tagged_lines(s, d)), line_ops.LATE_LINES_SQL),
        (lambda s, d: line_ops.gap_audit(all_tagged_lines(s, d)), line_ops.GAP_AUDIT_SQL),
        (lambda s, d: line_ops.dedup(all_tagged_lines(s, d)), line_ops.DEDUP_SQL),
    ],
)
def test_job_matches_reference_sql(spark, odd_dir, job, sql):
    got = {tuple(r) for r in job(spark, odd_dir).collect()}
    assert got == duck(odd_dir, sql)
