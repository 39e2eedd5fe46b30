"""Result tables and lineage cuts.

Result tables are written as Parquet under a tables root:

* ``spark.skein.tables.dir`` if the session sets it, else
* ``<spark.sql.warehouse.dir>/skein``.

Each write goes to a new folder ``<root>/<table>/run=<run id>``, so a write never replaces or
deletes earlier output; readers pick the run they need. Iterative jobs cut lineage by writing
each round into the session's checkpoint directory; when the session has none, a folder under
the tables root is set once.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

TABLES_DIR_CONF = "spark.skein.tables.dir"
# A table with more rows is never sent whole to every task.
BROADCAST_ROWS = 100_000


def tables_root(spark: SparkSession) -> str:
    root = spark.conf.get(TABLES_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/skein"
    return root.rstrip("/")


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def table_path(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    return f"{tables_root(spark)}/{name}/run={run_id or new_run_id()}"


def save_table(df: DataFrame, name: str, run_id: str | None = None) -> DataFrame:
    """Write ``df`` as a new run of result table ``name`` and return the written rows."""
    spark = df.sparkSession
    path = table_path(spark, name, run_id)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting one under the tables root if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    path = conf_dir or f"{tables_root(spark)}/_checkpoints/{new_run_id()}"
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint directory and scan it back.

    Iterative jobs call this once per round so that each round's plan starts from files on
    shared storage: the plan stays small, and a lost executor only recomputes the current
    round. Parquet is written once per round, unlike an RDD checkpoint, which computes its
    input a second time for the write.

    Spark takes the size of the files for that of the rows, but millions of similar rows fit into a
    small file, and so do long lists of small numbers. So a table of many rows, or with lists in its
    rows, asks for joins that broadcast neither side.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/lineage-{new_run_id()}"
    written = Observation()
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    table = spark.read.parquet(path)
    large = written.get["rows"] > BROADCAST_ROWS or "array<" in df.schema.simpleString()
    return table.hint("merge") if large else table
