"""Raw line tables.

Every raw table holds one text line of one file per row:
``(<file id> bigint, line_no bigint, line string, loaded_at timestamp_ntz)``.
Rows may be delivered more than once; rows equal in (file id, line_no) are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw line tables and the name of their file id column.
LINE_TABLES = {
    "calibration_lines": "doc_id",
    "game_records": "batch_id",
    "schematic_rows": "grid_id",
    "card_lines": "deck_id",
    "almanac_lines": "almanac_id",
    "race_sheets": "sheet_id",
    "hand_lines": "table_id",
    "network_lines": "net_id",
    "reading_lines": "sensor_id",
    "pipe_rows": "grid_id",
    "sky_rows": "image_id",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def distinct_lines(raw: DataFrame, file_id: str) -> DataFrame:
    """One row per (file id, line_no).

    Copies are identical rows, so any row of a key stands for it. The shuffle is on the
    full key, which spreads a hot file over all partitions.
    """
    return raw.dropDuplicates([file_id, "line_no"])


def tagged_lines(raw: DataFrame, table: str) -> DataFrame:
    """Rows of a raw table in the common shape ``(source, file_id, line_no, line, loaded_at)``."""
    return raw.select(
        F.lit(table).alias("source"),
        F.col(LINE_TABLES[table]).alias("file_id"),
        "line_no",
        "line",
        "loaded_at",
    )


def all_tagged_lines(spark: SparkSession, root: str, tables=None) -> DataFrame:
    """Union of raw line tables in the common shape (duplicates kept)."""
    tables = list(tables or LINE_TABLES)
    out = None
    for t in tables:
        df = tagged_lines(read_table(spark, root, t), t)
        out = df if out is None else out.unionByName(df)
    return out
