"""Training and held-out split of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLD_OUT_PARTS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that no model may learn from; a null id counts as empty."""
    text = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.crc32(text) % HOLD_OUT_PARTS == 0


def training_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """``(text, label)`` of at most ``max_rows`` labelled documents that are not held out.

    The rows are the first in the order of a hash of their id: a random sample that stays the same
    from run to run. Labels without an id, a value or a document are left out.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("label_id"), F.col(label_col).alias("label"))
        .filter(F.col("label").isNotNull() & F.col("label_id").isNotNull())
        .filter(~held_out(F.col("label_id")))
        .orderBy(F.xxhash64("label_id"), "label_id", "label")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("label_id")).select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label")
    )
