"""Exact deduplication with a heavy-hitter split.

Two texts are equal when they are identical after deleting all ASCII white space. Of equal
texts, the row with the longest original text stays, then the one with the smallest id.

A text that fills a large part of the table would send all its copies to one shuffle partition.
So a Misra-Gries sketch first names every digest that may hold more than ``support`` of the
rows. Their winners are computed exactly, with map-side combining, and broadcast: at most
``1 / support`` rows, whatever the size of the table. Copies of these texts are settled where
they are read; only the remaining digests are shuffled, and none of those is frequent.

Defined results for odd input: a null text counts as empty; empty texts are equal to each
other; a null id sorts after every other id. :func:`duplicate_groups` lets rows that repeat
both id and text share one verdict, while :func:`drop_duplicates` keeps a single one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.text import WHITE_SPACE, without
from skein.sources.lines import read_table
from skein.sources.sinks import cut_lineage

SUPPORT = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text without white space."""
    return F.sha2(without(F.coalesce(text, F.lit("")), WHITE_SPACE), 256)


def _preference(text: Column, doc_id: Column) -> Column:
    """Sorts the row that should stay before its copies."""
    return F.struct(
        (-F.length(F.coalesce(text, F.lit("")))).alias("minus_chars"),
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
    )


def heavy_winners(digests: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Exact winner and group size of every digest that holds more than ``support`` of the rows.

    ``digests`` has columns ``digest`` and ``preference``. The sketch may also name digests
    below the threshold; they are verified and counted all the same.
    """
    candidates = digests.freqItems(["digest"], support).select(
        F.explode("digest_freqItems").alias("digest")
    )
    return (
        digests.join(F.broadcast(candidates), "digest")
        .groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.min("preference").alias("winner"))
    )


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = SUPPORT
) -> DataFrame:
    """One row per document: ``(<id>, keep_id, group_size, kept, text_sha256)``."""
    digests = cut_lineage(
        docs.select(
            text_digest(F.col(text_col)).alias("digest"),
            _preference(F.col(text_col), F.col(id_col)).alias("preference"),
        )
    )
    winners = F.broadcast(cut_lineage(heavy_winners(digests, support)))
    same = Window.partitionBy("digest")
    rest = digests.join(winners, "digest", "left_anti").select(
        "digest",
        "preference",
        F.count("*").over(same).alias("group_size"),
        F.min("preference").over(same).alias("winner"),
    )
    return (
        digests.join(winners, "digest")
        .unionByName(rest)
        .select(
            F.col("preference.id").alias(id_col),
            F.col("winner.id").alias("keep_id"),
            "group_size",
            (F.col("preference") == F.col("winner")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def drop_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = SUPPORT
) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        text_digest(F.col(text_col)).alias("digest"),
        _preference(F.col(text_col), F.col(id_col)).alias("preference"),
    )
    winners = cut_lineage(heavy_winners(cut_lineage(keyed.select("digest", "preference")), support))
    ordered = Window.partitionBy("digest").orderBy("preference")
    return (
        keyed.join(F.broadcast(winners.select("digest", "winner")), "digest", "left")
        .filter(F.col("winner").isNull() | (F.col("preference") == F.col("winner")))
        .withColumn("place", F.row_number().over(ordered))
        .filter("place = 1")
        .select("row.*")
    )


def run_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate groups of the ``documents`` table."""
    return duplicate_groups(read_table(spark, root, "documents"))
