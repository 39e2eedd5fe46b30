"""SimHash near-duplicates through deletion-variant signatures.

The 64-bit fingerprint of a text has a bit set where more than half of its word shingles' hashes do.
Two texts are linked when their fingerprints differ in at most ``max_bits`` bits.

To find links without comparing all pairs, fingerprints are cut into ``max_bits // 2 + 1`` segments.
If two fingerprints differ in at most ``max_bits`` bits, they differ in at most one bit of some
segment: two bits in each would be too many. So each segment is indexed once for each of its bits
with that bit as a wildcard, an equality join brings together the fingerprints that share such a
variant, and the true distance is checked inside the join.

Only distinct fingerprints are joined, so copies cost nothing there. Connected fingerprints form
one group, named by the smallest document id in it.

Words are runs of characters other than ASCII white space, after lower-casing A-Z. A text with fewer
words than a shingle is one shingle; a null text or one without words has fingerprint zero and is
linked like any other. Repeated rows share a fingerprint. A group whose ids are all null has a null
component id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.components import components
from skein.sources.lines import read_table
from skein.sources.sinks import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
FINGERPRINT_BITS = 64
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as a signed 64-bit integer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=-1))[1:]
    starts = [0, *(e + 1 for e in ends)]
    size = min(shingle_words, len(words))
    spans = list(zip(starts, ends[size - 1 :]))
    counts = np.zeros(FINGERPRINT_BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(spans), _BLOCK):
        block = spans[at : at + _BLOCK]
        hashes = np.fromiter(
            (digest(joined[a:b], HASH_SEED) for a, b in block), dtype=np.uint64, count=len(block)
        )
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(spans)).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of every text as a ``bigint`` column."""

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(text)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and end of each segment."""
    n = max_bits // 2 + 1
    edges = [FINGERPRINT_BITS * i // n for i in range(n + 1)]
    return list(zip(edges, edges[1:]))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _indexed(prints: DataFrame, max_bits: int) -> DataFrame:
    """Every row of ``prints`` once for each segment variant of its ``fp``."""
    variants = []
    for low, high in _segments(max_bits):
        segment = (1 << high) - (1 << low)
        for bit in range(low, high):
            variants.append(
                F.struct(
                    F.lit(bit).alias("wildcard"),
                    F.col("fp").bitwiseAND(F.lit(_signed(segment & ~(1 << bit)))).alias("rest"),
                )
            )
    return prints.select("*", F.inline(F.array(*variants)))


def _near(a: str, b: str, max_bits: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits


def grouped_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Group of every fingerprint: ``(node, component)``.

    ``prints`` has distinct values ``fp`` and the number of their ``copies``. A large group of near-copies
    holds pairs without end, though few links connect it. So each variant first links its members to the
    most frequent one among them. Only variants whose members are still in different groups after that are
    joined in full, and only pairs across groups come out; these are all links that are missing.
    """
    variant = Window.partitionBy("wildcard", "rest")
    centres = _indexed(prints, max_bits).select(
        "fp",
        F.first("fp").over(variant.orderBy(F.desc("copies"), "fp")).alias("centre"),
    )
    stars = components(
        centres.filter((F.col("fp") != F.col("centre")) & _near("fp", "centre", max_bits)).select(
            F.col("fp").alias("a"), F.col("centre").alias("b")
        )
    )
    first = cut_lineage(
        prints.join(stars, prints["fp"] == stars["node"], "left").select(
            "fp", F.coalesce("component", "fp").alias("star")
        )
    )
    open_variants = (
        _indexed(first, max_bits)
        .withColumn("lowest", F.min("star").over(variant))
        .withColumn("highest", F.max("star").over(variant))
        .filter("lowest < highest")
    )
    a, b = open_variants.alias("a"), open_variants.alias("b")
    across = a.join(
        b,
        (F.col("a.wildcard") == F.col("b.wildcard"))
        & (F.col("a.rest") == F.col("b.rest"))
        & (F.col("a.star") < F.col("b.star"))
        & _near("a.fp", "b.fp", max_bits),
    ).select(F.col("a.star").alias("a"), F.col("b.star").alias("b"))
    joined = components(across).withColumnRenamed("node", "star")
    return first.join(joined, "star", "left").select(
        F.col("fp").alias("node"), F.coalesce("component", "star").alias("component")
    )


def _group_names(prints: DataFrame, id_col: str, max_bits: int) -> DataFrame:
    """Group of every fingerprint and the smallest id in it: ``(fp, component, component_id)``."""
    distinct = cut_lineage(
        prints.groupBy("fp").agg(
            F.min(id_col).alias("least_id"), F.count("*").alias("copies")
        )
    )
    groups = grouped_fingerprints(distinct.select("fp", "copies"), max_bits)
    named = distinct.join(groups.withColumnRenamed("node", "fp"), "fp")
    names = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return cut_lineage(named.join(names, "component").select("fp", "component", "component_id"))


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: ``(<id>, fp, component_id)``."""
    prints = cut_lineage(
        docs.select(F.col(id_col), fingerprints(F.col(text_col), shingle_words).alias("fp"))
    )
    by_print = _group_names(prints, id_col, max_bits)
    return prints.join(by_print, "fp").select(id_col, "fp", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``docs`` with one row of each group: that with the smallest id, or any if it has no ids.

    Groups are told apart by their texts alone, so rows of different groups may share an id.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    # The hash passes over nulls, so it also takes in which columns are null.
    row_hash = F.xxhash64(*columns, *[c.isNull() for c in columns])
    prints = cut_lineage(
        docs.select(
            F.col(id_col).alias("id"),
            row_hash.alias("row_hash"),
            fingerprints(F.col(text_col), shingle_words).alias("fp"),
        )
    )
    stay = (
        prints.join(_group_names(prints, "id", max_bits), "fp")
        .groupBy("component")
        .agg(F.min(F.struct(F.col("id").isNull(), "id", "row_hash")).alias("first"))
        .select(F.col("first.id").alias("stay_id"), F.col("first.row_hash").alias("stay_hash"))
    )
    rows = docs.select(F.struct(*columns).alias("row"), F.col(id_col).alias("id"), row_hash.alias("row_hash"))
    return (
        rows.join(
            stay, F.col("id").eqNullSafe(F.col("stay_id")) & (F.col("row_hash") == F.col("stay_hash")), "left_semi"
        )
        .groupBy("id", "row_hash")  # rows that repeat each other
        .agg(F.first("row").alias("row"))
        .select("row.*")
    )


def run_near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every row of ``documents``, with fingerprints in hexadecimal."""
    return near_duplicate_groups(read_table(spark, root, "documents")).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
