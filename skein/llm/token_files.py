"""Document lengths in flat token files without an index.

A token file is a plain run of fixed-width token ids in which one id ends each document. Files are cut
into blocks that tasks read side by side, and a vectorised search finds the separators of each block.
A document may span blocks: a prefix scan over one summary row per block gives each block the last
separator and the number of documents before it, which is all it needs to measure its first document.

Ids after the last separator of a file form one more document. A separator right after another one
ends an empty document. Empty files have no documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.files import located
from skein.sources.sinks import cut_lineage

BLOCK_TOKENS = 4 << 20
_SCANNED = "path string, block long, ends array<long>"


def _separators(uri: str, first: int, count: int, end_id: int, dtype: np.dtype) -> np.ndarray:
    """Positions in the file of the separators among ``count`` tokens from ``first`` on."""
    system, path = located(uri)
    with system.open_input_file(path) as file:
        ids = np.frombuffer(file.read_at(count * dtype.itemsize, first * dtype.itemsize), dtype)
    return np.flatnonzero(ids == end_id) + first


def document_lengths(
    spark: SparkSession,
    paths: Iterable[str],
    end_id: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """One row per document: ``(path, document, first_token, n_tokens)``, numbered from 0 per file.

    ``n_tokens`` leaves out the separator.
    """
    kind = np.dtype(dtype)
    sizes = []
    for uri in paths:
        system, path = located(uri)
        sizes.append((uri, system.get_file_info(path).size // kind.itemsize))
    files = spark.createDataFrame(sizes, "path string, tokens long").filter("tokens > 0")
    last_block = F.floor((F.col("tokens") - 1) / block_tokens)
    blocks = files.select("path", "tokens", F.explode(F.sequence(F.lit(0), last_block)).alias("block"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first = row["block"] * block_tokens
                count = min(block_tokens, row["tokens"] - first)
                ends = _separators(row["path"], first, count, end_id, kind).tolist()
                if first + count == row["tokens"] and (not ends or ends[-1] != row["tokens"] - 1):
                    ends.append(row["tokens"])
                yield pa.RecordBatch.from_pydict(
                    {"path": [row["path"]], "block": [row["block"]], "ends": [ends]},
                    pa.schema(
                        {"path": pa.string(), "block": pa.int64(), "ends": pa.list_(pa.int64())}
                    ),
                )

    spread = max(1, min(blocks.count(), 100_000))
    scanned = cut_lineage(
        blocks.repartition(spread, "path", "block").mapInArrow(scan, _SCANNED)
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = scanned.select(
        "path", "block", F.size("ends").alias("n"), F.get("ends", F.size("ends") - 1).alias("last")
    ).select(
        "path",
        "block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents_before"),
        F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("end_before"),
    )
    previous = F.concat(F.array("end_before"), F.col("ends"))
    return (
        scanned.filter(F.size("ends") > 0)
        .join(before, ["path", "block"])
        .select(
            "path",
            "documents_before",
            F.posexplode(F.slice(F.arrays_zip(F.col("ends").alias("end"), previous.alias("start")), F.lit(1), F.size("ends"))),
        )
        .select(
            "path",
            (F.col("documents_before") + F.col("pos")).alias("document"),
            (F.col("col.start") + 1).alias("first_token"),
            (F.col("col.end") - F.col("col.start") - 1).alias("n_tokens"),
        )
    )
