"""Removal of passages that occur more than once in a corpus, byte for byte.

A byte is removed if it lies in a string of 200 bytes that also starts anywhere else, in the same text or
in another one. Only equality over 200 bytes matters, so suffixes are sorted by hashes of their first
bytes rather than by the bytes themselves, one bucket of the hash range at a time:

1. Texts are packed into blocks of a few megabytes in shared files. Equal texts are found by their
   digests; one of them stands for all.
2. A difference cover holds 9 of every 73 positions, chosen so that any two positions reach covered ones
   by the same step of less than 73. So two equal strings of 200 bytes always share an equal string of
   128 bytes that starts at a covered position. Each bucket of covered suffixes is sorted, and those
   with an equal somewhere else are marked.
3. Only suffixes that have a marked suffix within the next 73 bytes can tie with another one over 200
   bytes. They alone are sorted, again one bucket at a time, and settle which bytes go.

A block sends each of its hashes once, in order, and gets back one bit for each, so a passage that fills
a large part of the corpus costs no more than one hash in each block. The number of buckets grows with
the corpus and their size does not. Hashes have 64 bits within a bucket of a few million, so a wrong
match is expected about once in 10^13 suffixes.

Defined results for odd input: a null text counts as empty; texts below 200 bytes stay whole; rows that
repeat an id, or have none, are separate documents. Kept bytes are binary, as a passage may begin or end
inside a character.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.files import located, new_shared_folder
from skein.sources.lines import read_table
from skein.sources.sinks import cut_lineage

MATCH = 200
WINDOW = 128
PERIOD = MATCH - WINDOW + 1
# A perfect difference set: every step modulo 73 is the difference of exactly one pair.
COVER = (1, 2, 4, 8, 16, 32, 37, 55, 64)

BLOCK_BYTES = 4 << 20
BLOCK_DOCS = 1 << 15
BUCKET_HASHES = 2 << 20
_CHUNK = 1 << 17
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, dtype=np.uint64)


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of strings from the hashes of their first and last parts."""
    mixed = a >> np.uint64(29)
    mixed ^= a
    mixed *= _MIX
    mixed += b
    return mixed


def hashes_at(data: np.ndarray, starts: np.ndarray, whole: bool) -> np.ndarray:
    """Hash of the 128 bytes, or ``whole`` 200 bytes, from each of the rising ``starts`` on."""
    out = np.empty(len(starts), np.uint64)
    length = MATCH if whole else WINDOW
    for low in range(0, len(data), _CHUNK):
        first, end = np.searchsorted(starts, (low, low + _CHUNK))
        if first == end:
            continue
        part = _BYTES[data[low : low + _CHUNK + length - 1]]
        size = 1
        while size < WINDOW:
            part = _joined(part[:-size], part[size:])
            size *= 2
        at = starts[first:end] - low
        out[first:end] = _joined(part[at], part[at + MATCH - WINDOW]) if whole else part[at]
    out ^= out >> np.uint64(32)
    out *= _MIX
    out ^= out >> np.uint64(32)
    return out


def covered_starts(lengths: np.ndarray) -> np.ndarray:
    """Starts of whole windows at covered positions of texts that follow each other in a block."""
    longest = int(lengths.max(initial=0))
    pattern = np.flatnonzero(np.isin(np.arange(longest) % PERIOD, COVER))
    ends = np.cumsum(lengths)
    parts = [
        pattern[: np.searchsorted(pattern, size - WINDOW + 1)] + (end - size)
        for size, end in zip(lengths.tolist(), ends.tolist())
        if size >= MATCH
    ]
    return np.concatenate(parts) if parts else np.empty(0, np.int64)


def reached(starts: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie up to ``before`` before or less than ``after`` after a start."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, np.maximum(starts - before, 0), 1)
    np.add.at(change, np.minimum(starts + after, size), -1)
    return np.cumsum(change[:-1]) > 0


def tied_candidates(lengths: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Starts of whole matches that have a marked position within the next ``PERIOD`` bytes."""
    near = reached(marked, PERIOD - 1, 1, int(lengths.sum()))
    ends = np.cumsum(lengths)
    for size, end in zip(lengths.tolist(), ends.tolist()):
        near[max(end - size, end - MATCH + 1) : end] = False
    return np.flatnonzero(near)


def _buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each hash: equal parts of the hash range, in order."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _packed(docs: DataFrame, id_col: str, text_col: str, folder: str) -> DataFrame:
    """Texts in blocks of shared files: ``(block, place, <id>, n_bytes, digest, path, at, size)``."""
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"block string, place int, id {id_type}, n_bytes long, digest string, path string, at long, size long"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = uuid.uuid4().hex
        system, path = located(folder)
        ids, texts, pending, at, number = [], [], 0, 0, 0
        with system.open_output_stream(f"{path}/{name}") as out:

            def block() -> pa.RecordBatch:
                nonlocal at
                data = zstandard.compress(b"".join(texts), 3)
                out.write(data)
                rows = {
                    "block": [f"{name}-{number}"] * len(ids),
                    "place": pa.array(range(len(ids)), pa.int32()),
                    "id": pa.array(ids, id_arrow),
                    "n_bytes": pa.array(map(len, texts), pa.int64()),
                    "digest": [hashlib.sha256(t).hexdigest() for t in texts],
                    "path": [f"{folder}/{name}"] * len(ids),
                    "at": pa.array([at] * len(ids), pa.int64()),
                    "size": pa.array([len(data)] * len(ids), pa.int64()),
                }
                at += len(data)
                return pa.RecordBatch.from_pydict(rows)

            for batch in batches:
                id_arrow = batch.column(0).type
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    ids.append(doc_id.as_py())
                    texts.append((text.as_py() or "").encode())
                    pending += len(texts[-1])
                    if pending >= BLOCK_BYTES or len(ids) >= BLOCK_DOCS:
                        yield block()
                        ids, texts, pending, number = [], [], 0, number + 1
            if ids:
                yield block()

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(write, schema)


def _repeated(hashes: np.ndarray, bits: bytes) -> np.ndarray:
    """Which hashes occur twice in the block, or elsewhere as told by one bit for each distinct hash."""
    distinct, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    elsewhere = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(distinct)).astype(bool)
    return (elsewhere | (counts > 1))[inverse]


class _Block:
    """Steps of one block; each goes on from the answers to the steps before it."""

    def __init__(self, row) -> None:
        system, path = located(row.path)
        with system.open_input_file(path) as file:
            self.whole = zstandard.decompress(file.read_at(row.size, row.at))
        ends = np.cumsum(row.lengths)
        # Only texts that stand for themselves or for equal ones are searched.
        parts = [self.whole[e - n : e] for e, n, stands in zip(ends, row.lengths, row.stands) if stands]
        self.data = np.frombuffer(b"".join(parts), np.uint8)
        self.lengths = np.array([len(p) for p in parts], np.int64)

    def covered(self) -> np.ndarray:
        self.starts = covered_starts(self.lengths)
        return hashes_at(self.data, self.starts, whole=False)

    def candidates(self, cover_bits: bytes) -> np.ndarray:
        repeated = _repeated(self.covered(), cover_bits)
        marked = self.starts[repeated]
        self.starts = tied_candidates(self.lengths, marked)
        return hashes_at(self.data, self.starts, whole=True)


def _settled(row) -> pd.DataFrame:
    """Removed runs and kept bytes of every text of a block."""
    block = _Block(row)
    hashes = block.candidates(_bits(row.cover))
    repeated = block.starts[_repeated(hashes, _bits(row.matches))]
    gone = reached(repeated, 0, MATCH, len(block.data))
    out, at, searched = [], 0, 0
    for doc in row.docs:
        size = doc["n_bytes"]
        text, at = block.whole[at : at + size], at + size
        mask = np.zeros(size, bool)
        if doc["stands"]:
            mask, searched = gone[searched : searched + size], searched + size
        if doc["copied"] and size >= MATCH:
            mask = np.ones(size, bool)
        runs = []
        if mask.any():
            edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
            runs = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
            text = np.frombuffer(text, np.uint8)[~mask].tobytes()
        out.append((doc["id"], size, runs, text))
    return pd.DataFrame(out, columns=["id", "n_bytes", "removed", "kept"])


def _sent(hashes: np.ndarray, block: str, buckets: int, width: str) -> Iterator[pd.DataFrame]:
    """Distinct hashes of a block, one row for each bucket."""
    distinct = np.unique(hashes)
    where = _buckets(distinct, buckets)
    edges = np.flatnonzero(np.diff(where, prepend=-1))
    parts = np.split(distinct.astype(width), edges[1:]) if len(distinct) else []
    if parts:
        yield pd.DataFrame({"bucket": where[edges], "block": block, "hashes": [p.tobytes() for p in parts]})


def _answered(sent: DataFrame, width: str) -> DataFrame:
    """For each block, one bit for each hash that it sent: whether another block sent it too."""

    def sort_bucket(group: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(h, width) for h in group["hashes"]]
        hashes = np.concatenate(parts)
        order = np.argsort(hashes, kind="stable")
        same = np.diff(hashes[order]) == 0
        tied = np.zeros(len(hashes), bool)
        tied[order[1:][same]] = True
        tied[order[:-1][same]] = True
        answers = np.split(tied, np.cumsum([len(p) for p in parts])[:-1])
        return pd.DataFrame(
            {
                "block": group["block"],
                "bucket": group["bucket"],
                "n": [len(a) for a in answers],
                "bits": [np.packbits(a).tobytes() for a in answers],
            }
        )

    answers = sent.groupBy("bucket").applyInPandas(sort_bucket, "block string, bucket long, n int, bits binary")
    return cut_lineage(answers.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", "n", "bits"))).alias("answers")))


def _bits(answers) -> bytes:
    """Answers of all buckets in one run of bits."""
    parts = [np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=a["n"]) for a in ([] if answers is None else answers)]
    return np.packbits(np.concatenate(parts)).tobytes() if parts else b""


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``(<id>, n_bytes, removed, kept)``.

    ``removed`` lists the removed runs as ``(start, end)`` in bytes, ``kept`` holds the other bytes.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    packed = cut_lineage(_packed(docs, id_col, text_col, new_shared_folder(spark, "passages")))
    # Of equal texts the first one stands for all; a frequent text is counted before it is shuffled.
    ref = F.struct("block", "place")
    texts = cut_lineage(packed.groupBy("digest").agg(F.min(ref).alias("first"), F.count("*").alias("copies")))
    repeated = texts.filter("copies > 1").select("first.block", "first.place", F.lit(True).alias("many"))
    firsts = texts.select("first.block", "first.place", F.lit(True).alias("stands"))
    rows = packed.join(firsts, ["block", "place"], "left").join(repeated, ["block", "place"], "left")
    of_doc = F.struct(
        "place",
        "id",
        "n_bytes",
        F.coalesce("stands", F.lit(False)).alias("stands"),
        (F.col("many").isNotNull() | F.col("stands").isNull()).alias("copied"),
    )
    blocks = cut_lineage(
        rows.groupBy("block", "path", "at", "size").agg(F.array_sort(F.collect_list(of_doc)).alias("docs"))
    )
    total = blocks.agg(F.count("*"), F.sum(F.aggregate("docs.n_bytes", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    n_blocks, n_bytes = total[0], total[1] or 0
    tasks = max(1, min(n_blocks, max(n_blocks // 8, 4 * spark.sparkContext.defaultParallelism)))
    buckets = 1 + n_bytes * len(COVER) // PERIOD // BUCKET_HASHES
    fields = ["block", "path", "at", "size", F.col("docs.n_bytes").alias("lengths"), F.col("docs.stands").alias("stands")]
    sent_schema = "bucket long, block string, hashes binary"

    def send_covered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield from _sent(_Block(row).covered(), row.block, buckets, "<u4")

    covered = blocks.select(*fields).repartition(tasks, "block").mapInPandas(send_covered, sent_schema)
    cover_answers = _answered(covered, "<u4").withColumnRenamed("answers", "cover")

    def send_candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield from _sent(_Block(row).candidates(_bits(row.cover)), row.block, buckets, "<u8")

    marked = blocks.join(cover_answers, "block")
    candidates = marked.select(*fields, "cover").repartition(tasks, "block").mapInPandas(send_candidates, sent_schema)
    match_answers = _answered(candidates, "<u8").withColumnRenamed("answers", "matches")

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield _settled(row)

    return (
        blocks.join(cover_answers, "block", "left")
        .join(match_answers, "block", "left")
        .select(*fields, "docs", "cover", "matches")
        .repartition(tasks, "block")
        .mapInPandas(settle, f"id {id_type}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
        .withColumnRenamed("id", id_col)
    )


def run_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every text of ``documents``, as counts and a digest."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return without_repeats(read_table(spark, root, "documents")).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
