"""Removal of repeated passages against a search for every string of 200 bytes."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from skein.llm import repeated_passages as passages


def plain_removal(texts):
    places = defaultdict(int)
    texts = [(t or "").encode() for t in texts]
    for t in texts:
        for i in range(len(t) - 199):
            places[t[i : i + 200]] += 1
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - 199):
            if places[t[i : i + 200]] > 1:
                gone[i : i + 200] = [True] * 200
        runs = [i for i in range(len(t) + 1) if (i < len(t) and gone[i]) != (i > 0 and gone[i - 1])]
        out.append((len(t), list(zip(runs[::2], runs[1::2])), bytes(b for b, g in zip(t, gone) if not g)))
    return out


def removed(docs):
    return {
        r["doc_id"]: (r["n_bytes"], [(x["start"], x["end"]) for x in r["removed"]], bytes(r["kept"]))
        for r in passages.without_repeats(docs).collect()
    }


def made_up_texts():
    draw = random.Random(3)
    words = lambda n: " ".join("".join(draw.choices("abcdefgé", k=draw.randint(1, 8))) for _ in range(n))
    shared = [words(90) for _ in range(4)]
    texts = [None, "", "short", "short", "x" * 199, "y" * 200, "z" * 201, words(3000)]
    texts += [words(draw.randint(5, 80)) + draw.choice(shared)[draw.randint(0, 60) :] + words(30) for _ in range(40)]
    texts += [texts[10], texts[10] + "!", "?" + texts[11], texts[7][4000:4199], texts[7][5000:5200]]
    return texts


@pytest.mark.parametrize("block_bytes", [4 << 20, 3000])
def test_equals_plain_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(passages, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(passages, "BUCKET_HASHES", 500)
    texts = made_up_texts()
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, digest string")
    assert removed(docs) == dict(enumerate(plain_removal(texts)))


def test_whole_table(spark, small_dir):
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    expected = plain_removal([r["text"] for r in rows])
    got = removed(spark.read.parquet(f"{small_dir}/documents.parquet"))
    assert got == {r["doc_id"]: e for r, e in zip(rows, expected)}


def test_empty_table(spark):
    assert passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_cover_holds_every_step_once():
    steps = sorted((a - b) % passages.PERIOD for a in passages.COVER for b in passages.COVER if a != b)
    assert steps == list(range(1, passages.PERIOD))
