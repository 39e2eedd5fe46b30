"""Text operators on small rows made up for the tests, odd ones included."""

import os
import re
from base64 import b32encode
from collections import Counter
from hashlib import sha1

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from skein.llm import (
    bpe,
    chat,
    components,
    exact_dedup,
    mixing,
    quality_classifier,
    quality_rules,
    simhash,
    token_files,
    toxicity,
    warc,
)
from skein.llm.files import located, new_shared_folder

SCHEMA = "doc_id long, text string, source string, digest string, row string, label int, toxicity int"
LONG = "word " * 3000 + "end"
TEXTS = [None, "", " \n", "a b c d e f g", "a  b c d e f\tg", "A B C D E F G", LONG, LONG, "Größe ΑΣ <|endoftext|> 9"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 else "s", "x", "y", 1, 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "a b c d e f g", "s", "x", "y", 1, 1)], SCHEMA)


def test_exact_duplicates(docs):
    groups = {r["doc_id"]: r for r in exact_dedup.duplicate_groups(docs).collect()}
    assert groups[0]["keep_id"] == 2 and groups[0]["group_size"] == 3
    assert {i for i, r in groups.items() if r["kept"]} == {2, 4, 5, 6, 8}
    kept = exact_dedup.drop_duplicates(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 4, 5, 6, 8]
    assert kept.columns == docs.columns
    assert exact_dedup.drop_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_against_all_pairs(docs):
    prints = {r["doc_id"]: r for r in simhash.near_duplicate_groups(docs).collect()}
    for a in prints.values():
        near = [b["component_id"] for b in prints.values() if ((a["fp"] ^ b["fp"]) & (2**64 - 1)).bit_count() <= 4]
        assert set(near) == {a["component_id"]}
    assert prints[0]["component_id"] == 0 and prints[5]["component_id"] == 3
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 6, 8] and kept.columns == docs.columns


def test_near_duplicates_without_or_with_shared_ids(spark):
    texts = [f"{w} stands alone in text {w * 2} of {w * 3}" for w in ("oak", "elm", "fir", "ash")]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[3]), (None, texts[3])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])])


def test_fingerprint_links_across_dense_groups(spark):
    rng = np.random.default_rng(5)
    values = {int(x) for x in rng.integers(-(2**62), 2**62, 40)}
    values |= {v ^ (1 << int(a)) ^ (1 << int(b)) for v in list(values)[:8] for a, b in rng.integers(0, 62, (30, 2))}
    df = spark.createDataFrame([(v, 1) for v in values], "fp long, copies long")
    found = {r["node"]: r["component"] for r in simhash.grouped_fingerprints(df).collect()}
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    groups = lambda name: {frozenset(v for v in values if name(v) == g) for g in map(name, values)}
    assert groups(found.get) == groups(root)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 30), (None, 1)], "a long, b long")
    assert {r["component"] for r in components.components(links).collect()} == {0}


def test_mix_stays_within_a_block_of_the_targets(spark):
    df = spark.range(1200).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 800, "a").when(F.col("id") < 1000, "b").alias("source"))
    weights = {"a": 0.5, "b": 0.3, None: 0.2}
    order = [r["source"] for r in mixing.mixed(df, weights, block_rows=1).orderBy("mix_position").collect()]
    assert len(order) == 1200
    for n in range(1, 600):
        assert all(abs(order[:n].count(s) - n * w) < 1.1 for s, w in weights.items())
    assert mixing.in_mixed_order(df.limit(0)).count() == 0


def test_every_source_of_many_has_its_own_share(spark):
    df = spark.range(5000).select("id", (F.col("id") % 1000).cast("string").alias("source"))
    order = [r["source"] for r in mixing.mixed(df, block_rows=1).orderBy("mix_position").collect()]
    assert len(order) == 5000
    for n in range(500, 5000, 500):
        counts = Counter(order[:n])
        assert all(abs(counts[str(s)] - n / 1000) < 1 + 1e-6 for s in range(1000))


def test_uneven_weights_hold_at_any_length(spark):
    weights = {"0": 0.5} | {str(s): 0.5 / 19 for s in range(1, 20)}
    df = spark.range(40_000).select("id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.expr("id div 2 % 19 + 1")).cast("string").alias("source"))
    order = [int(r["source"]) for r in mixing.mixed(df, weights, block_rows=1).orderBy("mix_position").collect()]
    placed = np.cumsum(np.array(order)[:, None] == np.arange(20), axis=0)[:39_900]
    targets = np.arange(1, 39_901)[:, None] * np.array(list(weights.values()))
    assert np.abs(placed - targets).max() < 1 + 1e-6


def test_quality_rule_statistics(docs):
    for row in quality_rules.judged(docs).collect():
        words = re.findall("[^\x20\x09-\x0D]+", (TEXTS[row["doc_id"]] if row["doc_id"] is not None else "a b c d e f g") or "")
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_repeat_words"] == (3000 if len(words) > 3000 else 0)
        assert row["base_failed"] and not row["kept"]


def test_chat_round_trip(spark):
    # Invented turns whose texts look like the template's own marks.
    text = r"\### </turn> <turn a> <\turn/> <\\/turn"
    rows = [(1, 0, "user", text), (1, 1, "user", None), (1, 2, "assistant", text), (1, 2, "assistant", text), (None, None, None, None)]
    out = chat.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    read = out.select("conv_id", chat.read_turns(F.col("formatted")).alias("t"), chat.loss_texts(F.col("formatted"), F.col("loss_mask")).alias("loss"))
    got = {r["conv_id"]: ([tuple(t) for t in r["t"]], r["loss"]) for r in read.collect()}
    assert got[1] == ([("user", text), ("user", ""), ("assistant", text), ("assistant", text)], [text, text])
    assert got[None] == ([("", "")], [])


def test_encoding_equals_the_tokenizers_library(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    for row in bpe.encoded(docs).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids and row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_classifiers_separate_held_out_texts(spark):
    good = [(i, f"the number {i} of a calm text about rivers and hills, told at length.", 1, 0) for i in range(150)]
    bad = [(i, f"BUY### {i}$$$ NOW!!! you idiot {i} moron {i * 7}", 0, 1) for i in range(150, 300)]
    rows = spark.createDataFrame([*good, *bad, (300, None, None, None)], "doc_id long, text string, quality int, toxic int")
    quality = rows.select("quality", quality_classifier.quality_score(F.col("text"), quality_classifier.trained(rows, rows)).alias("s"))
    assert quality.filter("quality = 1 and s < 0.5 or quality = 0 and s > 0.5").count() == 0
    toxic = toxicity.with_toxicity(rows, rows)
    assert toxic.filter("toxic = 0 and toxicity >= 0.5 or toxic = 1 and toxicity < 0.5").count() == 0
    assert toxicity.with_toxicity(rows, rows.limit(0)).count() == 301


def test_token_counts_across_blocks(spark):
    folder = new_shared_folder(spark, "tokens")
    system, path = located(folder)
    for name, ids in (("a", [1, 9, 9, 1, 2, 3, 4, 5, 9, 7]), ("b", []), ("c", [9])):
        with system.open_output_stream(f"{path}/{name}") as out:
            out.write(np.array(ids, "<u2").tobytes())
    found = token_files.document_lengths(spark, [f"{folder}/{n}" for n in "abc"], 9, block_tokens=2)
    got = sorted((r["path"][-1], r["document"], r["n_tokens"]) for r in found.collect())
    assert got == [("a", 0, 1), ("a", 1, 0), ("a", 2, 5), ("a", 3, 1), ("c", 0, 0)]


def test_archive_round_trip(spark):
    pages = spark.createDataFrame([(1, "http://a b", "<p>é"), (2, None, "<p>é"), (3, "u", None), (None, "u", "z")], "page_id long, url string, html string")
    paths = warc.write_archives(pages, new_shared_folder(spark, "archives"))
    rows = {r["record_id"]: r for r in warc.read_archives(spark, paths).collect()}
    digest = "sha1:" + b32encode(sha1("<p>é".encode()).digest()).decode()
    assert rows["<urn:page:2>"]["payload"] == "<p>é".encode() and rows["<urn:page:3>"]["payload"] == b""
    assert rows["<urn:page:1>"]["refers_to"] == "<urn:page:2>" and rows["<urn:page:1>"]["payload_digest"] == digest
    assert warc.read_archives(spark, paths).filter("record_type = 'revisit'").count() == 1
