"""The cascade of quality rules against a plain version, and the order it chooses."""

import re

from pyspark.sql import functions as F

from skein.llm import quality_rules

# Texts made up for the test: one for each rule of the cascade, and clean ones.
WORDS = "the small boat left its harbour early and came back late with plenty of fresh fish"
TEXTS = {
    1: WORDS,
    2: WORDS + " # $ % & * | < >",
    3: "\n".join([WORDS, "one", "two", "one", "three", "one", "four", "one"]),
    4: " ".join("abcdefghijklmnopqrstuvwxyz"[: 22 + i % 4] + str(i) for i in range(12)),
    5: " ".join(f"HOUSE{w}" for w in WORDS.split()),
    6: " ".join(w + ("!!" if i % 3 == 0 else "") for i, w in enumerate(WORDS.split())),
    7: " ".join(str(i * 37) for i in range(20)),
    8: "\n".join(f"{w} is here..." for w in WORDS.split()[:6]),
    9: "too short",
    10: None,
    11: "\n".join([WORDS, "one", "one", "two three", "\t", ""]),
}


def dropped(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    letters = re.findall(r"[^\W\d_]+", text or "")
    n = len(words)
    return (
        n < quality_rules.LEAST_WORDS
        or sum(text.count(c) for c in quality_rules.SYMBOLS) > 0.3 * n
        or len(lines) - len(set(lines)) > 0.3 * len(lines)
        or not 2 * n <= sum(map(len, words)) <= 20 * n
        or len(re.findall("[A-Z]{2}", text)) > 0.5 * n
        or len(re.findall("[!?]{2}", text)) > 0.2 * n
        or len(letters) < 0.5 * n
        or len(re.findall(r"(?m)(\.\.\.|…)[ \t]*$", text)) > 0.3 * len(lines)
    )


def test_every_rule_rejects_as_in_plain_python(spark):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in quality_rules.judged(docs).collect()}
    assert {i: r.kept for i, r in got.items()} == {i: not dropped(t) for i, t in TEXTS.items()}
    assert {i for i, r in got.items() if r.kept} == {1, 11}
    assert {i for i, r in got.items() if r.base_failed} == {9, 10}
    assert (got[2].n_symbols, got[3].n_dup_lines, got[11].n_dup_lines) == (8, 3, 1)


def test_a_slow_rule_that_rejects_little_comes_last(spark, tmp_path):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.concat(F.lit(WORDS + " "), "id").alias("text"))
    quality_rules.text_statistics(docs).repartition(1).write.parquet(str(tmp_path / "sample"))
    sample = spark.read.parquet(str(tmp_path / "sample"))
    rules = {
        "slow": F.regexp_count(F.repeat("text", F.lit(100)), F.lit(r"\b199$")) > 0,
        "never": F.col("n_words") > 1000,
        "half": F.col("doc_id") % 2 == 0,
    }
    assert quality_rules.cascade_order(sample, rules) == ["half", "slow", "never"]


def test_an_empty_table_has_no_verdicts(spark):
    assert quality_rules.judged(spark.createDataFrame([], "doc_id long, text string")).count() == 0
