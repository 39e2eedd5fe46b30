"""Toxicity scores: gradient-boosted trees over dense features, with isotonic calibration.

Features of a text are densities of abusive words, how close such words stand to a second-person
pronoun, capitals, exclamation and question marks, and disguised spellings (``id1ot``).

The abusive words are learned from the labels: words that occur in many contexts of toxic documents and
hardly ever in others. A context is the word before; counting contexts rather than documents keeps out
the plain words of a toxic text that was copied many times.

The lexicon keeps the ``LEXICON_WORDS`` words that tell most, as it goes to every task.

Trees and calibration are fitted on at most ``max_rows`` labelled documents, on separate parts of them, or
both on all of them if a part would lack a class.
Every text is scored whole. Null and empty texts have all-zero features and are scored like any other;
repeated rows get equal scores. Without labels of both classes every score is the share of toxic labels,
or zero without any label.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.labelled import held_out, training_texts
from skein.sources.lines import read_table
from skein.sources.sinks import cut_lineage

MAX_TRAINING_ROWS = 20_000
LEXICON_WORDS = 300
LEAST_CONTEXTS = 3
TOXIC_SCORE = 0.5
NEAR_WORDS = 3

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous "
    "votre vos tú ti tus usted ustedes vosotros".split()
)

_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_]+(?:[@$!*0-9]+[^\W\d_]+)+")
_PLAIN_LETTERS = str.maketrans("013457@$!", "oieastasi")


def lexicon(sample: DataFrame, most_words: int = LEXICON_WORDS) -> dict[str, float]:
    """Abusive words with their weights, learned from ``(text, label)`` rows."""
    split = sample.select("label", F.split(F.lower("text"), r"[^\p{L}]+").alias("words"))
    before = F.concat(F.array(F.lit("")), F.col("words"))
    contexts = (
        split.filter("label = 1")
        .select(F.inline(F.arrays_zip(F.col("words").alias("word"), before.alias("before"))))
        .filter("word <> ''")
        .distinct()
        .groupBy("word")
        .agg(F.count("*").alias("contexts"))
        .filter(F.col("contexts") >= LEAST_CONTEXTS)
    )
    elsewhere = (
        split.filter("label = 0")
        .select(F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("clean_docs"))
    )
    weight = F.log((F.col("contexts") + 0.5) / (F.coalesce("clean_docs", F.lit(0)) + 0.5))
    rows = (
        contexts.join(elsewhere, "word", "left")
        .select("word", weight.alias("weight"))
        .filter("weight > 1.5")
        .orderBy(F.desc("weight"), "word")
        .limit(most_words)
        .collect()
    )
    return {r["word"]: r["weight"] for r in rows}


def features(text: str | None, weights: dict[str, float]) -> list[float]:
    """Dense features of one text."""
    lowered = (text or "").lower()
    words = _WORD.findall(lowered)
    if not words:
        return [0.0] * 10
    hits = [i for i, word in enumerate(words) if word in weights]
    near = sum(
        not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1])
        for i in hits
    )
    disguised = _DISGUISED.findall(lowered)
    hidden = [w for w in (d.translate(_PLAIN_LETTERS) for d in disguised) if w in weights]
    found = [weights[words[i]] for i in hits] + [weights[w] for w in hidden]
    n = len(words)
    return [
        sum(found) / n,
        sum(found),
        max(found, default=0.0),
        float(len(hits)),
        near / n,
        _capitals(text),
        text.count("!") / n,
        text.count("?") / n,
        len(disguised) / n,
        float(len(hidden)),
    ]


def _capitals(text: str) -> float:
    """Share of the capitals A-Z among the bytes of a text."""
    content = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    return float(((content >= 65) & (content <= 90)).mean())


def _features_column(text: Column, weights: dict[str, float]) -> Column:
    @F.arrow_udf("array<double>")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([features(t.as_py(), weights) for t in texts], pa.list_(pa.float64()))

    return array_to_vector(of_texts(text))


def with_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """``docs`` with column ``toxicity``, the calibrated probability of a toxic label.

    An existing column of this name is replaced.
    """
    docs = docs.drop("toxicity")
    sample = cut_lineage(training_texts(docs, labels, label_col, max_rows))
    classes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(classes) < 2:
        return docs.withColumn("toxicity", F.lit(float(max(classes, default=0))))
    weights = lexicon(sample)
    # A few numbers for each of a bounded count of rows: one partition saves most of the fitting time.
    rows = cut_lineage(
        sample.select(
            _features_column(F.col("text"), weights).alias("tox_features"),
            F.col("label").cast("double").alias("label"),
            (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("calibrates"),
        )
    ).coalesce(1)
    booster = GBTClassifier(
        featuresCol="tox_features",
        labelCol="label",
        predictionCol="tox_class",
        maxIter=20,
        maxDepth=3,
        seed=1,
    )
    booster.setRawPredictionCol("tox_raw").setProbabilityCol("tox_probability")
    fitted, calibrating = rows.filter("not calibrates"), rows.filter("calibrates")
    if rows.select("calibrates", "label").distinct().count() < 4:
        fitted = calibrating = rows
    trees = booster.fit(fitted)
    raw = vector_to_array("tox_probability")[1]
    held = trees.transform(calibrating).select(raw.alias("tox_raw_score"), "label")
    steps = IsotonicRegression(
        featuresCol="tox_raw_score", labelCol="label", predictionCol="toxicity"
    ).fit(held)
    # The original row travels as one column, so none of its columns can clash with those of the models.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    scored = trees.transform(docs.select(row, _features_column(F.col("text"), weights).alias("tox_features")))
    return steps.transform(scored.select("row", raw.alias("tox_raw_score"))).select("row.*", "toxicity")


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every row of ``documents``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return with_toxicity(docs, read_table(spark, root, "labels")).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )
