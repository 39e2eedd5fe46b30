"""Toxicity on few or uniform labels. Texts are made up for the test."""

import pytest

from skein.llm.toxicity import with_toxicity

SCHEMA = "doc_id long, text string, tox_raw_score string, tox_features int, row string"


@pytest.mark.parametrize(
    "texts,labels",
    [
        (["you vile toad", "good day", "you vile worm", "fine weather"], [1, 0, 1, 0]),
        (["the same text"] * 40, [i % 2 for i in range(40)]),
        (["one", "two"], [1, 1]),
        ([None, "", "word"], [0, None, None]),
    ],
)
def test_few_or_uniform_labels(spark, texts, labels):
    docs = spark.createDataFrame([(i, t, "mine", 7, "r") for i, t in enumerate(texts)], SCHEMA)
    marks = spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    rows = with_toxicity(docs, marks).collect()
    assert len(rows) == len(texts)
    assert all(0 <= r["toxicity"] <= 1 and (r["tox_raw_score"], r["tox_features"], r["row"]) == ("mine", 7, "r") for r in rows)
