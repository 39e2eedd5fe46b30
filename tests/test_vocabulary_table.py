"""Matches of a vocabulary table against the digit words job and a plain search."""

from helpers import as_set, raw_lines
from skein.operators.text import vocabulary_table_matches
from skein.sources.lines import read_table


def test_longest_of_many_terms(spark):
    terms = {f"{i:x}": i for i in range(100_000)} | {"zé": -1}
    vocabulary = spark.createDataFrame(list(terms.items()), "term string, code int")
    lines = ["zÉ12fg", "", "ffffff 0", "x", None]
    got = vocabulary_table_matches(raw_lines(spark, "doc_id", {1: lines}), "line", ["line_no"], vocabulary)
    expected = set()
    for number, line in enumerate(lines, 1):
        for start in range(len(line or "")):
            fits = [line[start:end] for end in range(start + 1, len(line) + 1) if line[start:end].lower() in terms]
            if fits:
                expected.add((number, start + 1, max(fits, key=len), terms[max(fits, key=len).lower()]))
    assert as_set(got) == expected
