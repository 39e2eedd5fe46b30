"""Quality rules applied as a short-circuit cascade.

A document is dropped when any rule rejects it, so the order of the rules does not change the
verdict, only the work: a rejected document skips all later rules. The order is chosen from the
data. A random sample of about ``sample_rows`` documents is taken from the whole table, and the
statistics of those that pass the base rules are written once. Each rule then runs on them many times
over. That gives its rejection rate and, less the time of a rule that does nothing, its cost; rules
with the most rejections per second come first.

Words are runs of characters other than ASCII white space. Two base rules (too few words, too
many words in repeated passages) come before the cascade because their statistics are part of the
result. Null and empty texts have no words and fail. Repeated rows and repeated or null ids are
judged one by one. Repeated passages are found through 64-bit hashes of five successive words.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.text import WHITE_SPACE, without
from skein.sources.lines import read_table
from skein.sources.sinks import cut_lineage

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
LEAST_WORDS = 10
REPEATED_PERCENT = 20
SAMPLE_ROWS = 500
# Evaluations of a rule on each sampled document, so that its own time outweighs the start of a job.
TIMED_PASSES = 20
LEAST_SECONDS = 0.005

WORD_BREAK = r"[\x20\x09-\x0D]+"


def _repeated_words(places: Column) -> Column:
    """Words covered by windows at the given ascending start positions."""
    return F.aggregate(
        places,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda done, at: F.struct(
            (done["words"] + at + WINDOW_WORDS - F.greatest(done["end"], at)).alias("words"),
            (at + WINDOW_WORDS).alias("end"),
        ),
        lambda done: done["words"].cast("long"),
    )


def text_statistics(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Word, symbol and repetition counts per document, beside its id and ``text``.

    Columns: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines
    with a word), ``n_dup_lines`` (those equal to an earlier line), ``n_repeat_words`` (words inside
    five-word windows that occur twice or more in the text). Every step works within one row, so
    nothing is shuffled; the costly search for repeated places runs only for texts that have any.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(F.col("text"), F.lit(WHITE_SPACE))
    lines = F.filter(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != F.lit("")
    )
    windows = F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW_WORDS),
        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW_WORDS)]),
    )
    placed = F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    )
    twice = F.filter(
        "placed",
        lambda x, i: F.get("placed", i - 1)["hash"].eqNullSafe(x["hash"])
        | F.get("placed", i + 1)["hash"].eqNullSafe(x["hash"]),
    )
    return (
        docs.select(F.col(id_col), text.alias("text"))
        .withColumn(
            "words",
            F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
                F.split(trimmed, WORD_BREAK)
            ),
        )
        .withColumn("lines", lines)
        .withColumn("windows", F.when(F.size("words") >= WINDOW_WORDS, windows))
        .withColumn(
            "placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed)
        )
        .select(
            id_col,
            "text",
            F.size("words").cast("long").alias("n_words"),
            F.length(without(F.col("text"), WHITE_SPACE)).cast("long").alias("word_chars"),
            (F.length("text") - F.length(without(F.col("text"), SYMBOLS)))
            .cast("long")
            .alias("n_symbols"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(
                _repeated_words(F.sort_array(F.transform(twice, lambda x: x["at"]))), F.lit(0)
            ).alias("n_repeat_words"),
        )
    )


def rejections() -> dict[str, Column]:
    """Rules of the cascade: true for documents to drop. They read ``text_statistics`` columns."""
    return {
        "symbols": F.col("n_symbols") > 0.3 * F.col("n_words"),
        "repeated lines": F.col("n_dup_lines") > 0.3 * F.col("n_lines"),
        "word length": (F.col("word_chars") < 2 * F.col("n_words"))
        | (F.col("word_chars") > 20 * F.col("n_words")),
        "capitals": F.regexp_count("text", F.lit(r"\p{Lu}{2}")) > 0.5 * F.col("n_words"),
        "shouting": F.regexp_count("text", F.lit("[!?]{2}")) > 0.2 * F.col("n_words"),
        "few letters": F.regexp_count("text", F.lit(r"\p{L}+")) < 0.5 * F.col("n_words"),
        "cut lines": F.regexp_count("text", F.lit(r"(?m)(\.\.\.|…)[ \t]*$"))
        > 0.3 * F.col("n_lines"),
    }


def with_base_rules(stats: DataFrame) -> DataFrame:
    """Add ``base_failed``: too few words, or too many in repeated passages."""
    return stats.withColumn(
        "base_failed",
        (F.col("n_words") < LEAST_WORDS)
        | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words")),
    )


def _timed(sample: DataFrame, rejects: Column) -> tuple[float, int]:
    """Seconds that ``rejects`` takes on all rows of ``sample``, the better of two runs, and its rejections."""
    passes = sample.withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(TIMED_PASSES))))
    counted = passes.agg(F.count_if(rejects))
    seconds = []
    for _ in range(2):
        started = time.perf_counter()
        rejected = counted.first()[0]
        seconds.append(time.perf_counter() - started)
    return min(seconds), rejected


def cascade_order(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Names of the rules, most rejections per second first.

    ``sample`` is a small written table of ``text_statistics`` of documents that reach the cascade.
    Only counts reach the driver. Rules that reject nothing there come last, the cheapest first.
    """
    idle, _ = _timed(sample, F.col("n_words") < 0)
    rank = {}
    for name, rejects in rules.items():
        seconds, rejected = _timed(sample, rejects)
        cost = max(seconds - idle, LEAST_SECONDS)
        rank[name] = (-rejected / cost, cost)
    return sorted(rules, key=rank.get)


def _sampled_statistics(docs: DataFrame, text_col: str, id_col: str, sample_rows: int) -> DataFrame:
    share = min(1.0, sample_rows / max(docs.count(), 1))
    stats = with_base_rules(text_statistics(docs.sample(share, seed=1), text_col, id_col))
    # Filtered after the write: a filter on the statistics would have Spark compute them several times over.
    return cut_lineage(stats.repartition(1)).filter(~F.col("base_failed"))


def judged(
    docs: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    rules: dict[str, Column] | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Statistics of every document with ``base_failed`` and the verdict ``kept``."""
    rules = rejections() if rules is None else rules
    verdict = F.when(F.col("base_failed"), False)
    for name in cascade_order(_sampled_statistics(docs, text_col, id_col, sample_rows), rules):
        verdict = verdict.when(rules[name], False)
    return with_base_rules(text_statistics(docs, text_col, id_col)).select(
        id_col,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        verdict.otherwise(True).alias("kept"),
    )


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the quality rules on every row of ``documents``."""
    return judged(read_table(spark, root, "documents"))
