"""Text to tables: boundary tokens, vocabulary matches, character runs, sections, transposes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.text import digit_code, first_match, last_match


def boundary_tokens(df: DataFrame, text: str, pattern: str) -> DataFrame:
    """Append ``first``, ``last`` (first and last match of ``pattern``) and ``combined``.

    All three are null when the text is null or has no match.
    """
    t = F.col(text)
    return df.withColumns(
        {"first": first_match(t, pattern), "last": last_match(t, pattern)}
    ).withColumn("combined", F.concat("first", "last"))


def split_at_starts(df: DataFrame, text: str, pattern: str, by: Sequence[str]) -> DataFrame:
    """Cut ``text`` before every position where ``pattern`` starts, overlaps included.

    A zero-width lookahead split keeps every character, so the 1-based start of each piece is
    one plus the length of the pieces before it. Returns ``by``, ``text``, ``piece`` and
    ``start``. A piece may end inside an overlapping term, so terms are read from the text.
    The running length is a window per text, which stays inside the partitioning of ``by``.
    """
    pieces = df.select(
        *by, text, F.posexplode(F.split(F.col(text), f"(?=(?:{pattern}))", -1)).alias("idx", "piece")
    )
    w = Window.partitionBy(*by).orderBy("idx").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn(
        "start", (F.coalesce(F.sum(F.length("piece")).over(w), F.lit(0)) + 1).cast("int")
    )


def vocabulary_matches(
    df: DataFrame, text: str, by: Sequence[str], pattern: str, max_term_length: int = 5
) -> DataFrame:
    """One row per position where a vocabulary term starts: ``ordinal``, ``term``, ``code``.

    ``pattern`` is an alternation of terms in which at most one term can start at a position
    (no term is a prefix of another), none longer than ``max_term_length``; overlapping
    terms are all found.
    """
    pieces = split_at_starts(df.where(F.col(text).isNotNull()), text, pattern, by)
    window = F.substring(F.col(text), F.col("start"), F.lit(max_term_length))
    term = F.regexp_extract(window, f"^({pattern})", 1)
    return (
        pieces.withColumn("term", term)
        .where(F.col("term") != "")
        .select(*by, F.col("start").alias("ordinal"), "term", digit_code(F.col("term")).alias("code"))
    )


def vocabulary_table_matches(df: DataFrame, text: str, by: Sequence[str], vocabulary: DataFrame) -> DataFrame:
    """One row per position where a term of a vocabulary table starts: ``ordinal``, ``term``, ``code``.

    ``vocabulary`` has ``term`` and ``code``, each term once in any case; it may be large and hold terms that
    begin other terms: the longest one counts at a position. Texts are cut into all pieces as long as some
    term, and an equality join keeps the pieces that are terms. ``by`` is unique; the case is ignored.
    """
    known = vocabulary.where(F.length("term") > 0).select(F.lower("term").alias("_lower"), "code")
    # One number for each length in use, so at most as many as the longest term has characters.
    lengths = [r[0] for r in vocabulary.select(F.length("term")).distinct().collect() if r[0]]
    if not lengths:
        lengths = [1]
    starts = df.where(F.length(text) > 0).select(*by, text, F.explode(F.sequence(F.lit(1), F.length(text))).alias("ordinal"))
    pieces = (
        starts.withColumn("_n", F.explode(F.array(*map(F.lit, lengths))))
        .where(F.col("ordinal") + F.col("_n") - 1 <= F.length(text))
        .select(*by, "ordinal", "_n", F.substring(F.col(text), F.col("ordinal"), F.col("_n")).alias("term"))
        .withColumn("_lower", F.lower("term"))
    )
    found = pieces.join(known, "_lower").groupBy(*by, "ordinal").agg(F.max_by(F.struct("term", "code"), "_n").alias("_t"))
    return found.select(*by, "ordinal", "_t.term", "_t.code")


def complement_class(char_class: str) -> str:
    """Regex class matching exactly the characters ``char_class`` (``[...]`` or ``[^...]``) does not."""
    if char_class.startswith("[^"):
        return "[" + char_class[2:]
    return "[^" + char_class[1:]


def token_spans(
    df: DataFrame, text: str, char_class: str, by: Sequence[str]
) -> DataFrame:
    """Maximal runs of ``char_class`` (a regex class such as ``[0-9]``) with inclusive bounds.

    Returns ``by`` plus ``token``, ``x_start`` and ``x_end`` (1-based character positions).
    The text is cut at every boundary between the class and its complement, so the pieces
    alternate and their lengths give the positions.
    """
    neg = complement_class(char_class)
    boundary = f"(?<={char_class})(?={neg})|(?<={neg})(?={char_class})"
    pieces = df.select(*by, F.posexplode(F.split(F.col(text), boundary, -1)).alias("idx", "piece"))
    w = Window.partitionBy(*by).orderBy("idx").rowsBetween(Window.unboundedPreceding, -1)
    return (
        pieces.withColumn("x_start", F.coalesce(F.sum(F.length("piece")).over(w), F.lit(0)) + 1)
        .where(F.col("piece").rlike(f"^{char_class}+$"))
        .select(
            *by,
            F.col("piece").alias("token"),
            F.col("x_start").cast("bigint").alias("x_start"),
            (F.col("x_start") + F.length("piece") - 1).cast("bigint").alias("x_end"),
        )
    )


def sectionize(
    df: DataFrame,
    text: str,
    order: str,
    is_header: Column,
    by: Sequence[str],
) -> DataFrame:
    """Attach each body line to the latest header at or before it.

    Adds ``section_no`` (headers seen so far; 0 before the first) and ``header`` (text of the
    latest header, null in section 0), and drops header lines. The window is per file and
    ordered by ``order``; blank-line handling is left to the caller.
    """
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    marked = df.withColumn("_is_header", is_header)
    return (
        marked.withColumn("section_no", F.count_if("_is_header").over(w).cast("int"))
        .withColumn(
            "header",
            F.last(F.when(F.col("_is_header"), F.col(text)), ignorenulls=True).over(w),
        )
        .where(~F.col("_is_header"))
        .drop("_is_header")
    )
