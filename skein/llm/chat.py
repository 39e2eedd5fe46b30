"""Chat formatting with a reversible template and a loss mask.

A conversation becomes one string. Successive turns of one role form one block::

    <turn assistant>first text<turn/>second text</turn>

The strings ``<turn`` and ``</turn`` never occur inside a text: a backslash is put after their
``<``, one more where backslashes already stand there, so every text can be read back exactly.

``loss_mask`` is the run-length encoding of the mask over the formatted string: pairs of a number
of characters and whether they count for the loss. Only texts of the trained roles count, not
their marks.

Turns are sorted by turn number (null first), then role, then text, so ties and repeated rows have a
fixed order; each row is one turn. A null text or role counts as empty. Rows with a null conversation
id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLES = ("assistant",)

_MARK = r"<(\\*)(/?turn)"
_ESCAPED_MARK = r"<\\(\\*)(/?turn)"
_BETWEEN = "<turn/>"
_CLOSE = "</turn>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _MARK, r"<\\$1$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED_MARK, "<$1$2")


def _role_escaped(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("&"), F.lit("&amp;")), F.lit(">"), F.lit("&gt;"))


def _role_unescaped(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("&gt;"), F.lit(">")), F.lit("&amp;"), F.lit("&"))


def formatted(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    trained_roles: tuple[str, ...] = TRAINED_ROLES,
) -> DataFrame:
    """One row per conversation: ``(<conv_col>, formatted, loss_mask)``."""
    collected = turns.groupBy(F.col(conv_col)).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col(turn_col).alias("turn"),
                    F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"),
                )
            )
        ).alias("turns")
    )
    starts = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i - 1)["role"] != F.get("turns", i)["role"]),
    )
    blocks = F.transform(
        "starts",
        lambda start, k: F.struct(
            F.get("turns", start)["role"].alias("role"),
            F.transform(
                F.slice(
                    "turns",
                    start + 1,
                    F.coalesce(F.get("starts", k + 1), F.size("turns")) - start,
                ),
                lambda turn: escaped(turn["text"]),
            ).alias("texts"),
        ),
    )
    opening = lambda block: F.concat(F.lit("<turn "), _role_escaped(block["role"]), F.lit(">"))
    run = lambda text, counts: F.struct(
        F.length(text).alias("chars"), F.lit(counts).alias("counts")
    )
    trained = lambda block: block["role"].isin(list(trained_roles))
    mask = F.flatten(
        F.transform(
            "blocks",
            lambda block: F.flatten(
                F.transform(
                    block["texts"],
                    lambda text, i: F.array(
                        run(F.when(i == 0, opening(block)).otherwise(F.lit(_BETWEEN)), False),
                        F.struct(F.length(text).alias("chars"), trained(block).alias("counts")),
                        run(
                            F.when(i == F.size(block["texts"]) - 1, F.lit(_CLOSE)).otherwise(
                                F.lit("")
                            ),
                            False,
                        ),
                    ),
                )
            ),
        )
    )
    written = F.array_join(
        F.transform(
            "blocks",
            lambda block: F.concat(
                opening(block), F.array_join(block["texts"], _BETWEEN), F.lit(_CLOSE)
            ),
        ),
        "",
    )
    return (
        collected.withColumn("starts", starts)
        .withColumn("blocks", blocks)
        .select(conv_col, written.alias("formatted"), mask.alias("loss_mask"))
    )


def read_turns(text: Column) -> Column:
    """Turns of a formatted conversation: ``array<struct<role, text>>``."""
    blocks = F.filter(F.split(text, _CLOSE), lambda block: block != "")
    return F.flatten(
        F.transform(
            blocks,
            lambda block: F.transform(
                F.split(F.regexp_extract(block, r"(?s)^<turn [^>]*>(.*)$", 1), _BETWEEN),
                lambda part: F.struct(
                    _role_unescaped(F.regexp_extract(block, "^<turn ([^>]*)>", 1)).alias("role"),
                    unescaped(part).alias("text"),
                ),
            ),
        )
    )


def loss_texts(text: Column, mask: Column) -> Column:
    """The unescaped texts under the loss mask, in order."""
    placed = F.aggregate(
        mask,
        F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("texts")),
        lambda done, run: F.struct(
            (done["at"] + run["chars"]).alias("at"),
            F.when(
                run["counts"],
                F.array_append(
                    done["texts"], unescaped(F.substring(text, done["at"], run["chars"]))
                ),
            )
            .otherwise(done["texts"])
            .alias("texts"),
        ),
    )
    return placed["texts"]


def format_digests(conversations: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Counts and digests of what :func:`formatted` wrote, read back from its output.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn; ``loss_sha256`` covers
    all text under the loss mask, with nothing between the texts.
    """
    turns = F.transform(
        "turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))
    )
    return (
        conversations.withColumn("turns", read_turns(F.col("formatted")))
        .withColumn("loss", F.array_join(loss_texts(F.col("formatted"), F.col("loss_mask")), ""))
        .select(
            conv_col,
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
