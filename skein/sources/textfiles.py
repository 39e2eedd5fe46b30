"""Folders of raw text files read with a declared one-column schema, numbered in file order."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.sources.sinks import cut_lineage

def read_numbered_lines(spark: SparkSession, folder: str, suffix: str = ".txt") -> DataFrame:
    """One row per line of every file: ``file`` (base name without ``suffix``), ``line_no``, ``line``.

    Files are read with Spark's text source, split like any large file. Within a split rows
    come in file order, so a row's number is the lines of earlier splits of its file plus
    its index inside its split. Split sizes come from a count per split (a handful of rows per
    file), so no file is ever gathered into one task. Lines end at '\\n' only; text is kept
    exactly, empty lines included.
    """
    scanned = (
        spark.read.schema("value string")
        .option("lineSep", "\n")
        .option("pathGlobFilter", f"*{suffix}")
        .text(folder)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    # Row ids depend on the scan; write them once so both uses below see the same ids.
    scanned = cut_lineage(scanned)
    splits = scanned.groupBy("path", "block").agg(F.count("*").alias("_n"), F.min("_mono").alias("_first"))
    w = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    numbered = scanned.join(splits, ["path", "block"])
    base = F.regexp_extract("path", r"([^/]+?)(?:" + re.escape(suffix) + ")?$", 1)
    return numbered.select(
        base.alias("file"),
        (F.col("_before") + F.col("_mono") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def infer_field_types(spark: SparkSession, folder: str, suffix: str = ".txt", separator: str = "\t") -> DataFrame:
    """Types of the fields of headerless text files, and which files disagree with the others.

    One row per file and 1-based field ``position`` found in it: ``filled`` (records with that field), ``type``
    (the first of 'bigint', 'date' and 'string' that fits all of them), ``usual_type`` (that of most files at
    the position; on a tie the more general one) and ``agrees``.
    """
    fields = (
        spark.read.option("lineSep", "\n")
        .option("pathGlobFilter", f"*{suffix}")
        .text(folder)
        .select(
            F.regexp_replace(F.col("_metadata.file_name"), re.escape(suffix) + "$", "").alias("file"),
            F.posexplode(F.split("value", re.escape(separator), -1)).alias("position", "field"),
        )
    )
    field = F.col("field")
    whole = field.rlike("^-?[0-9]+$") & field.try_cast("bigint").isNotNull()
    date = field.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & field.try_cast("date").isNotNull()
    per_file = fields.groupBy("file", (F.col("position") + 1).alias("position")).agg(
        F.count("*").alias("filled"),
        F.when(F.bool_and(whole), "bigint").when(F.bool_and(date), "date").otherwise("string").alias("type"),
    )
    # The names of the types happen to be in this order, too.
    usual = (
        per_file.groupBy("position", "type")
        .agg(F.count("*").alias("files"))
        .groupBy("position")
        .agg(F.max_by("type", F.struct("files", "type")).alias("usual_type"))
    )
    return per_file.join(usual, "position").select(
        "file", "position", "filled", "type", "usual_type", (F.col("type") == F.col("usual_type")).alias("agrees")
    )
