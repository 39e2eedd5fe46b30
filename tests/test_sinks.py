from pyspark.sql import functions as F
from skein.sources.sinks import BROADCAST_ROWS, cut_lineage


def test_many_rows_in_a_small_file_are_not_broadcast(spark, capsys):
    many = cut_lineage(spark.range(BROADCAST_ROWS + 1).select((F.col("id") % 10).alias("key"), F.lit("same").alias("text")))
    few = cut_lineage(spark.range(10).select(F.col("id").alias("key")))
    capsys.readouterr()
    few.join(many, "key").explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
    few.join(few.withColumn("more", F.lit(1)), "key").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_rows_with_long_lists_are_not_broadcast(spark, capsys):
    lists = cut_lineage(spark.range(10).select(F.col("id").alias("key"), F.struct(F.sequence(F.lit(1), F.lit(1000)).alias("places")).alias("walk")))
    few = cut_lineage(spark.range(10).select(F.col("id").alias("key")))
    capsys.readouterr()
    few.join(lists, "key").explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
