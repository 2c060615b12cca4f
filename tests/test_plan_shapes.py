"""Plan shapes the jobs rely on for scale."""

from pyspark.sql import functions as F

from dockline.operators.rows import keep_where
from dockline.sources.tables import spread_small_scan


def test_spreading_leaves_multi_split_inputs_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(1000).repartition(cores * 2)
    assert spread_small_scan(wide).rdd.getNumPartitions() == cores * 2
    narrow = spark.range(10).coalesce(1)
    assert spread_small_scan(narrow).rdd.getNumPartitions() == cores


def test_keep_where_keeps_the_parse_out_of_the_filter(spark, capsys):
    # Made-up JSON messages.
    df = spark.createDataFrame([('{"a": 1}',), ('{"a": null}',), ("broken",)], "value STRING")
    parsed = df.withColumn("_p", F.from_json("value", "a INT"))
    kept = keep_where(parsed.select(F.col("_p.a").alias("a")), F.col("a").isNotNull())
    assert [r.a for r in kept.collect()] == [1]
    capsys.readouterr()
    kept.explain("formatted")
    blocks = capsys.readouterr().out.split("\n\n")
    assert not any(b.startswith("(") and "Filter" in b.split("\n")[0] and "from_json" in b for b in blocks)
