"""Spreading single-split tables over the cores, and leaving large ones alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from logtally.sources import tables
from logtally.sources.tables import spread


def test_single_partition_table_is_spread(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = [(i, f"line {i}") for i in range(100)]
    one = spark.createDataFrame(rows, "line_id long, line string").coalesce(1)
    spread_out = spread(one)
    assert spread_out.rdd.getNumPartitions() == cores
    assert sorted(map(tuple, spread_out.collect())) == sorted(rows)


def test_parsing_filters_stay_after_the_spread(spark):
    one = spark.createDataFrame([(1, "a - b")], "line_id long, line string").coalesce(1)
    filtered = spread(one).where(F.col("line").rlike("- "))
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    exchange = plan.index("Exchange")
    assert plan.index("RLIKE") < exchange


def test_many_partitions_are_left_alone(spark):
    many = spark.range(1000).withColumn("line", F.lit("x")).repartition(spark.sparkContext.defaultParallelism + 1)
    assert spread(many) is many


def test_only_jobs_that_parse_spread_the_line_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert tables.log_lines(spark, folder).rdd.getNumPartitions() == 1
    assert tables.log_lines_to_parse(spark, folder).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
