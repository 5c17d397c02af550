"""Numbering stays complete when partitions are many, wide and merged at run time."""

import pytest
from pyspark.sql import functions as F

from stockyard.operators.numbering import positions, running_total

ROWS = 1_000_000


@pytest.fixture(params=["true", "false"])
def adaptive(spark, request):
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.enabled", request.param)
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def _wide_rows(spark):
    rows = spark.range(ROWS).withColumn("k", F.xxhash64("id")).withColumn("g", F.col("id") % 3)
    return rows.withColumns({f"extra{i}": F.repeat(F.hex("k"), 4) for i in range(4)})


def test_every_position_once(spark, adaptive):
    numbered = positions(_wide_rows(spark), [F.col("k"), F.col("id")], out="n")
    got = numbered.agg(F.count("*"), F.countDistinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(got) == (ROWS, ROWS, 1, ROWS)


def test_every_grouped_position_once(spark, adaptive):
    numbered = running_total(_wide_rows(spark), [F.col("k"), F.col("id")], ["g"], out="n")
    for row in numbered.groupBy("g").agg(F.count("*").alias("c"), F.countDistinct("n").alias("d"),
                                         F.min("n").alias("lo"), F.max("n").alias("hi")).collect():
        assert row.c == row.d == row.hi and row.lo == 1
