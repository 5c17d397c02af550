import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockyard.operators.dedupe import first_per_key
from stockyard.operators.numbering import competition_rank, positions


def _data(seed, n=3000):
    rnd = random.Random(seed)
    # One hot group holds about a third of the rows; values repeat so ranks tie.
    rows = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.34 else rnd.choice(["a", "b", "c", None])
        rows.append((i, g, rnd.randint(0, 40)))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_positions_equal_row_number(spark, seed):
    rows = _data(seed)
    df = spark.createDataFrame(rows, "id bigint, g string, v int").repartition(7)
    got = {r.id: r.pos for r in positions(df, [F.col("v").desc(), F.col("id").asc()], group=["g"]).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"]).fillna({"g": "<null>"})
    pdf = pdf.sort_values(["g", "v", "id"], ascending=[True, False, True])
    pdf["pos"] = pdf.groupby("g").cumcount() + 1
    assert got == dict(zip(pdf.id, pdf.pos))
    glob = {r.id: r.pos for r in positions(df, [F.col("v").asc(), F.col("id").asc()]).collect()}
    order = sorted(rows, key=lambda r: (r[2], r[0]))
    assert glob == {r[0]: i + 1 for i, r in enumerate(order)}


@pytest.mark.parametrize("partitions", ["2", "13"])
def test_ranks_do_not_depend_on_partitioning(spark, partitions):
    rows = _data(3)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        df = spark.createDataFrame(rows, "id bigint, g string, v int")
        got = {r.id: r.rank for r in competition_rank(df, "v", group=["g"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"]).fillna({"g": "<null>"})
    pdf["rank"] = pdf.groupby("g")["v"].rank(method="min", ascending=False).astype(int)
    assert got == dict(zip(pdf.id, pdf["rank"]))


def test_first_per_key_takes_smallest_order(spark):
    rows = _data(4)
    df = spark.createDataFrame(rows, "id bigint, g string, v int")
    got = {r.g: (r.v, r.id) for r in first_per_key(df, ["g"], ["v", "id"]).collect()}
    best = {}
    for i, g, v in rows:
        best[g] = min(best.get(g, (v, i)), (v, i))
    assert got == best

