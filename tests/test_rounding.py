"""The two rounding rules against Python and NumPy over a sweep of shares."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pitchspark.functions.rounding import exact_mean, pct, ratio_pct, round1, round1_nearest

MAX_D = 400


def shares(spark):
    return (
        spark.range(1, MAX_D + 1)
        .withColumnRenamed("id", "d")
        .withColumn("n", F.explode(F.sequence(F.lit(0), F.col("d").cast("int"))))
    )


def test_round1_is_numpy_rule(spark):
    rows = shares(spark).select("n", "d", pct(F.col("n"), F.col("d")).alias("p")).collect()
    bad = [r for r in rows if r["p"] != float(np.round(r["n"] / r["d"] * 100, 1))]
    assert not bad, bad[:5]


def test_round1_nearest_is_python_rule(spark):
    rows = (
        shares(spark)
        .select("n", "d", round1_nearest(ratio_pct(F.col("n"), F.col("d"))).alias("p"))
        .collect()
    )
    bad = [r for r in rows if r["p"] != round(r["n"] / r["d"] * 100, 1)]
    assert not bad, bad[:5]


def test_rules_differ_where_expected(spark):
    df = spark.createDataFrame([(3, 2000)], "n long, d long")
    (r,) = df.select(
        pct(F.col("n"), F.col("d")).alias("a"),
        round1_nearest(ratio_pct(F.col("n"), F.col("d"))).alias("b"),
    ).collect()
    assert (r["a"], r["b"]) == (0.2, 0.1)


def test_round1_half_even(spark):
    df = spark.createDataFrame([(95.25,), (95.35,), (0.25,)], "x double")
    assert [r[0] for r in df.select(round1(F.col("x"))).collect()] == [95.2, 95.4, 0.2]


def test_exact_mean_ignores_partitioning(spark):
    values = [95.3, 95.2, 88.1, 101.7, 77.7] * 200
    df = spark.createDataFrame([(v,) for v in values], "x double")
    means = {
        df.repartition(n).agg(exact_mean(F.col("x"))).collect()[0][0] for n in (1, 3, 7, 16)
    }
    assert len(means) == 1
