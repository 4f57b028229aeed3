"""Distributed positions and ranks against Spark's window functions."""

import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyboard.operators.ordering import competition_rank, number_rows


def _data(spark):
    # one group holds about a third of all rows, one group key is NULL
    return (spark.range(0, 6000)
            .select(F.when(F.col("id") % 3 == 0, F.lit("hot"))
                    .when(F.col("id") % 7 == 0, F.lit(None))
                    .otherwise((F.col("id") % 11).cast("string")).alias("g"),
                    (F.col("id") * 7919 % 1000).alias("v"),
                    F.col("id").alias("k"),
                    (F.col("id") % 5).alias("w")))


def test_number_rows_matches_row_number(spark):
    df = _data(spark)
    order = [F.col("v").desc(), F.col("k").asc()]
    ours = number_rows(df, ["g"], order, running={"run": "w"})
    w = Window.partitionBy("g").orderBy(*order)
    ref = df.select("k", F.row_number().over(w).alias("pos"),
                    F.sum("w").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("run"))
    assert sorted(map(tuple, ours.select("k", "pos", "run").collect())) == sorted(map(tuple, ref.collect()))


def test_changes_are_counted_across_tasks(spark):
    label = F.element_at(F.array(F.lit("a"), F.lit(""), F.lit(None), F.lit("b")), (F.col("v") % 4 + 1).cast("int"))
    df = _data(spark).select("g", "k", (F.col("v") / 100).cast("int").alias("v")).withColumn("t", label)
    order = [F.col("v").desc(), F.col("k").asc()]
    ours = number_rows(df, ["g"], order, changes={"run": "t"})
    w = Window.partitionBy("g").orderBy(*order)
    changed = ~F.col("t").eqNullSafe(F.when(F.row_number().over(w) == 1, "").otherwise(F.lag("t").over(w)))
    ref = df.withColumn("c", changed.cast("int")).select("k", F.sum("c").over(w).alias("run"))
    assert sorted(map(tuple, ours.select("k", "run").collect())) == sorted(map(tuple, ref.collect()))
    assert "run" not in ours.drop("run").columns and "lag(" not in _plan(ours.select("k", "pos"))


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_number_rows_over_many_small_tasks(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        test_number_rows_matches_row_number(spark)
        test_changes_are_counted_across_tasks(spark)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_competition_rank_matches_rank(spark):
    df = _data(spark).select("g", "k", (F.col("v") % 17).alias("v"))
    ours = competition_rank(df, ["g"], "v", "r")
    ref = df.select("k", F.rank().over(Window.partitionBy("g").orderBy(F.desc("v"))).alias("r"))
    assert sorted(map(tuple, ours.select("k", "r").collect())) == sorted(map(tuple, ref.collect()))


def test_positive_only_rank_gives_zero_to_the_rest(spark):
    df = spark.createDataFrame([("a", 1, 3), ("a", 2, 0), ("a", 3, 3), ("a", 4, 1), (None, 5, 0)],
                               "g string, k int, v int")
    got = {r.k: r.r for r in competition_rank(df, ["g"], "v", "r", positive_only=True).collect()}
    assert got == {1: 1, 2: 0, 3: 1, 4: 3, 5: 0}


def test_positions_are_read_without_columns_that_nobody_uses(spark):
    plan = number_rows(_data(spark), ["g"], [F.col("v").desc(), F.col("k").asc()]).select("k", "pos") \
        ._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and not any(re.search(r"\bw#", columns) for columns in scans)
