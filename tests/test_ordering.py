import random
from decimal import Decimal

from pyspark.sql import functions as F

from formlake.operators.ordering import exact_median, running_totals, top_rows_total


def test_running_totals_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [(f"k{i:04d}", rnd.choice([1, 2, 2, 3, 10]), rnd.randint(1, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int, w int")
    out = running_totals(df, [F.col("v").desc(), F.col("k").asc()], {"acc": F.col("w")})
    got = {r["k"]: (r["posicao"], r["acc"]) for r in out.collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    acc = 0
    for pos, (k, _, w) in enumerate(ordered, 1):
        acc += w
        assert got[k] == (pos, acc)


def test_running_totals_do_not_depend_on_partitions(spark):
    df = spark.range(300).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v"))
    a = running_totals(df.repartition(1), [F.col("v").asc(), F.col("k").asc()]).orderBy("k").collect()
    b = running_totals(df.repartition(13), [F.col("v").asc(), F.col("k").asc()]).orderBy("k").collect()
    assert a == b


def test_exact_median_even_rounds_half_up(spark):
    df = spark.createDataFrame([("a", Decimal("1.00")), ("a", Decimal("1.01")), ("b", Decimal("5.00")),
                                ("b", Decimal("1.00")), ("b", Decimal("3.00")), ("b", None)], "g string, v decimal(18,2)")
    got = {r["g"]: r["mediana"] for r in exact_median(df, "v", ["g"]).collect()}
    assert got == {"a": Decimal("1.01"), "b": Decimal("3.00")}
    overall = exact_median(df, "v").collect()[0]["mediana"]
    assert overall == Decimal("1.01")


def test_top_rows_total_with_ties(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ["5", "5", "5", "3", "1"]], "v decimal(18,2)")
    row = top_rows_total(df, "v", 2).collect()[0]
    assert row["n_taken"] == 2 and row["total_top"] == Decimal("10.00")
    row = top_rows_total(df, "v", 10).collect()[0]
    assert row["n_taken"] == 5 and row["total_top"] == Decimal("19.00")
