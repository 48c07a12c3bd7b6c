"""Global order, running totals and exact medians that scale.

A window with no partition runs in a single task. These helpers give the
same answers while spreading the rows: the rows are range-partitioned on
the order, the partition of each row is frozen by a reliable checkpoint,
each partition is ranked on its own, and the offsets of earlier
partitions (one row per partition, a proven bound) are broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formlake.session import ensure_checkpoint_dir, materialize


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    measures: dict[str, Column] | None = None,
    position: str = "posicao",
) -> DataFrame:
    """Add a 1-based global ``position`` and running sums in ``order``.

    ``order`` must be a total order of the rows (ties broken by keys) so
    that the result does not depend on partitioning. ``measures`` maps an
    output name to a column whose running sum (this row included) is added.
    """
    measures = measures or {}
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    staged = df
    for name, expr in measures.items():
        staged = staged.withColumn(f"_m_{name}", expr)
    staged = materialize(
        staged.repartitionByRange(_partitions(df), *order).withColumn("_part", F.spark_partition_id())
    )
    w = Window.partitionBy("_part").orderBy(*order)
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged.withColumn("_lpos", F.row_number().over(w))
    for name in measures:
        local = local.withColumn(f"_l_{name}", F.sum(f"_m_{name}").over(frame))
    totals = staged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_cnt"),
        *[F.sum(f"_m_{n}").alias(f"_t_{n}") for n in measures],
    )
    # One row per partition: a single small task computes the offsets.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_opos"),
        *[
            F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}")
            for n in measures
        ],
    )
    out = local.join(F.broadcast(offsets), "_part")
    out = out.withColumn(position, (F.col("_opos") + F.col("_lpos")).cast("bigint"))
    for n in measures:
        out = out.withColumn(n, F.col(f"_o_{n}") + F.col(f"_l_{n}"))
    drop = ["_part", "_lpos", "_opos"] + [
        c for n in measures for c in (f"_m_{n}", f"_l_{n}", f"_o_{n}")
    ]
    return out.drop(*drop)


def exact_median(
    df: DataFrame, value: str, group_cols: Sequence[str] = (), out: str = "mediana"
) -> DataFrame:
    """Exact median of ``value`` per group, half up to 2 places.

    Values are first counted per distinct value (a partial aggregate), so a
    hot group costs one row per distinct value, not one per order. For an
    even count the two middle values are averaged.
    """
    groups = list(group_cols)
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    if groups:
        w = Window.partitionBy(*groups).orderBy(value)
        frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        run = counts.withColumn("_cum", F.sum("_c").over(frame)).withColumn(
            "_n", F.sum("_c").over(Window.partitionBy(*groups))
        )
    else:
        run = running_totals(counts, [F.col(value).asc()], {"_cum": F.col("_c")})
        run = run.withColumn("_n", counts.agg(F.sum("_c")).scalar())
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1
    start = F.col("_cum") - F.col("_c")
    hit1 = (start < k1) & (k1 <= F.col("_cum"))
    hit2 = (start < k2) & (k2 <= F.col("_cum"))
    picked = run.groupBy(*groups).agg(
        F.max(F.when(hit1, F.col(value))).alias("_v1"),
        F.max(F.when(hit2, F.col(value))).alias("_v2"),
    )
    med = F.round((F.col("_v1") + F.col("_v2")) / F.lit(2), 2).cast("decimal(18,2)")
    return picked.select(*groups, med.alias(out))


def top_rows_total(df: DataFrame, value: str, n: Column | int) -> DataFrame:
    """Sum of the ``n`` largest values (ties at the cut are interchangeable).

    Counts rows per distinct value, walks the distinct values downwards
    with running counts, and takes only part of the value at the cut.
    Returns one row: ``n_taken``, ``total_top``.
    """
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    run = running_totals(counts, [F.col(value).desc()], {"_cum": F.col("_c")})
    n_col = n if isinstance(n, Column) else F.lit(n)
    # A column ``n`` is an aggregate over ``df``, attached as a scalar subquery.
    want = df.agg(n_col).scalar() if isinstance(n, Column) else n_col
    run = run.withColumn("_want", want)
    take = F.greatest(
        F.least(F.col("_cum"), F.col("_want")) - (F.col("_cum") - F.col("_c")), F.lit(0)
    )
    return run.agg(
        F.coalesce(F.sum(take), F.lit(0)).alias("n_taken"),
        F.coalesce(F.sum(F.col(value) * take), F.lit(0)).alias("total_top"),
    )
