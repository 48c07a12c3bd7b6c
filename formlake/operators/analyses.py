"""Descriptive analyses of orders: distributions, concentration, peaks,
recurrence and drill-downs.

Whole-population figures (totals, medians) are computed once and attached
as scalar subqueries; per-group ranks use windows partitioned by the group
(with Spark's per-group limit for top-k), global ranks the distributed
range ranking of ``ordering``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formlake import layout
from formlake.functions.numbers import money_mean, percent
from formlake.functions.text import casefold
from formlake.operators.ordering import exact_median, top_rows_total

MONEY = "decimal(28,2)"


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def distribution_by_dimension(silver: DataFrame) -> DataFrame:
    """Orders and value by type and by sector, each with a total row marked as such."""
    total = silver.agg(F.count(F.lit(1)).alias("n"), F.sum("valor_total_brl").alias("v"))
    all_n = total.select("n").scalar()
    all_v = total.select("v").scalar()
    figures = [F.count(F.lit(1)).cast("bigint").alias("os"), F.sum("valor_total_brl").cast(MONEY).alias("valor_brl")]
    parts = []
    for dim in ("tipo", "setor"):
        groups = silver.groupBy(F.col(dim).alias("valor")).agg(*figures).withColumn("total", F.lit(False))
        whole = silver.agg(*figures).select(F.lit(None).cast("string").alias("valor"), "*", F.lit(True).alias("total"))
        parts.append(groups.unionByName(whole).withColumn("dimensao", F.lit(dim)))
    return parts[0].unionByName(parts[1]).select(
        "dimensao", "valor", "total", "os", "valor_brl",
        percent("os", all_n).alias("pct_os"),
        percent("valor_brl", all_v).alias("pct_valor"),
    )


def semester_split(silver: DataFrame) -> DataFrame:
    sem = F.when(F.col("mes_numero") <= 6, F.lit(1)).otherwise(F.lit(2))
    g = silver.groupBy(sem.alias("semestre")).agg(
        F.count(F.lit(1)).alias("os"), F.sum("valor_total_brl").cast(MONEY).alias("valor_brl")
    )
    all_n = g.agg(F.sum("os")).scalar()
    all_v = g.agg(F.sum("valor_brl")).scalar()
    return g.select(
        F.col("semestre").cast("int"), F.col("os").cast("bigint"), "valor_brl",
        percent("os", all_n).alias("pct_os"), percent("valor_brl", all_v).alias("pct_valor"),
    )


def peak_months(by_month: DataFrame) -> DataFrame:
    """Month with most orders and month with most value; ties go earliest."""
    fields = F.struct("ano", "mes_numero", "mes_nome", "os_registradas", "valor_registrado_brl")
    earliest = [(-F.col("ano").cast("int")).alias("a"), (-F.col("mes_numero").cast("int")).alias("m")]
    picked = by_month.agg(
        F.max_by(fields, F.struct(F.col("os_registradas"), *earliest)).alias("os"),
        F.max_by(fields, F.struct(F.col("valor_registrado_brl"), *earliest)).alias("valor"),
    )
    both = picked.select(F.inline(F.array(
        F.struct(F.lit("os").alias("criterio"), F.col("os").alias("r")),
        F.struct(F.lit("valor").alias("criterio"), F.col("valor").alias("r")),
    )))
    return both.filter(F.col("r").isNotNull()).select("criterio", "r.*")


def value_profile(silver: DataFrame) -> DataFrame:
    v = F.col("valor_total_brl")
    median = exact_median(silver, "valor_total_brl", out="m").scalar()
    agg = silver.agg(
        F.min(v).alias("minimo"),
        F.max(v).alias("maximo"),
        F.sum(v).alias("_s"),
        F.count(v).alias("_n"),
        F.count_if(v.isNull()).alias("nulos"),
        F.count_if(v == 0).alias("zeros"),
        F.count_if(v < 0).alias("negativos"),
    )
    media = money_mean("_s", "_n")
    return agg.select(
        F.col("minimo").cast("decimal(18,2)"),
        median.cast("decimal(18,2)").alias("mediana"),
        media.alias("media"),
        F.col("maximo").cast("decimal(18,2)"),
        (media - median).cast("decimal(18,2)").alias("media_menos_mediana"),
        F.col("nulos").cast("bigint"),
        F.col("zeros").cast("bigint"),
        F.col("negativos").cast("bigint"),
    )


def top_n_share(silver: DataFrame, n: int = 10) -> DataFrame:
    """Value of the n largest orders: a bounded top-k (TakeOrderedAndProject)."""
    top = silver.orderBy(F.col("valor_total_brl").desc(), F.col("formulario_os").asc()).limit(n)
    all_v = silver.agg(F.sum("valor_total_brl")).scalar()
    return top.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_orders"),
        F.coalesce(F.sum("valor_total_brl"), _zero()).cast(MONEY).alias("valor_top"),
    ).select(
        "n_orders", "valor_top", all_v.cast(MONEY).alias("valor_total"),
        percent("valor_top", all_v).alias("pct"),
    )


def top_fraction_share(silver: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Value of the largest ceil(count x fraction) orders.

    Only the values matter for the sum, so the cut is found on counts per
    distinct value; ties at the cut are interchangeable.
    """
    want = F.ceil(F.count(F.lit(1)) * F.lit(fraction))
    top = top_rows_total(silver, "valor_total_brl", want)
    all_v = silver.agg(F.sum("valor_total_brl")).scalar()
    return top.select(
        F.col("n_taken").cast("bigint").alias("n_orders"),
        F.col("total_top").cast(MONEY).alias("valor_top"),
        all_v.cast(MONEY).alias("valor_total"),
        percent("total_top", all_v).alias("pct"),
    )


def top_provider_share(silver: DataFrame, n: int = 5) -> DataFrame:
    g = silver.groupBy("prestador_solicitado").agg(
        F.count(F.lit(1)).alias("os"), F.sum("valor_total_brl").cast(MONEY).alias("valor_brl")
    )
    all_v = g.agg(F.sum("valor_brl")).scalar()
    order = [F.col("valor_brl").desc(), F.col("prestador_solicitado").asc()]
    top = g.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return top.select(
        F.row_number().over(w).cast("int").alias("posicao"),
        "prestador_solicitado", F.col("os").cast("bigint"), "valor_brl",
        percent("valor_brl", all_v).alias("pct"),
        percent(F.sum("valor_brl").over(run), all_v).alias("pct_acumulado"),
    )


def label_frequency(silver: DataFrame) -> DataFrame:
    g = silver.groupBy("area_equipamento").agg(
        F.count(F.lit(1)).alias("os"), F.sum("valor_total_brl").cast(MONEY).alias("valor_brl")
    )
    stats = g.agg(
        F.count("area_equipamento").alias("r"),
        F.count_if(F.col("area_equipamento").isNotNull() & (F.col("os") == 1)).alias("u"),
    )
    return g.select(
        "area_equipamento", F.col("os").cast("bigint"), "valor_brl",
        stats.select("r").scalar().cast("bigint").alias("rotulos"),
        stats.select("u").scalar().cast("bigint").alias("rotulos_unicos"),
    )


def dashboard_cards(silver: DataFrame) -> DataFrame:
    """Card figures for each sector filter and for all sectors."""
    v = F.col("valor_total_brl")

    def measures():
        out = [
            F.count_distinct("formulario_os").cast("bigint").alias("os_distintas"),
            F.sum(v).cast(MONEY).alias("valor_brl"),
        ]
        for t, name in ((layout.TYPE_MAINTENANCE, "manutencao"), (layout.TYPE_DEVELOPMENT, "desenvolvimento"),
                        (layout.TYPE_ADAPTATION, "adequacao")):
            hit = F.coalesce(F.col("tipo") == F.lit(t), F.lit(False))
            out.append(F.count_if(hit).cast("bigint").alias(f"os_{name}"))
            out.append(F.coalesce(F.sum(F.when(hit, v)), _zero()).cast(MONEY).alias(f"valor_{name}_brl"))
        out.append(F.sum(v).alias("_s"))
        out.append(F.count(v).alias("_n"))
        return out

    per = silver.groupBy(F.col("setor").alias("filtro")).agg(*measures())
    allrows = silver.agg(*measures()).select(F.lit("TODOS").alias("filtro"), "*")
    rows = per.unionByName(allrows)
    med = exact_median(silver.select(F.col("setor").alias("filtro"), "valor_total_brl"), "valor_total_brl", ["filtro"])
    all_med = exact_median(silver, "valor_total_brl", out="m").scalar()
    j = rows.join(med, "filtro", "left")
    return j.select(
        "filtro", "os_distintas", "valor_brl",
        "os_manutencao", "valor_manutencao_brl", "os_desenvolvimento", "valor_desenvolvimento_brl",
        "os_adequacao", "valor_adequacao_brl",
        money_mean("_s", "_n").alias("media"),
        F.when(F.col("filtro") == "TODOS", all_med).otherwise(F.col("mediana")).cast("decimal(18,2)").alias("mediana"),
    )


def pareto_summary(pareto: DataFrame, limit: float = 80.0) -> DataFrame:
    """Share of the top group, of the top three, and groups to reach the limit.

    ``pareto`` carries positions and exact running values (``valor_acumulado_brl``).
    """
    total = pareto.agg(F.sum("valor_registrado_brl")).scalar()
    agg = pareto.agg(
        F.count(F.lit(1)).cast("bigint").alias("grupos"),
        F.sum(F.when(F.col("posicao") == 1, F.col("valor_registrado_brl"))).alias("_t1"),
        F.sum(F.when(F.col("posicao") <= 3, F.col("valor_registrado_brl"))).alias("_t3"),
        F.min(F.when(F.col("valor_acumulado_brl") * F.lit(100) >= F.lit(limit) * total, F.col("posicao"))).alias("_g80"),
    )
    return agg.select(
        "grupos",
        F.when(F.col("grupos") > 0, percent("_t1", total)).alias("pct_top1"),
        F.when(F.col("grupos") > 0, percent("_t3", total)).alias("pct_top3"),
        F.col("_g80").cast("bigint").alias("grupos_ate_80"),
    )


LABEL = ("setor", "area_equipamento_original")


def monthly_recurrence(maint: DataFrame) -> DataFrame:
    per_month = maint.groupBy(*LABEL, "mes_numero").agg(F.count(F.lit(1)).alias("_n"))
    g = per_month.groupBy(*LABEL).agg(
        F.sum("_n").alias("os"),
        F.array_sort(F.collect_list(F.col("mes_numero").cast("tinyint"))).alias("meses"),
        F.max("_n").alias("_max"),
    )
    return g.select(
        *LABEL, F.col("os").cast("bigint"), F.size("meses").cast("bigint").alias("n_meses"), "meses",
        (F.size("meses") >= 2).alias("recorrente"), (F.col("_max") >= 2).alias("varias_no_mesmo_mes"),
    )


def month_matrix(maint: DataFrame) -> DataFrame:
    months = list(range(1, 13))
    p = maint.groupBy(*LABEL).pivot("mes_numero", months).agg(F.count(F.lit(1)))
    cols = [F.coalesce(F.col(str(m)), F.lit(0)).cast("bigint").alias(f"m{m:02d}") for m in months]
    out = p.select(*LABEL, *cols)
    total = sum((F.col(f"m{m:02d}") for m in months), F.lit(0))
    return out.withColumn("total", total.cast("bigint"))


def default_drill_labels(maint: DataFrame, needle: str = "caldeira") -> DataFrame:
    return maint.select("area_equipamento_original").filter(
        casefold(F.col("area_equipamento_original")).contains(needle)
    ).distinct()


def drill_down(maint: DataFrame, labels: DataFrame) -> DataFrame:
    """Monthly subtotals of the chosen labels and their share of all value."""
    all_v = maint.agg(F.sum("valor_total_brl")).scalar()
    chosen = maint.join(labels, "area_equipamento_original", "left_semi")
    figures = [F.count(F.lit(1)).cast("bigint").alias("os"), F.sum("valor_total_brl").cast(MONEY).alias("valor_brl")]
    months = chosen.groupBy("mes_numero").agg(*figures)
    # A global aggregate gives the total row even if no label was found.
    total = chosen.agg(*figures).select(F.lit(None).alias("mes_numero"), "os", F.coalesce("valor_brl", _zero()).alias("valor_brl"))
    return months.unionByName(total).select(
        F.col("mes_numero").cast("tinyint"), "os", "valor_brl", percent("valor_brl", all_v).alias("pct_valor_populacao")
    )


def label_statistics(maint: DataFrame, label_kpis: DataFrame, examples: int = 3) -> DataFrame:
    all_v = maint.agg(F.sum("valor_total_brl")).scalar()
    med = exact_median(maint, "valor_total_brl", list(LABEL), out="mediana_brl")
    w = Window.partitionBy(*LABEL).orderBy(F.col("valor_total_brl").desc(), F.col("formulario_os").asc())
    # A rank filter lets Spark limit each group before the shuffle.
    top = (
        maint.select(*LABEL, "formulario_os", "valor_total_brl")
        .withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= examples)
        .groupBy(*LABEL)
        .agg(F.array_sort(F.collect_list(F.struct("_r", "formulario_os"))).alias("_ex"))
        .select(*LABEL, F.transform("_ex", lambda x: x["formulario_os"]).alias("exemplos"))
    )
    return label_kpis.join(med, list(LABEL), "left").join(top, list(LABEL), "left").select(
        *LABEL, "os_registradas", "valor_registrado_brl", "media_os_brl", "maior_os_brl", "meses_com_os",
        "mediana_brl", percent("valor_registrado_brl", all_v).alias("pct_valor_total"), "exemplos",
    )


PERCENTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_value_percentiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (sketch based, rank error 1/accuracy)."""
    g = silver.groupingSets([["setor", "tipo"], []], "setor", "tipo").agg(
        F.count(F.lit(1)).cast("bigint").alias("os"),
        F.percentile_approx("valor_total_brl", list(PERCENTILES), accuracy).alias("_p"),
    )
    names = ["p25", "p50", "p75", "p90", "p99"]
    return g.select(
        "setor", "tipo", "os", *[F.col("_p")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(names)]
    )


def approx_distinct_labels(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    return silver.groupBy("ano", "mes_numero").agg(
        F.count(F.lit(1)).cast("bigint").alias("os"),
        F.approx_count_distinct("area_equipamento", rsd).cast("bigint").alias("rotulos"),
        F.approx_count_distinct("prestador_solicitado", rsd).cast("bigint").alias("prestadores"),
    )
