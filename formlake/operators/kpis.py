"""Indicators over the analytic orders and the maintenance population.

All measures are exact decimal sums; means and percentages are rounded
once, half up. Grand totals are attached as scalar subqueries over
already-aggregated rows, never by collecting to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formlake import layout
from formlake.functions.months import MONTHS
from formlake.functions.numbers import money_mean, percent
from formlake.functions.text import strip_ws
from formlake.operators.ordering import exact_median, running_totals

MAINTENANCE_COLUMNS = (
    "formulario_os", "ano", "mes_numero", "mes_nome", "setor", "area_equipamento_original",
    "prestador_solicitado", "local", "numero_controle", "descricao_defeito",
    "descricao_servico_realizado", "pecas_equipamentos_necessarios", "qtd",
    "valor_unitario_brl", "valor_total_brl",
)


def _zero_money():
    return F.lit(0).cast("decimal(28,2)")


def _is_type(value: str):
    return F.coalesce(F.col("tipo") == F.lit(value), F.lit(False))


def _count_sum(value: str = "valor_total_brl", count: str = "os_registradas", total: str = "valor_registrado_brl"):
    return [
        F.count(F.lit(1)).alias(count),
        F.sum(value).cast("decimal(28,2)").alias(total),
    ]


def kpis_overall(orders: DataFrame) -> DataFrame:
    """Count, total, mean, exact median and the maintenance share."""
    median = exact_median(orders, "valor_total_brl", out="m").scalar()
    m = _is_type(layout.TYPE_MAINTENANCE)
    agg = orders.agg(
        *_count_sum(),
        F.count_if(m).alias("os_manutencao"),
        F.coalesce(F.sum(F.when(m, F.col("valor_total_brl"))), _zero_money()).cast(
            "decimal(28,2)"
        ).alias("valor_manutencao_brl"),
    )
    return agg.select(
        F.col("os_registradas").cast("bigint"),
        "valor_registrado_brl",
        money_mean("valor_registrado_brl", "os_registradas").alias("valor_medio_os_brl"),
        median.cast("decimal(18,2)").alias("mediana_valor_os_brl"),
        F.col("os_manutencao").cast("bigint"),
        "valor_manutencao_brl",
    )


def kpis_by_month(orders: DataFrame) -> DataFrame:
    m = _is_type(layout.TYPE_MAINTENANCE)
    return (
        orders.groupBy("ano", "mes_numero", "mes_nome")
        .agg(
            *_count_sum(),
            F.count_if(m).alias("os_manutencao"),
            F.coalesce(F.sum(F.when(m, F.col("valor_total_brl"))), _zero_money()).cast(
                "decimal(28,2)"
            ).alias("valor_manutencao_brl"),
        )
        .select(
            "ano",
            "mes_numero",
            "mes_nome",
            F.col("os_registradas").cast("bigint"),
            "valor_registrado_brl",
            money_mean("valor_registrado_brl", "os_registradas").alias("valor_medio_os_brl"),
            F.col("os_manutencao").cast("bigint"),
            "valor_manutencao_brl",
        )
    )


def kpis_by_type_sector(orders: DataFrame) -> DataFrame:
    g = orders.groupBy("tipo", "setor").agg(*_count_sum())
    all_os = g.agg(F.sum("os_registradas")).scalar()
    all_value = g.agg(F.sum("valor_registrado_brl")).scalar()
    return g.select(
        "tipo",
        "setor",
        F.col("os_registradas").cast("bigint"),
        "valor_registrado_brl",
        money_mean("valor_registrado_brl", "os_registradas").alias("valor_medio_os_brl"),
        percent("os_registradas", all_os).alias("participacao_os_pct_total"),
        percent("valor_registrado_brl", all_value).alias("participacao_valor_pct_total"),
    )


def maintenance_orders(
    orders: DataFrame, order_type: str = layout.TYPE_MAINTENANCE, year: int = layout.REPORT_YEAR
) -> DataFrame:
    """Orders of one type and year, without the type column.

    ``orders`` may lack columns that the caller doesn't need.
    """
    return orders.filter(
        (F.col("tipo") == F.lit(order_type)) & (F.col("ano") == F.lit(year))
    ).select(*[c for c in MAINTENANCE_COLUMNS if c in orders.columns])


LABEL_KEYS = ("setor", "area_equipamento_original")


def maintenance_label_kpis(maint: DataFrame) -> DataFrame:
    return (
        maint.groupBy(*LABEL_KEYS)
        .agg(
            *_count_sum(),
            F.max("valor_total_brl").alias("maior_os_brl"),
            F.count_distinct("ano", "mes_numero").alias("meses_com_os"),
        )
        .select(
            *LABEL_KEYS,
            F.col("os_registradas").cast("bigint"),
            "valor_registrado_brl",
            money_mean("valor_registrado_brl", "os_registradas").alias("media_os_brl"),
            F.col("maior_os_brl").cast("decimal(18,2)"),
            F.col("meses_com_os").cast("bigint"),
        )
    )


def maintenance_month_sector(maint: DataFrame) -> DataFrame:
    return maint.groupBy("ano", "mes_numero", "mes_nome", "setor").agg(*_count_sum()).select(
        "ano", "mes_numero", "mes_nome", "setor",
        F.col("os_registradas").cast("bigint"), "valor_registrado_brl",
    )


def pareto_labels(label_kpis: DataFrame) -> DataFrame:
    """Running percent of value, largest groups first, ties one at a time."""
    total = label_kpis.agg(F.sum("valor_registrado_brl")).scalar()
    ranked = running_totals(
        label_kpis.select(*LABEL_KEYS, "os_registradas", "valor_registrado_brl"),
        [F.col("valor_registrado_brl").desc(), F.col("setor").asc(),
         F.col("area_equipamento_original").asc()],
        {"_acc": F.col("valor_registrado_brl")},
    )
    return ranked.select(
        "posicao", *LABEL_KEYS, "os_registradas", "valor_registrado_brl",
        percent("_acc", total).alias("valor_acumulado_pct"),
        F.col("_acc").alias("valor_acumulado_brl"),
    )


def top_orders(maint: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest orders; a bounded top-k, then a window over n rows."""
    top = maint.orderBy(F.col("valor_total_brl").desc(), F.col("formulario_os").asc()).limit(n)
    w = Window.orderBy(F.col("valor_total_brl").desc(), F.col("formulario_os").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "formulario_os", "setor", "mes_numero", "area_equipamento_original",
        "valor_total_brl", "descricao_defeito", "descricao_servico_realizado",
        "pecas_equipamentos_necessarios",
    )


def rank_labels(label_kpis: DataFrame) -> DataFrame:
    ranked = running_totals(
        label_kpis.select(*LABEL_KEYS, "os_registradas", "valor_registrado_brl"),
        [F.col("os_registradas").desc(), F.col("valor_registrado_brl").desc(),
         F.col("setor").asc(), F.col("area_equipamento_original").asc()],
    )
    return ranked.select("posicao", *LABEL_KEYS, "os_registradas", "valor_registrado_brl")


def _null_safe_on(left: DataFrame, right: DataFrame, cols) -> object:
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def singleton_label_orders(maint: DataFrame) -> DataFrame:
    singles = (
        maint.groupBy(*LABEL_KEYS).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 1)
    )
    kept = maint.join(singles, _null_safe_on(maint, singles, LABEL_KEYS), "left_semi")
    ranked = running_totals(
        kept.select("formulario_os", *LABEL_KEYS, "mes_numero", "valor_total_brl",
                    "descricao_servico_realizado"),
        [F.col("valor_total_brl").desc(), F.col("setor").asc(),
         F.col("area_equipamento_original").asc(), F.col("formulario_os").asc()],
    )
    return ranked.select(
        "posicao", "formulario_os", *LABEL_KEYS, "mes_numero", "valor_total_brl",
        "descricao_servico_realizado",
    )


def pick_tags(tags: DataFrame, kind: str, precedence: tuple[str, ...]) -> DataFrame:
    """One tag per key: the latest, and on equal times the first listed.

    Keys are trimmed; case matters. Returns ``formulario_os, tag``.
    """
    rank = F.array_position(F.array(*[F.lit(t) for t in precedence]), F.col("tag"))
    rank = F.when(rank == 0, F.lit(len(precedence) + 1)).otherwise(rank)
    return (
        tags.filter(F.col("tag_kind") == F.lit(kind))
        .select(strip_ws("formulario_os").alias("formulario_os"), "tag", "tagged_at", rank.alias("_r"))
        .groupBy("formulario_os")
        .agg(F.max_by("tag", F.struct(F.col("tagged_at"), -F.col("_r"))).alias("tag"))
    )


def tag_cases(maint: DataFrame, tags: DataFrame) -> DataFrame:
    picked = pick_tags(tags, "caso", layout.CASES)
    return maint.join(picked, "formulario_os", "left").select(
        *maint.columns,
        F.coalesce(F.col("tag"), F.lit(layout.NO_CASE)).alias("caso_documentado"),
    )


def tag_nature(maint: DataFrame, tags: DataFrame) -> DataFrame:
    picked = pick_tags(tags, "natureza", layout.NATURES)
    return maint.join(picked, "formulario_os", "left").select(
        "formulario_os", "setor", "mes_numero", "area_equipamento_original", "valor_total_brl",
        F.coalesce(F.col("tag"), F.lit(layout.NOT_ASSESSED)).alias("natureza_intervencao_avaliada"),
    )


def totals_by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(*_count_sum()).select(
        key, F.col("os_registradas").cast("bigint"), "valor_registrado_brl"
    )


def case_coverage(cases: DataFrame) -> DataFrame:
    linked = F.col("caso_documentado") != F.lit(layout.NO_CASE)
    return cases.agg(
        F.count(F.lit(1)).cast("bigint").alias("os_registradas"),
        F.count_distinct("formulario_os").cast("bigint").alias("formularios_distintos"),
        F.sum("valor_total_brl").cast("decimal(28,2)").alias("valor_registrado_brl"),
        F.count_if(linked).cast("bigint").alias("os_com_caso"),
        F.coalesce(F.sum(F.when(linked, F.col("valor_total_brl"))), _zero_money())
        .cast("decimal(28,2)").alias("valor_com_caso"),
    )


def classification_coverage(natures: DataFrame) -> DataFrame:
    cls = F.col("natureza_intervencao_avaliada")
    confirmed = cls.isin(layout.NATURES[0], layout.NATURES[1])
    classes = list(layout.NATURES) + [layout.NOT_ASSESSED]
    agg = natures.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(cls == F.lit(c)).alias(f"_c{i}") for i, c in enumerate(classes)],
        F.count_if(confirmed).alias("_conf"),
    )
    entries = [F.struct(F.lit(c).alias("classe"), F.col(f"_c{i}").alias("orders"))
               for i, c in enumerate(classes)]
    entries.append(F.struct(F.lit("CONFIRMADAS").alias("classe"), F.col("_conf").alias("orders")))
    return agg.select(F.col("_all"), F.inline(F.array(*entries))).select(
        "classe",
        F.col("orders").cast("bigint"),
        percent("orders", "_all", out_type="decimal(6,2)").alias("pct_of_population"),
    )


def tagged_detail(cases: DataFrame, natures: DataFrame) -> DataFrame:
    both = cases.select(
        "formulario_os", "setor", "mes_numero", "area_equipamento_original",
        "valor_total_brl", "caso_documentado",
    ).join(natures.select("formulario_os", "natureza_intervencao_avaliada"), "formulario_os")
    listed = both.select(
        "*",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("caso_documentado") != F.lit(layout.NO_CASE), F.lit("caso")),
                    F.when(
                        F.col("natureza_intervencao_avaliada") == F.lit(layout.NATURES[0]),
                        F.lit("corretiva"),
                    ),
                )
            )
        ).alias("lista"),
    )
    subtotals = listed.groupBy("lista").agg(
        F.sum("valor_total_brl").cast("decimal(28,2)").alias("subtotal_lista")
    )
    # At most two lists: the subtotal table has two rows.
    return listed.join(F.broadcast(subtotals), "lista").select(
        "lista", "formulario_os", "setor", "mes_numero", "area_equipamento_original",
        "valor_total_brl", "caso_documentado", "natureza_intervencao_avaliada", "subtotal_lista",
    )


def maintenance_nature_kpis(natures: DataFrame) -> DataFrame:
    cls = F.col("natureza_intervencao_avaliada")
    v = F.col("valor_total_brl")

    def measures():
        return [
            F.count(F.lit(1)).cast("bigint").alias("os_total"),
            F.coalesce(F.sum(v), _zero_money()).cast("decimal(28,2)").alias("valor_total_brl"),
            F.count_if(cls == layout.NATURES[0]).cast("bigint").alias("os_corretivas_confirmadas"),
            F.coalesce(F.sum(F.when(cls == layout.NATURES[0], v)), _zero_money())
            .cast("decimal(28,2)").alias("valor_corretivas_brl"),
            F.count_if(cls == layout.NATURES[1]).cast("bigint").alias("os_preventivas_confirmadas"),
            F.coalesce(F.sum(F.when(cls == layout.NATURES[1], v)), _zero_money())
            .cast("decimal(28,2)").alias("valor_preventivas_brl"),
            F.count_if(cls == layout.NATURES[2]).cast("bigint").alias("os_preventivas_provaveis"),
            F.count_if(cls == layout.NOT_ASSESSED).cast("bigint").alias("os_nao_avaliadas"),
        ]

    per_sector = natures.groupBy(F.col("setor").alias("setor_analise")).agg(*measures())
    # A global aggregate always yields one row, so the all-sectors row
    # exists even when there are no orders.
    overall = natures.agg(*measures()).select(
        F.lit(layout.ALL_SECTORS).alias("setor_analise"), "*"
    )
    rows = per_sector.unionByName(overall)
    confirmed = F.col("os_corretivas_confirmadas") + F.col("os_preventivas_confirmadas")
    return rows.select(
        "*",
        confirmed.cast("bigint").alias("os_natureza_confirmada"),
        percent("os_corretivas_confirmadas", confirmed, out_type="decimal(6,2)").alias(
            "pct_corretivas_entre_confirmadas"
        ),
    )


def crosscheck_rollups(maint: DataFrame, label_kpis: DataFrame, month_sector: DataFrame) -> DataFrame:
    pop = maint.agg(*_count_sum()).select(F.lit("populacao").alias("fonte"), "*")
    lab = label_kpis.agg(
        F.sum("os_registradas").alias("os_registradas"),
        F.sum("valor_registrado_brl").cast("decimal(28,2)").alias("valor_registrado_brl"),
    ).select(F.lit("rotulo").alias("fonte"), "*")
    ms = month_sector.agg(
        F.sum("os_registradas").alias("os_registradas"),
        F.sum("valor_registrado_brl").cast("decimal(28,2)").alias("valor_registrado_brl"),
    ).select(F.lit("mes_setor").alias("fonte"), "*")
    rows = pop.unionByName(lab).unionByName(ms).select(
        "fonte",
        F.coalesce(F.col("os_registradas"), F.lit(0)).cast("bigint").alias("os_registradas"),
        F.coalesce(F.col("valor_registrado_brl"), _zero_money()).alias("valor_registrado_brl"),
    )
    base = maint.agg(
        F.count(F.lit(1)).cast("bigint").alias("o"),
        F.coalesce(F.sum("valor_total_brl"), _zero_money()).cast("decimal(28,2)").alias("v"),
    )
    return rows.select(
        "*",
        ((F.col("os_registradas") == base.select("o").scalar())
         & (F.col("valor_registrado_brl") == base.select("v").scalar())).alias("confere"),
    )


def dense_month_sector(maint: DataFrame, year: int = layout.REPORT_YEAR) -> DataFrame:
    """Every month of the year crossed with the three sectors; empty as zero."""
    spark = maint.sparkSession
    grid = (
        spark.range(1)
        .select(F.explode(F.sequence(F.lit(1), F.lit(12))).alias("mes_numero"))
        .select(
            F.lit(year).cast("smallint").alias("ano"),
            F.col("mes_numero").cast("tinyint").alias("mes_numero"),
            F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.col("mes_numero").cast("int")).alias("mes_nome"),
            F.explode(F.array(*[F.lit(s) for s in layout.SECTORS])).alias("setor"),
        )
    )
    agg = (
        maint.filter(F.col("ano") == F.lit(year))
        .groupBy("mes_numero", "setor")
        .agg(*_count_sum())
    )
    # The grid has 36 rows; the aggregate has at most as many.
    return grid.join(F.broadcast(agg), ["mes_numero", "setor"], "left").select(
        "ano", "mes_numero", "mes_nome", "setor",
        F.coalesce(F.col("os_registradas"), F.lit(0)).cast("bigint").alias("os_registradas"),
        F.coalesce(F.col("valor_registrado_brl"), _zero_money()).alias("valor_registrado_brl"),
    )


def approved_aliases(aliases: DataFrame) -> DataFrame:
    """One canonical label per (setor, rotulo_original): latest approved
    decision, and the smallest canonical text on equal times."""
    a = aliases.filter(F.col("status") == F.lit(layout.PASSED))
    return a.groupBy("setor", "rotulo_original").agg(
        F.min_by(
            "rotulo_canonico",
            F.struct((-F.unix_micros(F.col("decided_at"))).alias("t"), F.col("rotulo_canonico")),
        ).alias("rotulo_canonico")
    )


def apply_label_aliases(maint: DataFrame, aliases: DataFrame) -> DataFrame:
    picked = approved_aliases(aliases).withColumnRenamed(
        "rotulo_original", "area_equipamento_original"
    )
    tagged = maint.join(picked, ["setor", "area_equipamento_original"], "left").withColumn(
        "rotulo_canonico", F.coalesce("rotulo_canonico", "area_equipamento_original")
    )
    g = tagged.groupBy("setor", "rotulo_canonico", "area_equipamento_original").agg(*_count_sum())
    w = Window.partitionBy("setor", "rotulo_canonico")
    return g.select(
        "setor", "rotulo_canonico", "area_equipamento_original",
        F.col("os_registradas").cast("bigint"), "valor_registrado_brl",
        F.sum("os_registradas").over(w).cast("bigint").alias("os_canonico"),
        F.sum("valor_registrado_brl").over(w).cast("decimal(28,2)").alias("valor_canonico"),
    )
