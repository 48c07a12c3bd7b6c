"""Reports for people: the year's tables in reading order, the orders to look
into, likely misspelt equipment labels, and the views that dashboards read."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formlake import layout
from formlake.functions.text import collapse_ws, strip_ws
from formlake.operators import kpis


def annual_report(orders: DataFrame, cases: DataFrame, natures: DataFrame) -> DataFrame:
    """Five report tables as one, their lines numbered in reading order.

    The line of all sectors comes last in its table. Each table is a small
    aggregate, so numbering it in one task is cheap at any number of orders.
    """

    def table(name: str, df: DataFrame, group: str, *, subgroup: str | None = None, first: Column | None = None,
              count: str = "os_registradas", value: str = "valor_registrado_brl") -> DataFrame:
        return df.select(
            F.lit(name).alias("relatorio"),
            F.col(group).alias("grupo"),
            (F.col(subgroup) if subgroup else F.lit(None).cast("string")).alias("subgrupo"),
            F.col(count).alias("os"),
            F.col(value).alias("valor_brl"),
            (F.lit(0) if first is None else first.cast("int")).alias("_first"),
        )

    lines = (
        table("MES", kpis.kpis_by_month(orders), "mes_nome", first=F.col("ano") * 100 + F.col("mes_numero"))
        .unionByName(table("TIPO_SETOR", kpis.kpis_by_type_sector(orders), "tipo", subgroup="setor"))
        .unionByName(table("CASO", kpis.totals_by(cases, "caso_documentado"), "caso_documentado"))
        .unionByName(table("NATUREZA", kpis.totals_by(natures, "natureza_intervencao_avaliada"), "natureza_intervencao_avaliada"))
        .unionByName(table(
            "NATUREZA_SETOR", kpis.maintenance_nature_kpis(natures), "setor_analise",
            first=F.col("setor_analise") == layout.ALL_SECTORS, count="os_total", value="valor_total_brl",
        ))
    )
    reading = Window.partitionBy("relatorio").orderBy("_first", "grupo", "subgrupo")
    return lines.select("relatorio", F.row_number().over(reading).alias("posicao"), "grupo", "subgrupo", "os", "valor_brl")


def priority_cases(maint: DataFrame, cases: DataFrame, natures: DataFrame, top: int = 20) -> DataFrame:
    """Maintenance orders worth a look: the ``top`` largest, those of a
    documented case and confirmed repairs, with their label's history."""
    largest = kpis.top_orders(maint, top).select("formulario_os", F.lit(True).alias("_largest"))
    history = maint.groupBy(F.col("setor").alias("_setor"), F.col("area_equipamento_original").alias("_label")).agg(
        F.count(F.lit(1)).alias("os_rotulo"),
        F.sum("valor_total_brl").cast("decimal(28,2)").alias("valor_rotulo"),
        F.count_distinct("ano", "mes_numero").alias("meses_rotulo"),
    )
    reasons = F.array_compact(F.array(
        F.when(F.col("_largest"), F.lit("MAIOR_VALOR")),
        F.when(F.col("caso_documentado") != layout.NO_CASE, F.lit("CASO_DOCUMENTADO")),
        F.when(F.col("natureza_intervencao_avaliada") == layout.NATURES[0], F.lit("CORRETIVA_CONFIRMADA")),
    ))
    listed = (
        cases.join(natures.select("formulario_os", "natureza_intervencao_avaliada"), "formulario_os")
        .join(F.broadcast(largest), "formulario_os", "left")
        .withColumn("motivos", reasons)
        .where(F.size("motivos") > 0)
    )
    same_label = F.col("setor").eqNullSafe(F.col("_setor")) & F.col("area_equipamento_original").eqNullSafe(F.col("_label"))
    return listed.join(history, same_label).select(
        "formulario_os", "motivos", "setor", "mes_numero", "area_equipamento_original", "valor_total_brl",
        "caso_documentado", "natureza_intervencao_avaliada", "os_rotulo", "valor_rotulo", "meses_rotulo",
        "descricao_defeito", "descricao_servico_realizado", "pecas_equipamentos_necessarios",
    )


def without_accents(text: Column) -> Column:
    """Upper-case Latin letters without their accents, composed or not."""
    pairs = [(chr(c), unicodedata.normalize("NFD", chr(c))[0]) for c in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))]
    accented = [(letter, base) for letter, base in pairs if letter != base]
    plain = F.translate(text, "".join(a for a, _ in accented), "".join(b for _, b in accented))
    return F.regexp_replace(plain, r"\p{M}", "")


def propose_label_aliases(silver: DataFrame, aliases: DataFrame) -> DataFrame:
    """Pairs of a sector's labels that differ by at most one character, apart
    from case, accents and white space, and never in their digits.

    Two such labels become equal when at most one character is taken out of
    each, so only labels that share one of these shortened forms are compared.
    """
    labels = (
        silver.where(F.col("area_equipamento").isNotNull())
        .groupBy("setor", F.col("area_equipamento").alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("clean", strip_ws(collapse_ws(without_accents(F.upper("label")))))
    )
    shortened = F.expr(
        "array_append(transform(sequence(1, greatest(length(clean), 1)), i -> xxhash64(concat(left(clean, i - 1), substring(clean, i + 1)))), xxhash64(clean))"
    )
    forms = labels.select("setor", "clean").distinct().select(
        "setor", "clean", F.regexp_replace("clean", "[^0-9]", "").alias("digits"), F.explode(F.array_distinct(shortened)).alias("form")
    )
    alike = (
        forms.withColumnRenamed("clean", "clean_a")
        .join(forms.withColumnRenamed("clean", "clean_b"), ["setor", "digits", "form"])
        .where((F.col("clean_a") <= F.col("clean_b")) & (F.levenshtein("clean_a", "clean_b") <= 1))
        .select("setor", "clean_a", "clean_b")
        .distinct()
    )
    a, b = (labels.select("setor", F.col("clean").alias(f"clean_{s}"), F.struct((-F.col("n")).alias("less"), "label").alias(s)) for s in "ab")
    same = F.col("clean_a") == F.col("clean_b")
    pairs = alike.join(a, ["setor", "clean_a"]).join(b, ["setor", "clean_b"]).where(~same | (F.col("a.label") < F.col("b.label")))
    # The label with more orders comes first, then the smaller one.
    kept, other = F.least("a", "b"), F.greatest("a", "b")
    proposed = pairs.select(
        "setor",
        other["label"].alias("rotulo_original"),
        kept["label"].alias("rotulo_sugerido"),
        (-other["less"]).alias("os_original"),
        (-kept["less"]).alias("os_sugerido"),
        same.alias("so_grafia"),
    )
    return proposed.join(aliases.select("setor", "rotulo_original").distinct(), ["setor", "rotulo_original"], "left_anti")


def publish_views(views: dict[str, tuple[DataFrame, Column, Column]], silver: DataFrame, analytic: DataFrame) -> DataFrame:
    """Make ``views`` readable by name in SQL if the analytic orders have the
    count and value of Silver; else leave all names as they are.

    Each view comes with the aggregates that give its orders and its value.
    Returns a row for each view with its size and totals.
    """
    totals = [F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("valor_total_brl"), F.lit(0)).alias("v")]
    agree = silver.agg(*totals).first() == analytic.agg(*totals).first()
    report = None
    for name, (df, count, value) in views.items():
        if agree:
            df.createOrReplaceTempView(name)
        line = df.agg(
            F.lit(name).alias("view_name"),
            F.count(F.lit(1)).alias("linhas"),
            F.coalesce(count, F.lit(0)).cast("bigint").alias("os"),
            F.coalesce(value, F.lit(0)).cast("decimal(28,2)").alias("valor_brl"),
            F.lit(agree).alias("publicada"),
        )
        report = line if report is None else report.unionByName(line)
    return report
