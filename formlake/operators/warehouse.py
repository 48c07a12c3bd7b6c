"""Gold aggregate and the star schema built from Silver.

Dimensions are distinct labels numbered in code-point order; the fact
swaps labels for keys. The sector dimension has at most three rows and the
month dimension at most twelve per year, so they are broadcast. Type,
provider and equipment dimensions grow with the label vocabulary: they are joined
without a hint and adaptive execution broadcasts them only when their
measured size is under the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake.functions.months import month_key
from formlake.operators.ordering import running_totals
from formlake.session import materialize

# Label dimensions: name, Silver column, key column, label column.
LABEL_DIMENSIONS = (
    ("setor", "setor", "setor_chave", "setor_nome"),
    ("tipo", "tipo", "tipo_chave", "tipo_nome"),
    ("prestador", "prestador_solicitado", "prestador_chave", "prestador_nome_original"),
    ("area_equipamento", "area_equipamento", "area_equipamento_chave", "rotulo_original"),
)
# Dimensions whose size is bounded by a domain checked in Silver.
BOUNDED_DIMENSIONS = {"setor"}

FACT_COLUMNS = (
    "formulario_os", "mes_chave", "setor_chave", "tipo_chave", "prestador_chave",
    "area_equipamento_chave", "local_original", "numero_controle", "descricao_defeito",
    "descricao_servico_realizado", "pecas_equipamentos_necessarios", "qtd",
    "valor_unitario_brl", "valor_total_brl",
)
ANALYTIC_COLUMNS = (
    "formulario_os", "ano", "mes_numero", "mes_nome", "setor", "tipo",
    "prestador_solicitado", "area_equipamento_original", "local", "numero_controle",
    "descricao_defeito", "descricao_servico_realizado", "pecas_equipamentos_necessarios",
    "qtd", "valor_unitario_brl", "valor_total_brl",
)


def build_gold(silver: DataFrame) -> DataFrame:
    """Order count and exact value by year, month, type and sector."""
    return (
        silver.groupBy("ano", "mes_numero", "mes", "tipo", "setor")
        .agg(
            F.count(F.lit(1)).alias("os_registradas"),
            F.sum("valor_total_brl").alias("valor_registrado_brl"),
        )
        .select(
            F.col("ano").cast("bigint").alias("ano"),
            F.col("mes_numero").cast("bigint").alias("mes_numero"),
            "mes",
            "tipo",
            "setor",
            F.col("os_registradas").cast("bigint").alias("os_registradas"),
            F.col("valor_registrado_brl").cast("decimal(18,2)").alias("valor_registrado_brl"),
        )
    )


def build_time_dimension(silver: DataFrame) -> DataFrame:
    """Observed months keyed by year x 100 + month, with the month name.

    Returns every key with ``names`` (distinct names seen); a valid
    dimension has exactly one name per key.
    """
    return (
        silver.groupBy("ano", "mes_numero")
        .agg(F.array_sort(F.collect_set("mes")).alias("names"))
        .select(
            month_key("ano", "mes_numero").alias("mes_chave"),
            F.col("ano").cast("smallint").alias("ano"),
            F.col("mes_numero").cast("tinyint").alias("mes_numero"),
            F.col("names")[0].alias("mes_nome"),
            "names",
        )
    )


def time_dimension(silver: DataFrame) -> DataFrame:
    """The month dimension. Fails when a key has two month names, as such a
    dimension must not be published."""
    one_name = F.assert_true(F.size("names") <= 1, F.lit("a month has two names"))
    return build_time_dimension(silver).filter(one_name.isNull()).drop("names")


def build_label_dimensions(silver: DataFrame) -> DataFrame:
    """``dimension, label_key, label``: distinct labels numbered from 1.

    Labels are exact text; numbering follows code-point order within each
    dimension. The ranking is a distributed range sort, not one task.
    """
    parts = []
    for name, column, _, _ in LABEL_DIMENSIONS:
        parts.append(
            silver.select(F.lit(name).alias("dimension"), F.col(column).alias("label"))
            .filter(F.col("label").isNotNull())
            .distinct()
        )
    labels = parts[0]
    for p in parts[1:]:
        labels = labels.unionByName(p)
    ranked = running_totals(
        labels, [F.col("dimension").asc(), F.col("label").asc()], position="_pos"
    )
    # Numbering restarts per dimension: subtract the rows of earlier dimensions.
    firsts = ranked.groupBy("dimension").agg(F.min("_pos").alias("_first"))
    return (
        ranked.join(F.broadcast(firsts), "dimension")
        .select(
            "dimension",
            (F.col("_pos") - F.col("_first") + 1).cast("int").alias("label_key"),
            "label",
        )
    )


def label_dimension(dims: DataFrame, name: str) -> DataFrame:
    """One label dimension with its warehouse column names."""
    _, _, key, label = next(d for d in LABEL_DIMENSIONS if d[0] == name)
    return dims.filter(F.col("dimension") == name).select(
        F.col("label_key").alias(key), F.col("label").alias(label)
    )


def build_fact(silver: DataFrame, dims: DataFrame) -> DataFrame:
    """One fact row per Silver order, labels swapped for dimension keys.

    Left joins keep every order; a label missing from its dimension leaves
    a null key, which the referential check reports.
    """
    fact = silver
    for name, column, key, label in LABEL_DIMENSIONS:
        d = label_dimension(dims, name).withColumnRenamed(label, column)
        if name in BOUNDED_DIMENSIONS:
            d = F.broadcast(d)
        fact = fact.join(d, column, "left")
    return fact.select(
        "formulario_os",
        month_key("ano", "mes_numero").alias("mes_chave"),
        "setor_chave",
        "tipo_chave",
        "prestador_chave",
        "area_equipamento_chave",
        F.col("local").alias("local_original"),
        "numero_controle",
        "descricao_defeito",
        "descricao_servico_realizado",
        "pecas_equipamentos_necessarios",
        "qtd",
        "valor_unitario_brl",
        "valor_total_brl",
    )


class Star:
    """The six warehouse tables as DataFrames."""

    def __init__(self, time: DataFrame, dims: DataFrame, fact: DataFrame):
        self.time = time
        self.dims = dims
        self.fact = fact

    def dimension(self, name: str) -> DataFrame:
        return label_dimension(self.dims, name)


def build_star(silver: DataFrame) -> Star:
    # Stored once: the fact and every later join read the few labels from there.
    dims = materialize(build_label_dimensions(silver))
    return Star(time_dimension(silver), dims, build_fact(silver, dims))


def analytic_orders(star: Star) -> DataFrame:
    """The fact joined to its five dimensions: one row per resolvable order."""
    v = star.fact.join(F.broadcast(star.time), "mes_chave")
    for name, _, key, _ in LABEL_DIMENSIONS:
        d = star.dimension(name)
        if name in BOUNDED_DIMENSIONS:
            d = F.broadcast(d)
        v = v.join(d, key)
    return v.select(
        "formulario_os",
        "ano",
        "mes_numero",
        "mes_nome",
        F.col("setor_nome").alias("setor"),
        F.col("tipo_nome").alias("tipo"),
        F.col("prestador_nome_original").alias("prestador_solicitado"),
        F.col("rotulo_original").alias("area_equipamento_original"),
        F.col("local_original").alias("local"),
        "numero_controle",
        "descricao_defeito",
        "descricao_servico_realizado",
        "pecas_equipamentos_necessarios",
        "qtd",
        "valor_unitario_brl",
        "valor_total_brl",
    )


def resolvable_orders(silver: DataFrame) -> DataFrame:
    """The analytic order view computed straight from Silver.

    Every non-null label of Silver is in its dimension by construction and
    every month key is in the time dimension, so joining the fact back to
    the dimensions returns exactly the Silver orders whose four labels are
    set, renamed. Indicators read this projection and skip five joins.
    """
    return silver.filter(
        F.col("setor").isNotNull() & F.col("tipo").isNotNull()
        & F.col("prestador_solicitado").isNotNull() & F.col("area_equipamento").isNotNull()
    ).select(
        "formulario_os",
        "ano",
        "mes_numero",
        F.col("mes").alias("mes_nome"),
        "setor",
        "tipo",
        "prestador_solicitado",
        F.col("area_equipamento").alias("area_equipamento_original"),
        "local",
        "numero_controle",
        "descricao_defeito",
        "descricao_servico_realizado",
        "pecas_equipamentos_necessarios",
        "qtd",
        "valor_unitario_brl",
        "valor_total_brl",
    )


def silver_from_analytic(orders: DataFrame) -> DataFrame:
    """Map analytic orders back to Silver's 16 columns."""
    return orders.select(
        "formulario_os",
        "ano",
        "mes_numero",
        F.col("mes_nome").alias("mes"),
        "setor",
        "prestador_solicitado",
        "tipo",
        "numero_controle",
        "descricao_defeito",
        F.col("area_equipamento_original").alias("area_equipamento"),
        "local",
        "descricao_servico_realizado",
        "pecas_equipamentos_necessarios",
        "qtd",
        "valor_unitario_brl",
        "valor_total_brl",
    )
