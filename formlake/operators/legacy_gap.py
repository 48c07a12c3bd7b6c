"""Why the legacy annual table and the landing forms disagree, order by order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formlake.functions.numbers import TOLERANCE, parse_number
from formlake.functions.text import upper_label
from formlake.operators.forms import order_columns

COUNTS = ("linhas_anual", "aceitos", "rejeitados")
SUMS = ("valor_anual", "valor_origem")


def explain_legacy_gap(legacy: DataFrame, judged: DataFrame) -> DataFrame:
    """One row per month and order key of ``legacy_rows`` or ``judge_forms``.

    Each row counts the legacy rows and the forms, gives both values and says
    in ``situacao`` how the two sides stand. Every legacy row and every form is
    counted once, those without a key too.
    """
    accepted = F.col("reason").isNull()
    of_legacy = legacy.select(
        F.nullif(upper_label("month_raw"), F.lit("")).alias("mes"), F.nullif(upper_label("key_raw"), F.lit("")).alias("formulario"),
        F.lit(1).alias("linhas_anual"), parse_number("value_raw").alias("valor_anual"),
    )
    of_forms = judged.select(
        "mes", F.when(accepted | (F.col("reason") != "LEITURA"), F.col("codigo")).alias("formulario"),
        accepted.cast("int").alias("aceitos"), (~accepted).cast("int").alias("rejeitados"),
        F.when(accepted, order_columns()["valor_total"]).alias("valor_origem"),
    )
    per_month = of_legacy.unionByName(of_forms, allowMissingColumns=True).groupBy("mes", "formulario").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS], *[F.sum(c).cast("decimal(28,6)").alias(c) for c in SUMS]
    )
    # A key has one row per month here, so its window stays small.
    every_month = Window.partitionBy("formulario")
    rows, forms = F.col("linhas_anual"), F.col("aceitos") + F.col("rejeitados")
    elsewhere = F.when(forms == 0, F.col("_forms") > 0).when(rows == 0, F.col("_rows") > 0)
    apart = F.col("valor_anual").isNull() | (F.abs(F.col("valor_anual") - F.col("valor_origem")) > F.lit(TOLERANCE))
    situation = (
        F.when(F.col("formulario").isNull(), "SEM_CHAVE")
        .when(elsewhere, "OUTRO_MES")
        .when(forms == 0, "SO_ANUAL")
        .when(rows == 0, "SO_ORIGEM")
        .when(F.col("aceitos") == 0, "REJEITADO")
        .when((rows > 1) | (forms > 1), "REPETIDO")
        .when(apart, "VALOR_DIVERGENTE")
        .otherwise("IGUAL")
    )
    return per_month.select("*", F.sum(rows).over(every_month).alias("_rows"), F.sum(forms).over(every_month).alias("_forms")).select(
        "mes", "formulario", *COUNTS, *SUMS, situation.alias("situacao")
    )
