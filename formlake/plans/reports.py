"""Queries over Silver, the star schema and the maintenance population.

Each query takes a session and the folder holding the lake tables and
returns a lazy DataFrame. The chain is: workbook cells -> classified sheet
-> Silver -> star schema -> analytic orders -> indicators. Catalyst sees
the whole chain as one plan, so only the cells of the classified sheet
(``path`` and ``sheet`` filters pushed to the Parquet scan) are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake import layout
from formlake.operators import briefing, kpis, silver as silver_ops, warehouse
from formlake.session import materialize
from formlake.sources import lake


def silver_rows(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Silver rows, stored once for queries that read them several times.

    A query that names its ``columns`` stores only these.
    """
    return materialize(silver_ops.build_silver(lake.cells(spark, root)).select(*(columns or silver_ops.SILVER_COLUMNS)))


def silver_once(spark: SparkSession, root: str) -> DataFrame:
    """Silver for a query that reads it once: not stored, and pruned to the
    columns that the query needs."""
    return silver_ops.build_silver(lake.cells(spark, root))


def star(spark: SparkSession, root: str) -> warehouse.Star:
    return warehouse.build_star(silver_rows(spark, root))


def orders(spark: SparkSession, root: str) -> DataFrame:
    """Analytic orders for the indicators (equal to the star's joined view)."""
    return warehouse.resolvable_orders(silver_rows(spark, root))


# What indicators read of an order: no free text.
FIGURES = ("formulario_os", "ano", "mes_numero", "mes_nome", "setor", "tipo", "area_equipamento_original", "qtd", "valor_total_brl")


def order_figures(spark: SparkSession, root: str) -> DataFrame:
    """Analytic orders with the columns of ``FIGURES``, stored once."""
    return materialize(warehouse.resolvable_orders(silver_once(spark, root)).select(*FIGURES))


def maintenance(spark: SparkSession, root: str) -> DataFrame:
    return kpis.maintenance_orders(orders(spark, root))


def maintenance_figures(spark: SparkSession, root: str) -> DataFrame:
    return kpis.maintenance_orders(order_figures(spark, root))


def maintenance_once(spark: SparkSession, root: str) -> DataFrame:
    """Maintenance orders for a query that reads them once: nothing is stored."""
    return kpis.maintenance_orders(warehouse.resolvable_orders(silver_once(spark, root)))


def label_kpis(spark: SparkSession, root: str) -> DataFrame:
    return kpis.maintenance_label_kpis(maintenance_figures(spark, root))


# -- Silver, Gold and the star ------------------------------------------------

def build_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows typed from the hand-classified sheet."""
    return silver_once(spark, root)


def build_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold: order count and value by year, month, type and sector."""
    return warehouse.build_gold(silver_once(spark, root))


def build_time_dimension(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.time_dimension(silver_once(spark, root))


def build_label_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.build_label_dimensions(
        silver_rows(spark, root, *[column for _, column, _, _ in warehouse.LABEL_DIMENSIONS])
    )


def load_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """The order fact of the star schema (dimensions are built alongside)."""
    return star(spark, root).fact


def analytic_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order fact joined to its five dimensions."""
    return warehouse.analytic_orders(star(spark, root))


# -- General indicators ----------------------------------------------------------

def kpis_overall(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpis_overall(order_figures(spark, root))


def kpis_by_month(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpis_by_month(order_figures(spark, root))


def kpis_by_type_sector(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpis_by_type_sector(order_figures(spark, root))


# -- Maintenance population --------------------------------------------------------

def maintenance_orders(spark: SparkSession, root: str) -> DataFrame:
    return maintenance_once(spark, root)


def maintenance_label_kpis(spark: SparkSession, root: str) -> DataFrame:
    return label_kpis(spark, root)


def maintenance_month_sector(spark: SparkSession, root: str) -> DataFrame:
    return kpis.maintenance_month_sector(maintenance_figures(spark, root))


def pareto_labels(spark: SparkSession, root: str) -> DataFrame:
    return kpis.pareto_labels(label_kpis(spark, root)).drop("valor_acumulado_brl")


def top_orders(spark: SparkSession, root: str) -> DataFrame:
    return kpis.top_orders(maintenance_once(spark, root), 20)


def rank_labels(spark: SparkSession, root: str) -> DataFrame:
    return kpis.rank_labels(label_kpis(spark, root))


def singleton_label_orders(spark: SparkSession, root: str) -> DataFrame:
    return kpis.singleton_label_orders(maintenance(spark, root))


def tag_cases(spark: SparkSession, root: str) -> DataFrame:
    return kpis.tag_cases(maintenance_once(spark, root), lake.order_tags(spark, root))


def tag_nature(spark: SparkSession, root: str) -> DataFrame:
    return kpis.tag_nature(maintenance_once(spark, root), lake.order_tags(spark, root))


def tagged_figures(spark: SparkSession, root: str, tag: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Figures of the maintenance orders with the class that ``tag`` gives them."""
    return tag(maintenance_figures(spark, root), lake.order_tags(spark, root))


def totals_by_case(spark: SparkSession, root: str) -> DataFrame:
    return kpis.totals_by(tagged_figures(spark, root, kpis.tag_cases), "caso_documentado")


def case_coverage(spark: SparkSession, root: str) -> DataFrame:
    return kpis.case_coverage(tagged_figures(spark, root, kpis.tag_cases))


def totals_by_nature(spark: SparkSession, root: str) -> DataFrame:
    return kpis.totals_by(tagged_figures(spark, root, kpis.tag_nature), "natureza_intervencao_avaliada")


def classification_coverage(spark: SparkSession, root: str) -> DataFrame:
    return kpis.classification_coverage(tagged_figures(spark, root, kpis.tag_nature))


def tagged_detail(spark: SparkSession, root: str) -> DataFrame:
    maint, tags = maintenance(spark, root), lake.order_tags(spark, root)
    return kpis.tagged_detail(kpis.tag_cases(maint, tags), kpis.tag_nature(maint, tags))


def maintenance_nature_kpis(spark: SparkSession, root: str) -> DataFrame:
    return kpis.maintenance_nature_kpis(tagged_figures(spark, root, kpis.tag_nature))


def crosscheck_rollups(spark: SparkSession, root: str) -> DataFrame:
    m = maintenance_figures(spark, root)
    return kpis.crosscheck_rollups(
        m, kpis.maintenance_label_kpis(m), kpis.maintenance_month_sector(m)
    )


def dense_month_sector(spark: SparkSession, root: str) -> DataFrame:
    return kpis.dense_month_sector(maintenance_figures(spark, root), layout.REPORT_YEAR)


def apply_label_aliases(spark: SparkSession, root: str) -> DataFrame:
    return kpis.apply_label_aliases(maintenance(spark, root), lake.label_aliases(spark, root))


def annual_report(spark: SparkSession, root: str) -> DataFrame:
    """The year's report tables in reading order."""
    all_orders, tags = orders(spark, root), lake.order_tags(spark, root)
    maint = kpis.maintenance_orders(all_orders)
    return briefing.annual_report(all_orders, kpis.tag_cases(maint, tags), kpis.tag_nature(maint, tags))


def priority_cases(spark: SparkSession, root: str) -> DataFrame:
    """Maintenance orders the team should look into, with the reasons."""
    maint, tags = maintenance(spark, root), lake.order_tags(spark, root)
    return briefing.priority_cases(maint, kpis.tag_cases(maint, tags), kpis.tag_nature(maint, tags))


def propose_label_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Equipment labels that are probably spellings of one name."""
    labelled = materialize(silver_once(spark, root).select("setor", "area_equipamento"))
    return briefing.propose_label_aliases(labelled, lake.label_aliases(spark, root))


def publish_reporting_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish the ten views that SQL users and dashboards read."""
    silver, tags = silver_rows(spark, root), lake.order_tags(spark, root)
    analytic = materialize(warehouse.analytic_orders(warehouse.build_star(silver)))
    maint = kpis.maintenance_orders(analytic)
    natures = kpis.tag_nature(maint, tags)
    one_each = F.count(F.lit(1)), F.sum("valor_total_brl")
    summed = F.sum("os_registradas"), F.sum("valor_registrado_brl")
    overall = F.col("setor_analise") == layout.ALL_SECTORS
    views = {
        "vw_os_analitica": (analytic, *one_each),
        "vw_kpis_gerais": (kpis.kpis_overall(analytic), *summed),
        "vw_kpis_mes": (kpis.kpis_by_month(analytic), *summed),
        "vw_kpis_tipo_setor": (kpis.kpis_by_type_sector(analytic), *summed),
        "vw_manutencao_os_2022": (maint, *one_each),
        "vw_manutencao_rotulo_2022": (kpis.maintenance_label_kpis(maint), *summed),
        "vw_manutencao_mes_setor_2022": (kpis.maintenance_month_sector(maint), *summed),
        "vw_manutencao_casos_2022": (kpis.tag_cases(maint, tags), *one_each),
        "vw_manutencao_natureza_2022": (natures, *one_each),
        "vw_manutencao_kpis_natureza_2022": (
            kpis.maintenance_nature_kpis(natures),
            F.sum(F.when(overall, F.col("os_total"))),
            F.sum(F.when(overall, F.col("valor_total_brl"))),
        ),
    }
    return briefing.publish_views(views, silver, analytic)


def silver_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Classified rows kept out of Silver, with the first rule broken and
    all rules, for the team to fix at the source."""
    cells = lake.cells(spark, root)
    cand = silver_ops.typed_candidates(silver_ops.classified_rows(cells))
    return silver_ops.quarantine_from_candidates(cand)
