"""Analysis queries: distributions, concentration, peaks, recurrence,
drill-downs, approximate statistics and equipment segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formlake.operators import analyses, kpis, segmentation
from formlake.plans import reports


def distribution_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    return analyses.distribution_by_dimension(reports.silver_rows(spark, root, "tipo", "setor", "valor_total_brl"))


def semester_split(spark: SparkSession, root: str) -> DataFrame:
    return analyses.semester_split(reports.silver_rows(spark, root, "mes_numero", "valor_total_brl"))


def peak_months(spark: SparkSession, root: str) -> DataFrame:
    return analyses.peak_months(kpis.kpis_by_month(reports.order_figures(spark, root)))


def value_profile(spark: SparkSession, root: str) -> DataFrame:
    return analyses.value_profile(reports.silver_rows(spark, root, "valor_total_brl"))


def top_n_share(spark: SparkSession, root: str) -> DataFrame:
    return analyses.top_n_share(reports.silver_rows(spark, root, "formulario_os", "valor_total_brl"), 10)


def top_fraction_share(spark: SparkSession, root: str) -> DataFrame:
    return analyses.top_fraction_share(reports.silver_rows(spark, root, "valor_total_brl"), 0.2)


def top_provider_share(spark: SparkSession, root: str) -> DataFrame:
    return analyses.top_provider_share(reports.silver_rows(spark, root, "prestador_solicitado", "valor_total_brl"), 5)


def label_frequency(spark: SparkSession, root: str) -> DataFrame:
    return analyses.label_frequency(reports.silver_rows(spark, root, "area_equipamento", "valor_total_brl"))


def dashboard_cards(spark: SparkSession, root: str) -> DataFrame:
    return analyses.dashboard_cards(reports.silver_rows(spark, root, "formulario_os", "setor", "tipo", "valor_total_brl"))


def pareto_summary(spark: SparkSession, root: str) -> DataFrame:
    return analyses.pareto_summary(kpis.pareto_labels(reports.label_kpis(spark, root)))


def monthly_recurrence(spark: SparkSession, root: str) -> DataFrame:
    return analyses.monthly_recurrence(reports.maintenance_figures(spark, root))


def month_matrix(spark: SparkSession, root: str) -> DataFrame:
    return analyses.month_matrix(reports.maintenance_figures(spark, root))


def drill_down(spark: SparkSession, root: str) -> DataFrame:
    """Boiler study: every label whose folded text contains 'caldeira'."""
    m = reports.maintenance_figures(spark, root)
    return analyses.drill_down(m, analyses.default_drill_labels(m, "caldeira"))


def label_statistics(spark: SparkSession, root: str) -> DataFrame:
    m = reports.maintenance_figures(spark, root)
    return analyses.label_statistics(m, kpis.maintenance_label_kpis(m))


def approx_value_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return analyses.approx_value_percentiles(reports.silver_rows(spark, root, "setor", "tipo", "valor_total_brl"))


def approx_distinct_labels(spark: SparkSession, root: str) -> DataFrame:
    return analyses.approx_distinct_labels(reports.silver_once(spark, root))


def equipment_score(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.equipment_score(reports.maintenance_figures(spark, root))


def cluster_equipment(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.cluster_equipment(reports.maintenance_figures(spark, root))


def part_term_ranking(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.part_term_ranking(reports.maintenance(spark, root))
