"""Validation and reconciliation queries: findings tables and verdicts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake import layout
from formlake.functions.text import strip_ws
from formlake.operators import forms, legacy_gap, quality, reconcile, split_orders, warehouse
from formlake.operators.silver import header_list
from formlake.plans import reports
from formlake.session import materialize, scratch_folder
from formlake.sources import lake, sheets


def _records(spark: SparkSession, root: str) -> DataFrame:
    return quality.classified_records(lake.cells(spark, root))


def read_sheet_table(spark: SparkSession, root: str) -> DataFrame:
    """The classified sheet in long form (row, column name, value, kind)."""
    return sheets.read_sheet_table(lake.cells(spark, root), layout.CLASSIFIED_PATH, layout.CLASSIFIED_SHEET)


def check_blank_rows(spark: SparkSession, root: str) -> DataFrame:
    c = lake.cells(spark, root)
    recs = sheets.sheet_records(c, layout.CLASSIFIED_PATH, layout.CLASSIFIED_SHEET, {"_any": ("formulário",)})
    return quality.blank_rows(recs, layout.CLASSIFIED_PATH)


def check_key_format(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_key_format(_records(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_domains(_records(spark, root))


def check_sheet_header(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_sheet_header(lake.cells(spark, root))


def check_paired_nulls(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_paired_nulls(_records(spark, root))


def check_required_fields(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_required_fields(reports.silver_once(spark, root))


def check_line_totals(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_line_totals(reports.silver_once(spark, root))


def silver_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.silver_summary(reports.silver_rows(spark, root))


def control_totals(spark: SparkSession, root: str) -> DataFrame:
    return quality.control_totals(reports.silver_once(spark, root))


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    return quality.profile_columns(reports.silver_rows(spark, root))


def check_month_name_dependency(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_month_name_dependency(reports.silver_rows(spark, root, "ano", "mes_numero", "mes"))


def _classified_duplicates(records: DataFrame) -> DataFrame:
    return quality.duplicate_keys("classified", records, F.col("formulario"), F.col("row_number"))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    c = lake.cells(spark, root)
    cand = forms.extract_landing_orders(c)
    legacy = forms.legacy_rows(c)
    silver = reports.silver_rows(spark, root)
    parts = [
        quality.duplicate_keys("candidate", cand, F.col("formulario"), F.col("path")),
        _classified_duplicates(quality.classified_records(c)),
        quality.duplicate_keys("legacy", legacy, F.col("key_raw"), F.col("row_number")),
        quality.duplicate_keys("silver", silver, F.col("formulario_os"), F.col("formulario_os")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def collect_findings_gate(spark: SparkSession, root: str) -> DataFrame:
    """The verdict over the stored findings of Silver typing."""
    records = materialize(_records(spark, root))
    return quality.findings_gate(stored_findings(quality.silver_findings(records, reports.silver_rows(spark, root))))


def stored_findings(findings: DataFrame) -> DataFrame:
    """``findings`` as a table of their own, written with the run's evidence."""
    return _stored(findings, "findings")


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = scratch_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def findings_register(spark: SparkSession, root: str) -> DataFrame:
    """Every finding of extraction, form audit, sector check and Silver typing, stored in one table."""
    cells = lake.cells(spark, root)
    whole = _stored(forms.form_rows(cells), "forms")
    judged = materialize(forms.judge_forms(whole))
    records = materialize(_records(spark, root))
    headers, items = materialize(forms.headers_of_forms(whole)), forms.items_of_forms(whole)
    path = F.col("path")
    parts = [
        quality.as_findings(forms.rejections(judged), "AB01", "reject_invalid_forms", path, rule="reason", row_number="row"),
        quality.as_findings(forms.audit_form_items(headers, items), "AB02", "audit_form_items", path, row_number="row"),
        quality.as_findings(forms.check_filename_code(headers), "AB02", "check_filename_code", path, expected="h2_digits", actual="name_digits"),
        quality.as_findings(
            reconcile.validate_sector_classification(forms.accepted_orders(judged), records, candidate_header_ok(cells)),
            "AB03", "validate_sector_classification", layout.CLASSIFIED_PATH,
        ),
        quality.silver_findings(records, reports.silver_rows(spark, root)),
    ]
    return stored_findings(reduce(DataFrame.unionByName, parts))


def candidate_header_ok(cells: DataFrame) -> DataFrame:
    """One row, ``ok``: the classified header is the candidate header with
    ``setor`` added exactly once."""
    want = F.array(*[F.lit(n) for n in layout.CANDIDATE_HEADER])
    header = header_list(cells, layout.CLASSIFIED_PATH, layout.CLASSIFIED_SHEET).agg(
        F.coalesce(F.first("names"), F.array().cast("array<string>")).alias("names")
    )
    without = F.filter("names", lambda x: x != F.lit("setor"))
    once = F.size(F.filter("names", lambda x: x == F.lit("setor"))) == 1
    return header.select((once & (without == want)).alias("ok"))


def validate_sector_classification(spark: SparkSession, root: str) -> DataFrame:
    c = lake.cells(spark, root)
    return reconcile.validate_sector_classification(
        forms.extract_landing_orders(c), quality.classified_records(c), candidate_header_ok(c)
    )


def sample_findings(spark: SparkSession, root: str) -> DataFrame:
    return quality.sample_findings(validate_sector_classification(spark, root), 100)


def missing_keys(spark: SparkSession, root: str) -> DataFrame:
    c = lake.cells(spark, root)
    sheet = quality.classified_records(c).select(strip_ws("formulario").alias("formulario"))
    return reconcile.missing_keys(forms.extract_landing_orders(c), sheet)


def diff_tolerant(spark: SparkSession, root: str) -> DataFrame:
    c = lake.cells(spark, root)
    orders = forms.accepted_orders(forms.judge_forms(forms.form_rows(c)), "zeros")
    return reconcile.diff_tolerant(orders, quality.classified_records(c))


def reconcile_group_totals(spark: SparkSession, root: str) -> DataFrame:
    silver = reports.silver_rows(spark, root, "ano", "mes_numero", "mes", "tipo", "setor", "valor_total_brl")
    return reconcile.reconcile_group_totals(silver, warehouse.build_gold(silver))


def tables_equal(spark: SparkSession, root: str) -> DataFrame:
    """Silver written to a fresh folder, read back, compared as multisets."""
    silver = reports.silver_rows(spark, root)
    folder = scratch_folder(spark, "silver-roundtrip")
    silver.write.mode("errorifexists").parquet(folder)
    written = spark.read.parquet(folder)
    return reconcile.tables_equal(silver, written)


def check_referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    star = reports.star(spark, root)
    return reconcile.check_referential_integrity(star, warehouse.analytic_orders(star))


def check_star_constraints(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.check_star_constraints(reports.silver_once(spark, root))


def reconcile_star_with_silver(spark: SparkSession, root: str) -> DataFrame:
    silver = reports.silver_rows(spark, root)
    analytic = materialize(warehouse.analytic_orders(warehouse.build_star(silver)))
    return reconcile.reconcile_star_with_silver(silver, analytic)


def compare_versions(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.compare_versions(
        lake.earlier_orders(spark, root), reports.silver_rows(spark, root, "formulario_os", "tipo", "valor_total_brl")
    )


def version_bridge(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.version_bridge(lake.earlier_orders(spark, root), reports.silver_once(spark, root))


def match_rekeyed_records(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.match_rekeyed_records(lake.earlier_orders(spark, root), reports.silver_rows(spark, root))


def explain_legacy_gap(spark: SparkSession, root: str) -> DataFrame:
    """Month and key by month and key, how the legacy table and the forms differ."""
    c = lake.cells(spark, root)
    return legacy_gap.explain_legacy_gap(forms.legacy_rows(c), forms.judge_forms(forms.form_rows(c)))


def possible_split_orders(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of orders that may be one service recorded twice or in parts."""
    return split_orders.possible_split_orders(reports.silver_once(spark, root))
