"""Queries over the landing zone: the lake listing and the form workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formlake import layout
from formlake.operators import forms
from formlake.sources import lake


def _scan(spark: SparkSession, root: str) -> DataFrame:
    return forms.scan_lake_files(lake.lake_files(spark, root))


def _legacy(spark: SparkSession, root: str) -> DataFrame:
    return forms.legacy_rows(lake.cells(spark, root), layout.LEGACY_PATH, layout.LEGACY_SHEET)


def scan_lake_files(spark: SparkSession, root: str) -> DataFrame:
    """Landing workbooks with month folder, name parts and file class."""
    return _scan(spark, root)


def assign_period(spark: SparkSession, root: str) -> DataFrame:
    return forms.assign_period(lake.lake_files(spark, root, with_content=False))


def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    legacy_count = _legacy(spark, root).groupBy().count().scalar()
    return forms.landing_inventory(_scan(spark, root), legacy_count)


def duplicate_file_names(spark: SparkSession, root: str) -> DataFrame:
    return forms.duplicate_file_names(_scan(spark, root))


def duplicate_file_codes(spark: SparkSession, root: str) -> DataFrame:
    return forms.duplicate_file_codes(_scan(spark, root))


def extract_form_headers(spark: SparkSession, root: str) -> DataFrame:
    return forms.extract_form_headers(lake.cells(spark, root))


def extract_form_items(spark: SparkSession, root: str) -> DataFrame:
    return forms.extract_form_items(lake.cells(spark, root))


def priced_items(spark: SparkSession, root: str) -> DataFrame:
    return forms.priced_items(forms.extract_form_items(lake.cells(spark, root)))


def reject_invalid_forms(spark: SparkSession, root: str) -> DataFrame:
    return forms.reject_invalid_forms(lake.cells(spark, root))


def extract_landing_orders(spark: SparkSession, root: str) -> DataFrame:
    return forms.extract_landing_orders(lake.cells(spark, root))


def consolidate_items(spark: SparkSession, root: str) -> DataFrame:
    c = lake.cells(spark, root)
    return forms.consolidate_items(forms.extract_form_headers(c), forms.extract_form_items(c))


def audit_form_items(spark: SparkSession, root: str) -> DataFrame:
    c = lake.cells(spark, root)
    return forms.audit_form_items(forms.extract_form_headers(c), forms.extract_form_items(c))


def check_filename_code(spark: SparkSession, root: str) -> DataFrame:
    return forms.check_filename_code(forms.extract_form_headers(lake.cells(spark, root)))


def profile_legacy(spark: SparkSession, root: str) -> DataFrame:
    return forms.profile_legacy(_legacy(spark, root))


def compare_landing_to_legacy(spark: SparkSession, root: str) -> DataFrame:
    return forms.compare_landing_to_legacy(_scan(spark, root), _legacy(spark, root))


def extraction_summary(spark: SparkSession, root: str) -> DataFrame:
    return forms.extraction_summary(lake.cells(spark, root), _scan(spark, root))


def extraction_lineage(spark: SparkSession, root: str) -> DataFrame:
    """For each accepted order: its form file and the item rows it sums."""
    return forms.extraction_lineage(lake.cells(spark, root))
