"""Query name to DuckDB SQL, for the queries plain SQL states exactly."""

from __future__ import annotations

from formlake.plans import sql_oracle as s

ORACLE_SQL: dict[str, str] = {
    "build_silver": s.BUILD_SILVER_SQL,
    "build_gold": s.BUILD_GOLD_SQL,
    "kpis_by_month": s.KPIS_BY_MONTH_SQL,
    "kpis_by_type_sector": s.KPIS_BY_TYPE_SECTOR_SQL,
    "maintenance_label_kpis": s.MAINTENANCE_LABEL_KPIS_SQL,
    "maintenance_month_sector": s.MAINTENANCE_MONTH_SECTOR_SQL,
    "tag_nature": s.TAG_NATURE_SQL,
    "scan_lake_files": s.SCAN_LAKE_FILES_SQL,
    "reject_invalid_forms": s.REJECT_INVALID_FORMS_SQL,
    "extract_landing_orders": s.EXTRACT_LANDING_ORDERS_SQL,
    "pareto_labels": s.PARETO_LABELS_SQL,
    "maintenance_nature_kpis": s.MAINTENANCE_NATURE_KPIS_SQL,
    "case_coverage": s.CASE_COVERAGE_SQL,
    "check_filename_code": s.CHECK_FILENAME_CODE_SQL,
    "landing_inventory": s.LANDING_INVENTORY_SQL,
    "silver_summary": s.SILVER_SUMMARY_SQL,
    "dense_month_sector": s.DENSE_MONTH_SECTOR_SQL,
}
