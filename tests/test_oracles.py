"""Spark queries against independent DuckDB statements of the same rules."""

import os
from decimal import Decimal

import duckdb
import pytest

from formlake.plans import checks, landing, reports
from formlake.plans.oracles import ORACLE_SQL

QUERIES = {
    "build_silver": reports.build_silver,
    "build_gold": reports.build_gold,
    "kpis_by_month": reports.kpis_by_month,
    "kpis_by_type_sector": reports.kpis_by_type_sector,
    "maintenance_label_kpis": reports.maintenance_label_kpis,
    "maintenance_month_sector": reports.maintenance_month_sector,
    "tag_nature": reports.tag_nature,
    "scan_lake_files": landing.scan_lake_files,
    "reject_invalid_forms": landing.reject_invalid_forms,
    "extract_landing_orders": landing.extract_landing_orders,
    "pareto_labels": reports.pareto_labels,
    "maintenance_nature_kpis": reports.maintenance_nature_kpis,
    "case_coverage": reports.case_coverage,
    "check_filename_code": landing.check_filename_code,
    "landing_inventory": landing.landing_inventory,
    "silver_summary": checks.silver_summary,
    "dense_month_sector": reports.dense_month_sector,
}
TABLES = ("workbook_cells", "lake_files", "order_tags")


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    expected = con.execute(ORACLE_SQL[name]).fetchall()
    got = [tuple(r) for r in QUERIES[name](spark, root).collect()]
    assert _rows(got) == _rows(expected)
