"""Reports over a handful of orders whose figures are worked out by hand."""

from decimal import Decimal

from pyspark.sql import functions as F

from formlake.operators import analyses, forms, kpis, reconcile
from tests.conftest import cells_df
from tests.test_forms import LAND, form

SILVER = "formulario_os string, ano smallint, mes_numero tinyint, mes string, setor string, tipo string, area_equipamento string, valor_total_brl decimal(18,2)"
ROWS = [
    ("a", 2022, 1, "JANEIRO", "geral", "MANUTENÇÃO", "EIXO", Decimal("10.00")),
    ("b", 2022, 1, "JANEIRO", "geral", None, "EIXO", Decimal("10.00")),
    ("c", 2022, 7, "JULHO", "empanados", "MANUTENÇÃO", "Eixo", Decimal("0.01")),
    ("d", 2022, 12, "DEZEMBRO", "empanados", "ADEQUAÇÃO", "FORNO", Decimal("79.99")),
]


def orders(spark, rows=ROWS):
    return spark.createDataFrame(rows, SILVER)


def test_distribution_tells_a_missing_type_from_the_total(spark):
    got = {(r["dimensao"], r["valor"], r["total"]): (r["os"], r["valor_brl"], r["pct_os"]) for r in analyses.distribution_by_dimension(orders(spark)).collect()}
    assert got[("tipo", None, False)] == (1, Decimal("10.00"), Decimal("25.00"))
    assert got[("tipo", None, True)] == got[("setor", None, True)] == (4, Decimal("100.00"), Decimal("100.00"))
    assert got[("tipo", "MANUTENÇÃO", False)] == (2, Decimal("10.01"), Decimal("50.00")) and len(got) == 7
    empty = analyses.distribution_by_dimension(orders(spark, [])).collect()
    assert [(r["os"], r["pct_os"], r["total"]) for r in empty] == [(0, None, True)] * 2


def test_headline_figures(spark):
    row = kpis.kpis_overall(orders(spark)).first().asDict()
    # The median lies between two orders of 10.00; the mean is 25.00.
    assert sorted(map(str, row.values())) == sorted(["4", "100.00", "25.00", "10.00", "2", "10.01"])


def test_drill_down_has_a_total_row_even_without_a_match(spark):
    population = orders(spark).withColumn("area_equipamento_original", F.col("area_equipamento"))
    label = lambda name: spark.createDataFrame([(name,)], "area_equipamento_original string")
    got = {r["mes_numero"]: (r["os"], r["valor_brl"], r["pct_valor_populacao"]) for r in analyses.drill_down(population, label("EIXO")).collect()}
    assert got == {1: (2, Decimal("20.00"), Decimal("20.00")), None: (2, Decimal("20.00"), Decimal("20.00"))}
    assert [tuple(r) for r in analyses.drill_down(population, label("eixo")).collect()] == [(None, 0, Decimal("0.00"), Decimal("0.00"))]


def test_extraction_summary_reports_a_year_in_which_every_form_failed(spark):
    cells = form(LAND + "a.xlsx", "OSM.MQ/EQ-1F2", [(36, "2", "eixo", "10", "21")]) + form(LAND + "b.xlsx", "sem codigo")
    files = [(LAND + "a.xlsx", None, 4, bytearray(b"PK\x03\x04")), (LAND + "~$a.xlsx", None, 0, bytearray())]
    scan = forms.scan_lake_files(spark.createDataFrame(files, "path string, modification_time timestamp, length bigint, content binary"))
    assert [tuple(r) for r in forms.extraction_summary(cells_df(spark, cells), scan).collect()] == [(None, 0, None, 0, 0, 2, 1)]


def test_extraction_summary_counts_codes_within_their_scope(spark):
    february = LAND.replace("01_JANEIRO", "02_FEVEREIRO")
    one, two = [(36, "1", "a", "5", "5")], [(36, "1", "a", "5", "5"), (37, "1", "b", "2.5", "2.5")]
    cells = form(LAND + "a.xlsx", "OSM.MQ/EQ-1F2", one) + form(LAND + "b.xlsx", "OSM.MQ/EQ-2F2", two)
    cells += form(february + "c.xlsx", "OSM.MQ/EQ-1F2", one) + form(february + "d.xlsx", "OSM.MQ/EQ-1F2", one)
    none = spark.createDataFrame([], "path string, modification_time timestamp, length bigint, content binary")
    got = {r["mes"]: tuple(r)[1:5] for r in forms.extraction_summary(cells_df(spark, cells), forms.scan_lake_files(none)).collect()}
    assert got == {"JANEIRO": (2, Decimal("12.50"), 1, 0), "FEVEREIRO": (2, Decimal("10.00"), 0, 1), None: (4, Decimal("22.50"), 1, 1)}


def test_version_bridge_parts_add_up(spark):
    earlier = spark.createDataFrame([(1, "a", Decimal("4.00")), (2, "a", Decimal("5.00")), (3, "z", Decimal("7.00")), (4, None, Decimal("1.00"))], "linha bigint, formulario_os string, valor_total_brl decimal(18,2)")
    got = {r["componente"]: tuple(r)[1:4] + (r["delta_valor"],) for r in reconcile.version_bridge(earlier, orders(spark)).collect()}
    assert got == {
        "ADICIONADA": (3, 0, 3, Decimal("90.00")),
        "REMOVIDA": (2, 2, 0, Decimal("-8.00")),
        "REVALORIZADA": (1, 2, 1, Decimal("1.00")),
        "CONSOLIDADA": (0, 0, 0, Decimal("0.00")),
        "INALTERADA": (0, 0, 0, Decimal("0.00")),
    }
