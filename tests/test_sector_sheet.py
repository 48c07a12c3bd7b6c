import tempfile

from pyspark.sql import functions as F

from formlake.operators import forms, quality, reconcile, sector_sheet
from tests.conftest import cells_df
from tests.test_classification import sheet_cells, sheet_row
from tests.test_forms import LAND, form


def labelled(row, label):
    return [*row[:6], label, *row[7:]]


def test_sectors_are_kept_and_the_filled_sheet_passes_the_check(spark):
    cells = []
    for k in range(1, 8):
        cells += form(LAND + f"OSMMQEQ{k}F2.xlsx", f"OSM.MQ/EQ-{k}F2", [(36, "2", 'eixo "1/2", \\ novo\nlongo ', "10.50", "21")])
    cells += form(LAND + "copia.xlsx", "OSM.MQ/EQ-1F2", [(36, "1", "eixo", "5", "5")])
    sheet = [
        sheet_row(" OSM.MQ/EQ-1F2 ", setor=" Pão de Queijo"),
        labelled(sheet_row("OSM.MQ/EQ-2F2"), "eixo 2"),
        sheet_row("OSM.MQ/EQ-3F2"), sheet_row("OSM.MQ/EQ-3F2", setor="empanados"),
        sheet_row("OSM.MQ/EQ-4F2", setor="padaria"),
        labelled(sheet_row("OSM.MQ/EQ-5F2"), " eixo   1"), labelled(sheet_row("OSM.MQ/EQ-5F2"), None),
        sheet_row("osm.mq/eq-6f2"),
        labelled(sheet_row("OSM.MQ/EQ-7F2"), None), sheet_row(None),
    ]
    df = cells_df(spark, cells + sheet_cells(sheet))
    orders = forms.extract_landing_orders(df)
    prepared = sector_sheet.prepare_sector_sheet(orders, quality.classified_records(df))
    got = sorted((r["formulario"][10:-2], r["setor"], r["situacao"]) for r in prepared.collect())
    assert [tuple(r) for r in got] == [
        ("1", "pão de queijo", "MANTIDO"), ("1", "pão de queijo", "MANTIDO"), ("2", "geral", "REVISAR"), ("3", None, "CONFLITO"),
        ("4", None, "A_CLASSIFICAR"), ("5", "geral", "MANTIDO"), ("6", None, "A_CLASSIFICAR"), ("7", "geral", "REVISAR"),
    ]
    folder = tempfile.mkdtemp(prefix="sheet-") + "/next"
    sector_sheet.write_sector_sheet(prepared, folder)
    filled = sector_sheet.read_sector_sheet(spark, folder).withColumn("setor", F.coalesce("setor", F.lit("geral")))
    assert sorted(r["row_number"] for r in filled.collect()) == list(range(2, 10))
    header_ok = spark.createDataFrame([(True,)], "ok boolean")
    found = reconcile.validate_sector_classification(orders, filled, header_ok).collect()
    assert {(r["rule"], r["formulario"]) for r in found} == {("FORMULARIO_REPETIDO", "OSM.MQ/EQ-1F2")}
