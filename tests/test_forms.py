from decimal import Decimal

from formlake.operators import forms
from tests.conftest import cells_df

LAND = "datalake/00_landing/01_JANEIRO_2022/"


def form(path, code="OSM.MQ/EQ-7F2", items=(), sheet="OSM", header=True):
    cells = []
    if header:
        cells += [(path, sheet, 2, "H", code), (path, sheet, 19, "A", "EQUIPE"), (path, sheet, 19, "F", "EIXO 1"),
                  (path, sheet, 24, "A", "MANUTENÇÃO")]
    for row, qtd, part, unit, total in items:
        for col, v in (("A", qtd), ("B", part), ("H", unit), ("J", total)):
            if v is not None:
                cells.append((path, sheet, row, col, v))
    return cells


def test_extraction_accepts_and_rejects(spark):
    cells = []
    cells += form(LAND + "OSMMQEQ1F2.xlsx", "OSM.MQ/EQ-1F2", [(36, "2", "eixo", "10.50", "21")])
    cells += form(LAND + "OSMMQEQ2F2.xlsx", "OSM.MQ/EQ-2F2", [(36, "1", "eixo", "21", "21"), (37, "1", None, "5", "5")])
    cells += form(LAND + "OSMMQEQ3F2.xlsx", "OSM.MQ/EQ-3F2", [(36, "1", "a", "1", "1.005")])   # within 0.005
    cells += form(LAND + "OSMMQEQ4F2.xlsx", "OSM.MQ/EQ-4F2", [(36, "1", "a", "1", "1.006")])   # off by 0.006
    cells += form(LAND + "OSMMQEQ5F2.xlsx", "OSM.MQ/EQ-5F2", [(36, "1,5", "a", "2", "3")])     # decimal comma
    cells += form(LAND + "OSMMQEQ6F2.xlsx", "OSM.MQ/EQ-6F2", [(36, "1.234,56", "a", "1", "3")])
    cells += form(LAND + "OSMMQEQ7F2.xlsx", "sem codigo", [(36, "1", "a", "1", "1")])
    cells += form(LAND + "OSMMQEQ8F2.xlsx", "OSM.MQ/EQ-8F2", [(36, "1", "a", "1", "1")], sheet="OUTRA")
    cells += form(LAND + "OSMMQEQ9F2.xlsx", "OSM.MQ/EQ-9F2", [(36, "HORÁRIO", None, None, None), (37, None, None, "4", None)])
    cells += form(LAND + "~$OSMMQEQ1F2.xlsx", "OSM.MQ/EQ-1F2", [(36, "1", "a", "1", "1")])
    cells += form("datalake/00_landing/13_PENDENTES_2022/OSMMQEQ10F2.xlsx", "OSM.MQ/EQ-10F2", [(36, "1", "a", "1", "1")])
    df = cells_df(spark, cells).unionByName(spark.createDataFrame(
        [(LAND + "OSMMQEQ11F2.xlsx", None, None, None, None, None, "BadZipFile")],
        "path string, sheet string, cell_row int, cell_col string, value string, kind string, error string"))
    orders = {r["formulario"]: r for r in forms.extract_landing_orders(df).collect()}
    assert sorted(orders) == ["OSM.MQ/EQ-1F2", "OSM.MQ/EQ-2F2", "OSM.MQ/EQ-3F2", "OSM.MQ/EQ-5F2"]
    assert orders["OSM.MQ/EQ-1F2"]["qtd"] == Decimal("2") and orders["OSM.MQ/EQ-1F2"]["mes"] == "JANEIRO"
    two = orders["OSM.MQ/EQ-2F2"]
    assert two["pecas_equipamentos_necessarios"] == "eixo | ITEM LINHA 37" and two["qtd"] is None
    assert two["valor_total"] == Decimal("26")
    reasons = {r["path"].split("/")[-1]: (r["reason"], r["row"]) for r in forms.reject_invalid_forms(df).collect()}
    assert reasons == {
        "OSMMQEQ4F2.xlsx": ("PRODUTO_DIVERGENTE", 36),
        "OSMMQEQ6F2.xlsx": ("NUMERO_INVALIDO", 36),
        "OSMMQEQ7F2.xlsx": ("SEM_CODIGO_H2", None),
        "OSMMQEQ8F2.xlsx": ("SEM_ABA_OSM", None),
        "OSMMQEQ9F2.xlsx": ("SEM_ITEM", None),
        "OSMMQEQ11F2.xlsx": ("LEITURA", None),
    }
    headers = forms.extract_form_headers(df)
    items = forms.extract_form_items(df)
    audit = {(r["formulario"], r["row"], r["rule"]) for r in forms.audit_form_items(headers, items).collect()}
    assert ("OSM.MQ/EQ-9F2", 37, "PRECO_SEM_TOTAL") in audit
    assert ("OSM.MQ/EQ-9F2", None, "SEM_ITEM") in audit
    assert ("OSM.MQ/EQ-4F2", 36, "PRODUTO_DIVERGENTE") in audit
    assert not any(r[0] == "OSM.MQ/EQ-9F2" and r[1] == 36 for r in audit)  # a text label alone is ignored


def test_scan_and_duplicates(spark):
    zip_bytes = bytearray(b"PK\x03\x04rest")
    rows = [
        (LAND + "OSMMQEQ007F2.xlsx", zip_bytes), (LAND + "sub/OSMMQEQ7F2 (2).XLSM", zip_bytes),
        (LAND + "~$a.xlsx", zip_bytes), (LAND + "b.xlsx", bytearray(b"nozip")),
        ("datalake/00_landing/02_FEVEREIRO_2022/osmmqeq007f2.xlsx", zip_bytes), (LAND + "x.pdf", zip_bytes),
    ]
    files = spark.createDataFrame([(p, None, len(c), c) for p, c in rows],
                                  "path string, modification_time timestamp, length bigint, content binary")
    scan = forms.scan_lake_files(files)
    cls = {r["name"]: (r["file_class"], r["extension"], r["month"]) for r in scan.collect()}
    assert cls["~$a.xlsx"][0] == "temporary" and cls["b.xlsx"][0] == "invalid"
    assert cls["OSMMQEQ7F2 (2).XLSM"] == ("valid", "xlsm", 1) and "x.pdf" not in cls
    codes = forms.duplicate_file_codes(scan).collect()
    assert [(r["code"], r["files"]) for r in codes] == [("OSMMQEQ7F2", 3)]
    names = forms.duplicate_file_names(scan).collect()
    assert [(r["name_folded"], r["files"]) for r in names] == [("osmmqeq007f2.xlsx", 2)]
    inv = {r["folder"]: (r["total_valid"], r["temporary"], r["invalid"]) for r in forms.landing_inventory(scan).collect()}
    assert inv["01_JANEIRO_2022"] == (2, 1, 1) and inv[None] == (3, 1, 1)
