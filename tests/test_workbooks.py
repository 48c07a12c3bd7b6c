import io
import zipfile

from decimal import Decimal

from formlake.operators.forms import form_outcomes
from formlake.sources.workbooks import decode_workbook, read_forms, read_workbook_cells

WB = """<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="OSM" sheetId="1" r:id="rId1"/></sheets></workbook>"""
RELS = """<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>"""
SHARED = """<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>OSM.MQ/EQ-7F2</t></si><si><r><t>ei</t></r><r><t>xo</t></r></si></sst>"""
SHEET = """<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="2"><c r="H2" t="s"><v>0</v></c></row>
<row r="36"><c r="A36"><v>2.0</v></c><c r="B36" t="s"><v>1</v></c><c r="H36"><v>10.5</v></c>
<c r="J36"><f>A36*H36</f><v>21</v></c><c r="K36" s="3"/><c r="L36" t="inlineStr"><is><t>nota</t></is></c></row>
</sheetData></worksheet>"""


def workbook_bytes(sheet: str = SHEET, tab: str = "OSM") -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", WB.replace("OSM", tab))
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/sharedStrings.xml", SHARED)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()


def test_decode_reads_cached_values():
    rows = {(r[2], r[3]): (r[4], r[5]) for r in decode_workbook("f.xlsx", workbook_bytes())}
    assert rows[(2, "H")] == ("OSM.MQ/EQ-7F2", "text")
    assert rows[(36, "A")] == ("2", "number") and rows[(36, "H")] == ("10.5", "number")
    assert rows[(36, "J")] == ("21", "number")  # the cached value, not the formula
    assert rows[(36, "B")] == ("eixo", "text") and rows[(36, "K")] == (None, "empty")
    assert rows[(36, "L")] == ("nota", "text")


def test_unreadable_file_becomes_error_row():
    out = decode_workbook("bad.xlsx", b"PK\x03\x04 not really a zip")
    assert len(out) == 1 and out[0][6].startswith("BadZipFile")


def test_job_decodes_landing_files(spark):
    files = spark.createDataFrame(
        [("datalake/00_landing/01_JANEIRO_2022/a.xlsx", None, 0, bytearray(workbook_bytes())),
         ("datalake/00_landing/01_JANEIRO_2022/~$a.xlsx", None, 0, bytearray(b"x")),
         ("datalake/00_landing/01_JANEIRO_2022/b.xlsx", None, 0, bytearray(b"nozip"))],
        "path string, modification_time timestamp, length bigint, content binary")
    cells = read_workbook_cells(files).collect()
    assert len([c for c in cells if c["path"].endswith("/a.xlsx")]) == 7
    errors = [c for c in cells if c["error"]]
    assert [c["path"].split("/")[-1] for c in errors] == ["b.xlsx"]


def test_every_form_file_has_one_outcome(spark):
    stored = "<f>A36*H36</f><v>21</v>"
    files = {
        "good.xlsx": workbook_bytes(),
        "UPPER.XLSM": workbook_bytes(SHEET.replace("10.5<", "10.50000<")),
        "uncalculated.xlsx": workbook_bytes(SHEET.replace(stored, "<f>A36*H36</f>")),
        "error.xlsx": workbook_bytes(SHEET.replace(f"<c r=\"J36\">{stored}", "<c r=\"J36\" t=\"e\"><v>#VALUE!</v>")),
        "product.xlsx": workbook_bytes(SHEET.replace("<v>21</v>", "<v>21.01</v>")),
        "no_code.xlsx": workbook_bytes(SHEET.replace("H2", "G2")),
        "other_tab.xlsx": workbook_bytes(tab="Plan1"),
        "cut.xlsx": workbook_bytes()[:300],
        "empty.xlsx": b"",
        "~$lock.xlsx": b"",
        "photo.jpg": b"x",
    }
    rows = [(f"datalake/00_landing/02_FEVEREIRO_2022/{name}", bytearray(content)) for name, content in files.items()]
    rows += [("datalake/00_landing/13_PENDENTES_2022/a.xlsx", bytearray(workbook_bytes()))]
    got = {r["path"].split("/")[-1]: r for r in form_outcomes(read_forms(spark.createDataFrame(rows, "path string, content binary"))).collect()}
    assert {name: (r["reason"], r["item_row"]) for name, r in got.items()} == {
        "good.xlsx": (None, None), "UPPER.XLSM": (None, None), "uncalculated.xlsx": ("SEM_ITEM", None), "error.xlsx": ("NUMERO_INVALIDO", 36),
        "product.xlsx": ("PRODUTO_DIVERGENTE", 36), "no_code.xlsx": ("SEM_CODIGO_H2", None), "other_tab.xlsx": ("SEM_ABA_OSM", None),
        "cut.xlsx": ("LEITURA", None), "empty.xlsx": ("LEITURA", None),
    }
    good = got["good.xlsx"]
    assert (good["mes"], good["formulario"], good["pecas_equipamentos_necessarios"]) == ("FEVEREIRO", "OSM.MQ/EQ-7F2", "eixo")
    assert (good["qtd"], good["valor_unit"], good["valor_total"]) == (Decimal(2), Decimal("10.5"), Decimal(21))
    assert got["product.xlsx"]["mes"] is None and got["product.xlsx"]["valor_total"] is None
