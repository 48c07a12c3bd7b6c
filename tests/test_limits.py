"""Large numbers, large files, empty tables and gates that must hold."""

import io
import zipfile

import pytest

from formlake.operators import quality
from formlake.operators.forms import extract_landing_orders, landing_inventory, scan_lake_files
from formlake.operators.warehouse import time_dimension
from formlake.session import scratch_folder
from formlake.sources.workbooks import decode_workbook
from formlake.streaming import landing_stream
from tests.conftest import cells_df
from tests.test_forms import LAND, form
from tests.test_workbooks import RELS, WB

SILVER = "formulario_os string, setor string, mes string, valor_total_brl decimal(18,2)"


def test_item_numbers_keep_their_digits(spark):
    cells = form(LAND + "OSMMQEQ1F2.xlsx", "OSM.MQ/EQ-1F2", [(36, "0.3333333333333333", "a", "3000000", "1000000")])
    cells += form(LAND + "OSMMQEQ2F2.xlsx", "OSM.MQ/EQ-2F2", [(36, "1", "b", "1000000000000000", "1000000000000000")])
    assert extract_landing_orders(cells_df(spark, cells)).count() == 2


def test_a_large_sheet_is_decoded_whole():
    rows = "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c></row>' for i in range(1, 120_001))
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", WB)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{rows}</sheetData></worksheet>')
    cells = decode_workbook("a.xlsx", content.getvalue())
    assert len(cells) == 120_000 and cells[-1] == ("a.xlsx", "OSM", 120_000, "A", "120000", "number", None)


def test_stream_reads_a_folder_of_part_files(spark):
    cells = []
    for i in range(4):
        cells += form(LAND + f"OSMMQEQ{i}F2.xlsx", f"OSM.MQ/EQ-{i}F2", [(36, "2", "eixo", "10.50", "21")])
    source, out = scratch_folder(spark, "stream-source"), scratch_folder(spark, "stream-out")
    table = cells_df(spark, cells)
    table.repartition(3).write.parquet(f"{source}/workbook_cells.parquet")
    landing_stream.start(spark, source, f"{out}/orders", f"{out}/checkpoint").awaitTermination()
    got = sorted(map(tuple, landing_stream.current_orders(spark, f"{out}/orders").collect()))
    assert got == sorted(map(tuple, extract_landing_orders(table).collect())) and len(got) == 4


def test_totals_of_empty_tables(spark):
    total = quality.silver_summary(spark.createDataFrame([], SILVER)).collect()
    assert [tuple(r) for r in total] == [("total", None, 0, 0, None)]
    files = spark.createDataFrame([], "path string, modification_time timestamp, length bigint, content binary")
    inventory = landing_inventory(scan_lake_files(files)).collect()
    assert [(r.folder, r.total_valid) for r in inventory] == [(None, 0)]


def test_a_failed_gate_stops_the_run(spark):
    rows = spark.createDataFrame([("a", "s", "m", None), ("a", "s", "m", None)], SILVER)
    report = quality.control_totals(rows)
    assert report.first().passed is False
    with pytest.raises(Exception, match="control totals failed"):
        quality.assert_gate(report).collect()
    assert quality.assert_gate(quality.control_totals(rows.limit(1))).first().passed is True


def test_a_month_with_two_names_is_no_dimension(spark):
    silver = spark.createDataFrame([(2022, 1, "JANEIRO"), (2022, 1, "JAN")], "ano smallint, mes_numero tinyint, mes string")
    with pytest.raises(Exception, match="two names"):
        time_dimension(silver).collect()
