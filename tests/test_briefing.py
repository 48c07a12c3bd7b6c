from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from formlake import layout
from formlake.operators import briefing, kpis, silver, warehouse
from tests.test_silver import classified, row

TAGS = "formulario_os string, tag_kind string, tag string, tagged_at timestamp"


@pytest.fixture(scope="module")
def tables(spark):
    """Silver, all orders, maintenance orders, and these with cases and natures."""
    rows = [
        row("OSM.MQ/EQ-1F2", total="100", qtd=None, unit=None, label="GONDULA"),
        row("OSM.MQ/EQ-2F2", total="50", qtd=None, unit=None, label="GONDULA", mes="FEVEREIRO"),
        row("OSM.MQ/EQ-3F2", total="7", qtd=None, unit=None, label="Gôndola"),
        row("OSM.MQ/EQ-4F2", total="7", qtd=None, unit=None, label="FORNO 01", setor="pão de queijo"),
        row("OSM.MQ/EQ-5F2", total="5", qtd=None, unit=None, label="FORNO 02", setor="pão de queijo"),
        row("OSM.MQ/EQ-6F2", total="3", qtd=None, unit=None, label="forno  01", setor="pão de queijo"),
    ]
    tags = spark.createDataFrame(
        [("OSM.MQ/EQ-1F2", "natureza", layout.NATURES[0], None), ("OSM.MQ/EQ-6F2", "caso", layout.CASES[0], None)], TAGS
    )
    s = silver.build_silver(classified(spark, rows)).cache()
    orders = warehouse.resolvable_orders(s)
    maint = kpis.maintenance_orders(orders)
    return s, orders, maint, kpis.tag_cases(maint, tags), kpis.tag_nature(maint, tags)


def test_report_lines_are_in_reading_order(tables):
    _, orders, _, cases, natures = tables
    lines = sorted(briefing.annual_report(orders, cases, natures).collect())
    months = [(r.posicao, r.grupo, r.os, r.valor_brl) for r in lines if r.relatorio == "MES"]
    assert months == [(1, "JANEIRO", 5, Decimal(122)), (2, "FEVEREIRO", 1, Decimal(50))]
    sectors = [(r.posicao, r.grupo, r.os, r.valor_brl) for r in lines if r.relatorio == "NATUREZA_SETOR"]
    assert sectors == [(1, "geral", 3, Decimal(157)), (2, "pão de queijo", 3, Decimal(15)), (3, layout.ALL_SECTORS, 6, Decimal(172))]
    assert {sum(r.os for r in lines if r.relatorio == name) for name in ("TIPO_SETOR", "CASO", "NATUREZA")} == {6}


def test_priority_orders_have_all_their_reasons(tables):
    _, _, maint, cases, natures = tables
    found = {r.formulario_os: r for r in briefing.priority_cases(maint, cases, natures, top=2).collect()}
    assert {key: r.motivos for key, r in found.items()} == {
        "OSM.MQ/EQ-1F2": ["MAIOR_VALOR", "CORRETIVA_CONFIRMADA"],
        "OSM.MQ/EQ-2F2": ["MAIOR_VALOR"],
        "OSM.MQ/EQ-6F2": ["CASO_DOCUMENTADO"],
    }
    first = found["OSM.MQ/EQ-1F2"]
    assert (first.os_rotulo, first.valor_rotulo, first.meses_rotulo) == (2, Decimal(150), 2)


def test_labels_alike_but_for_one_character_are_proposed(spark, tables):
    none = spark.createDataFrame([], "setor string, rotulo_original string")
    found = sorted(tuple(r) for r in briefing.propose_label_aliases(tables[0], none).collect())
    assert found == [
        ("geral", "Gôndola", "GONDULA", 1, 2, False),
        ("pão de queijo", "forno  01", "FORNO 01", 1, 1, True),
    ]
    decided = spark.createDataFrame([("geral", "Gôndola")], none.schema)
    assert [r.setor for r in briefing.propose_label_aliases(tables[0], decided).collect()] == ["pão de queijo"]


def test_views_are_published_only_if_totals_agree(spark, tables):
    s, orders, *_ = tables
    views = {"vw_test_orders": (orders, F.count("*"), F.sum("valor_total_brl"))}
    refused = briefing.publish_views(views, s, orders.limit(2)).collect()
    assert [tuple(r) for r in refused] == [("vw_test_orders", 6, 6, Decimal("172.00"), False)]
    assert not spark.catalog.tableExists("vw_test_orders")
    assert briefing.publish_views(views, s, orders).first().publicada
    assert spark.table("vw_test_orders").count() == 6
