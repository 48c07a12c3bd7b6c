from decimal import Decimal

from formlake import layout
from formlake.operators import forms
from formlake.operators.legacy_gap import explain_legacy_gap
from tests.conftest import cells_df
from tests.test_forms import LAND, form

FEBRUARY = "datalake/00_landing/02_FEVEREIRO_2022/"


def legacy_cells(rows):
    table = [["Mês", " FORMULÁRIO ", "Tipo", "Valor Total"], *rows]
    return [
        (layout.LEGACY_PATH, layout.LEGACY_SHEET, n, "ABCD"[i], value)
        for n, values in enumerate(table, start=1) for i, value in enumerate(values) if value is not None
    ]


def test_each_key_says_how_both_sides_stand(spark):
    cells = []
    for k in (1, 2, 3, 4, 5):
        cells += form(LAND + f"OSMMQEQ{k}F2.xlsx", f"OSM.MQ/EQ-{k}F2", [(36, "2", "eixo", "10.50", "21")])
    cells += form(LAND + "OSMMQEQ6F2.xlsx", "OSM.MQ/EQ-6F2", [(36, "2", "eixo", "10.50", "99")])
    cells += form(FEBRUARY + "OSMMQEQ7F2.xlsx", "OSM.MQ/EQ-7F2", [(36, "1", "eixo", "1", "1")])
    cells += form(FEBRUARY + "sem codigo.xlsx", "?", [(36, "1", "eixo", "1", "1")])
    cells += legacy_cells([
        [" janeiro ", "osm.mq/eq-1f2 ", None, "21,004"],
        ["JANEIRO", "OSM.MQ/EQ-2F2", None, "22"],
        ["JANEIRO", "OSM.MQ/EQ-3F2", None, "20"], ["JANEIRO", "OSM.MQ/EQ-3F2", None, "1"],
        ["JANEIRO", "OSM.MQ/EQ-4F2", None, "a pagar"],
        ["JANEIRO", "OSM.MQ/EQ-6F2", None, "21"],
        ["JANEIRO", "OSM.MQ/EQ-7F2", None, "1"],
        [None, "OSM.MQ/EQ-07F2", None, None],
        ["FEVEREIRO", " ", None, "3"],
        [" ", None, None, ""],
    ])
    df = cells_df(spark, cells)
    rows = explain_legacy_gap(forms.legacy_rows(df), forms.judge_forms(forms.form_rows(df))).collect()

    def money(value):
        return None if value is None else Decimal(value)

    key = "OSM.MQ/EQ-{}F2".format
    assert {tuple(r) for r in rows} == {
        ("JANEIRO", key(1), 1, 1, 0, money("21.004"), money("21"), "IGUAL"),
        ("JANEIRO", key(2), 1, 1, 0, money("22"), money("21"), "VALOR_DIVERGENTE"),
        ("JANEIRO", key(3), 2, 1, 0, money("21"), money("21"), "REPETIDO"),
        ("JANEIRO", key(4), 1, 1, 0, None, money("21"), "VALOR_DIVERGENTE"),
        ("JANEIRO", key(5), 0, 1, 0, None, money("21"), "SO_ORIGEM"),
        ("JANEIRO", key(6), 1, 0, 1, money("21"), None, "REJEITADO"),
        ("JANEIRO", key(7), 1, 0, 0, money("1"), None, "OUTRO_MES"),
        ("FEVEREIRO", key(7), 0, 1, 0, None, money("1"), "OUTRO_MES"),
        (None, "OSM.MQ/EQ-07F2", 1, 0, 0, None, None, "SO_ANUAL"),
        ("FEVEREIRO", None, 1, 0, 1, money("3"), None, "SEM_CHAVE"),
    }


def test_empty_tables_give_no_rows(spark):
    df = cells_df(spark, [])
    assert explain_legacy_gap(forms.legacy_rows(df), forms.judge_forms(forms.form_rows(df))).count() == 0
