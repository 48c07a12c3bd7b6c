import tempfile

from formlake import layout
from formlake.operators import forms, quality, reconcile
from formlake.plans import checks
from formlake.plans.checks import candidate_header_ok
from tests.conftest import cells_df
from tests.test_forms import LAND, form

P = layout.CLASSIFIED_PATH
S = layout.CLASSIFIED_SHEET


def sheet_cells(rows):
    cells = [(P, S, 1, chr(65 + i), name, "text") for i, name in enumerate(layout.CLASSIFIED_HEADER)]
    for n, values in enumerate(rows, start=2):
        for i, v in enumerate(values):
            if v is not None:
                cells.append((P, S, n, chr(65 + i), v))
    return cells


def sheet_row(key, setor="geral", prestador="EQUIPE", qtd="2", total="21"):
    # The same header values the test forms carry, plus the added sector.
    return ["JANEIRO", key, prestador, "MANUTENÇÃO", None, None, "EIXO 1", setor, None, None,
            "eixo", qtd, "10.5", total]


def test_sector_classification_findings(spark):
    cells = []
    for k in (1, 2, 3, 4):
        cells += form(LAND + f"OSMMQEQ{k}F2.xlsx", f"OSM.MQ/EQ-{k}F2", [(36, "2", "eixo", "10.50", "21")])
    rows = [
        sheet_row("OSM.MQ/EQ-1F2", qtd="2.0"),                     # numbers compare by value: equal
        sheet_row("OSM.MQ/EQ-2F2", prestador="Equipe"),            # edited text: case matters
        sheet_row("OSM.MQ/EQ-3F2", setor="padaria"),                # sector outside the domain
        sheet_row("OSM.MQ/EQ-9F2"), sheet_row("OSM.MQ/EQ-9F2"),     # key with no form, repeated
    ]
    df = cells_df(spark, cells + sheet_cells(rows))
    found = reconcile.validate_sector_classification(
        forms.extract_landing_orders(df), quality.classified_records(df), candidate_header_ok(df)
    ).collect()
    got = {(r["rule"], r["formulario"], r["field"]) for r in found}
    assert got == {
        ("CAMPO_MODIFICADO", "OSM.MQ/EQ-2F2", "prestador solicitado"),
        ("SETOR_INVALIDO", "OSM.MQ/EQ-3F2", "setor"),
        ("SEM_CLASSIFICACAO", "OSM.MQ/EQ-4F2", None),
        ("SEM_CORRESPONDENCIA", "OSM.MQ/EQ-9F2", None),
        ("FORMULARIO_REPETIDO", "OSM.MQ/EQ-9F2", None),
    }
    edited = [r for r in found if r["rule"] == "CAMPO_MODIFICADO"][0]
    assert (edited["expected"], edited["actual"]) == ("EQUIPE", "Equipe")


def test_tolerant_diff_ignores_case_and_spacing(spark):
    cells = []
    for k in (1, 2, 3):
        cells += form(LAND + f"OSMMQEQ{k}F2.xlsx", f"OSM.MQ/EQ-{k}F2", [(36, "2", "eixo", "10.50", "21")])
    rows = [
        sheet_row(" OSM.MQ/EQ-1F2 ", prestador="  equipe "),    # case and spacing only: equal
        sheet_row("OSM.MQ/EQ-2F2", total="21,004"),             # within half a cent, comma decimal
        sheet_row("OSM.MQ/EQ-3F2", total="21.01"),              # off by a cent
    ]
    df = cells_df(spark, cells + sheet_cells(rows))
    found = reconcile.diff_tolerant(forms.extract_landing_orders(df), quality.classified_records(df)).collect()
    assert [(r["formulario"], r["field"], r["actual"]) for r in found] == [("OSM.MQ/EQ-3F2", "valor total", "21.01")]


def test_the_number_zero_in_a_form_counts_as_empty(spark):
    cells = form(LAND + "OSMMQEQ1F2.xlsx", "OSM.MQ/EQ-1F2", [(36, "2", "eixo", "10.50", "21")])
    cells += [(LAND + "OSMMQEQ1F2.xlsx", "OSM", 26, "A", "0", "number"), (LAND + "OSMMQEQ1F2.xlsx", "OSM", 19, "H", "0", "text")]
    df = cells_df(spark, cells + sheet_cells([sheet_row("OSM.MQ/EQ-1F2")]))
    orders = forms.accepted_orders(forms.judge_forms(forms.form_rows(df)), "zeros")
    found = reconcile.diff_tolerant(orders, quality.classified_records(df)).collect()
    assert [(r["field"], r["expected"]) for r in found] == [("local", "0")]


def test_the_register_holds_every_finding_and_the_gate_counts_them(spark):
    root = tempfile.mkdtemp(prefix="register-")
    cells = form(LAND + "OSMMQEQ1F2.xlsx", "OSM.MQ/EQ-1F2", [(36, "2", "eixo", "10.50", "21")])
    cells += form(LAND + "sem nome.xlsx", "OSM.MQ/EQ-2F2", [(36, "2", "eixo", "10.50", "22"), (37, None, None, "5", None)])
    rows = [sheet_row("OSM.MQ/EQ-1F2", setor="padaria"), sheet_row("OSM.MQ/EQ-5F2", qtd=None), sheet_row("OSM.MQ/EQ-6F2"), sheet_row("OSM.MQ/EQ-6F2"), sheet_row("chave")]
    cells_df(spark, cells + sheet_cells(rows)).write.parquet(f"{root}/workbook_cells.parquet")
    found = checks.findings_register(spark, root).collect()
    assert {(r["stage"], r["check_name"], r["rule"], r["source"].split("/")[-1], r["formulario"], r["row_number"]) for r in found if r["stage"] != "AB03"} == {
        ("AB01", "reject_invalid_forms", "PRODUTO_DIVERGENTE", "sem nome.xlsx", None, 36),
        ("AB02", "audit_form_items", "PRODUTO_DIVERGENTE", "sem nome.xlsx", "OSM.MQ/EQ-2F2", 36),
        ("AB02", "audit_form_items", "PRECO_SEM_TOTAL", "sem nome.xlsx", "OSM.MQ/EQ-2F2", 37),
        ("AB02", "check_filename_code", "SEM_CODIGO_NOME", "sem nome.xlsx", None, None),
        ("AB04", "check_domains", "FORA_DO_DOMINIO", "classificacao_setor_os_2022.xlsx", None, 2),
        ("AB04", "check_paired_nulls", "QTD_PRECO_PARCIAL", "classificacao_setor_os_2022.xlsx", "OSM.MQ/EQ-5F2", 3),
        ("AB04", "duplicate_keys", "FORMULARIO_REPETIDO", "classificacao_setor_os_2022.xlsx", "OSM.MQ/EQ-6F2", None),
        ("AB04", "check_key_format", "CHAVE_INVALIDA", "classificacao_setor_os_2022.xlsx", "chave", 6),
    }
    assert sum(r["stage"] == "AB03" for r in found) == checks.validate_sector_classification(spark, root).count()
    gate = {r["check"]: (r["findings"], r["verdict"]) for r in checks.collect_findings_gate(spark, root).collect()}
    assert gate == {**{c: (1, None) for c in quality.SILVER_CHECKS}, "check_line_totals": (0, None), "ALL": (4, "REPROVADO")}


def test_domains_report_months_in_strict_mode_only(spark):
    rows = [["janeiro", *sheet_row("OSM.MQ/EQ-1F2", setor="Geral")[1:]]]
    found = quality.check_domains(quality.classified_records(cells_df(spark, sheet_cells(rows)))).collect()
    assert {(r["field"], r["mode"], r["value"]) for r in found} == {("mes", "strict", "janeiro"), ("setor", "strict", "Geral")}
