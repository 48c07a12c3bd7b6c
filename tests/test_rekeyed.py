import pytest

from formlake.operators.reconcile import match_rekeyed_records

COLUMNS = "formulario_os string, mes string, area_equipamento string, descricao_servico_realizado string, valor_total_brl decimal(18,2)"

# Each case: earlier (key, value), current (key, value), expected links as
# (row of the earlier record, current key, evidence). All rows are made up.
CASES = {
    "equal values before larger ones": (
        [("A", 100), ("B", 50)], [("C", 50)], [(2, "C", "ASSINATURA_E_VALOR")]),
    "split under one key that is kept": (
        [("A", 175), ("A", 107)], [("A", 282)], [(1, "A", "ASSINATURA_E_SOMA"), (2, "A", "ASSINATURA_E_SOMA")]),
    "split under one key that is gone": (
        [("A", 30), ("A", 20), ("B", 7)], [("C", 50), ("D", 7)],
        [(1, "C", "ASSINATURA_E_SOMA"), (2, "C", "ASSINATURA_E_SOMA"), (3, "D", "ASSINATURA_E_VALOR")]),
    "split over the order's key and another": (
        [("A", 3700), ("X", 3700), ("B", 9)], [("A", 7400), ("B", 9)], [(1, "A", "ASSINATURA_E_SOMA"), (2, "A", "ASSINATURA_E_SOMA")]),
    "one key for two orders of equal value": (
        [("A", 10), ("A", 10)], [("A", 10), ("B", 10)], [(2, "B", "ASSINATURA_E_VALOR")]),
    "more earlier records than orders": (
        [("A", 5), (None, 4), ("B", 3)], [("C", 90)], [(1, "C", "ASSINATURA"), (2, "C", "ASSINATURA"), (3, "C", "ASSINATURA")]),
    "more orders than earlier records": (
        [("A", 5)], [("B", 90), ("C", 80)], [(1, "B", "ASSINATURA"), (1, "C", "ASSINATURA")]),
    "only the value changed": ([("A", 5)], [("A", 6)], []),
    "split and changed": ([("A", 5), ("A", 6), ("X", 7)], [("A", 90)], [(1, "A", "ASSINATURA"), (2, "A", "ASSINATURA"), (3, "A", "ASSINATURA")]),
}


@pytest.fixture(scope="module")
def links(spark):
    """The links of all cases, each with equipment and keys of its own."""
    old, new = [], []
    for number, (earlier, current, _) in enumerate(CASES.values()):
        for row, (key, value) in enumerate(earlier, 1):
            old.append((number * 100 + row, key and f"{number}{key}", "MAIO", f"FORNO {number}", "Troca", value))
        new += [(f"{number}{key}", "MAIO", f"FORNO {number}", "Troca", value) for key, value in current]
    earlier = spark.createDataFrame(old, "linha bigint, " + COLUMNS.replace("decimal(18,2)", "int"))
    current = spark.createDataFrame(new, COLUMNS.replace("decimal(18,2)", "int"))
    money = "cast(valor_total_brl as decimal(18,2)) valor_total_brl"
    rest = ["formulario_os", "mes", "area_equipamento", "descricao_servico_realizado", money]
    return match_rekeyed_records(earlier.selectExpr("linha", *rest), current.selectExpr(*rest)).collect()


@pytest.mark.parametrize("number, case", list(enumerate(CASES)))
def test_links(links, number, case):
    got = sorted((r.linha % 100, r.formulario_revisao[1:], r.evidencia) for r in links if r.linha // 100 == number)
    assert got == CASES[case][2]
