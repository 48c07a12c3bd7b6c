from decimal import Decimal

from formlake import layout
from formlake.operators import quality, silver, warehouse
from tests.conftest import cells_df

P = layout.CLASSIFIED_PATH
S = layout.CLASSIFIED_SHEET


def classified(spark, rows, header=layout.CLASSIFIED_HEADER):
    cells = [(P, S, 1, chr(65 + i), name, "text") for i, name in enumerate(header)]
    for n, values in enumerate(rows, start=2):
        for i, v in enumerate(values):
            if v is not None:
                cells.append((P, S, n, chr(65 + i), v))
    return cells_df(spark, cells)


def row(key, mes="JANEIRO", setor="geral", qtd="2", unit="10.50", total="21", tipo="MANUTENÇÃO", label="EIXO 1"):
    return [mes, key, "EQUIPE", tipo, "12", "defeito", label, setor, "F2", "servico", "peca", qtd, unit, total]


def test_silver_keeps_valid_rows_and_quarantines_the_rest(spark):
    rows = [
        row("OSM.MQ/EQ-1F2"),
        row(" osm.mq/eq-2f2 ", setor="pão de queijo"),          # lower case key passes, trimmed
        row("OSM.MQ/EQ-3F2", setor="Geral"),                     # sector must be exact
        row("OSM.MQ/EQ-4F2", total="1.005", qtd=None, unit=None),  # money never rounded
        row("OSM.MQ/EQ-5F2", qtd="2", unit=None),                # quantity without price
        row("OSM.MQ/EQ-6F2", qtd="0.125", unit="1.00", total="0.13"),  # passes Silver
        row("OSM.MQ/EQ-7F2"), row("OSM.MQ/EQ-7F2"),              # repeated key: both out
        row("OSM.MQ/EQ-8F2", qtd="1", unit="10", total="10.01"),  # off by 0.01
        row("OSM.MQ/EQ-9F2", mes="janeiro"),
        row("OSM.MQ/EQ-10F2", total="10,50", qtd=None, unit=None),
        row("OSM.MQ/EQ-11F2", qtd=None, unit=None, total="99.90"),
    ]
    cells = classified(spark, rows)
    cand = silver.typed_candidates(silver.classified_rows(cells))
    good = {r["formulario_os"]: r for r in silver.silver_from_candidates(cand).collect()}
    assert sorted(good) == ["OSM.MQ/EQ-11F2", "OSM.MQ/EQ-1F2", "OSM.MQ/EQ-6F2", "osm.mq/eq-2f2"]
    assert good["OSM.MQ/EQ-1F2"]["qtd"] == Decimal("2.000")
    assert good["OSM.MQ/EQ-1F2"]["mes_numero"] == 1 and good["OSM.MQ/EQ-1F2"]["ano"] == 2022
    assert good["OSM.MQ/EQ-11F2"]["qtd"] is None
    rules = {r["formulario_os"]: r["rule"] for r in silver.quarantine_from_candidates(cand).collect()}
    assert rules["OSM.MQ/EQ-3F2"] == "SETOR_INVALIDO"
    assert rules["OSM.MQ/EQ-4F2"] == "VALOR_TOTAL_INVALIDO"
    assert rules["OSM.MQ/EQ-5F2"] == "QTD_PRECO_PARCIAL"
    assert rules["OSM.MQ/EQ-7F2"] == "FORMULARIO_DUPLICADO"
    assert rules["OSM.MQ/EQ-8F2"] == "PRODUTO_DIVERGENTE"
    assert rules["OSM.MQ/EQ-9F2"] == "MES_INVALIDO"
    assert rules["OSM.MQ/EQ-10F2"] == "VALOR_TOTAL_INVALIDO"


def test_wrong_header_gives_no_rows(spark):
    header = list(layout.CLASSIFIED_HEADER)
    header[0] = "Mês"
    cells = classified(spark, [row("OSM.MQ/EQ-1F2")], header=tuple(header))
    assert silver.build_silver(cells).count() == 0
    findings = {r["rule"] for r in quality.check_sheet_header(cells).collect()}
    assert findings == {"HEADER_ORDER"}


def test_line_totals_load_mode_is_stricter(spark):
    cells = classified(spark, [row("OSM.MQ/EQ-6F2", qtd="0.125", unit="1.00", total="0.13")])
    found = quality.check_line_totals(silver.build_silver(cells)).collect()
    assert [(r["mode"], r["product"]) for r in found] == [("load", Decimal("0.12500"))]


def test_star_round_trip_is_identity(spark):
    rows = [row(f"OSM.MQ/EQ-{i}F2", label=f"L{i % 3}", setor=layout.SECTORS[i % 3]) for i in range(1, 30)]
    s = silver.build_silver(classified(spark, rows))
    star = warehouse.build_star(s)
    joined = warehouse.analytic_orders(star)
    direct = warehouse.resolvable_orders(s)
    assert joined.exceptAll(direct).count() == 0 and direct.exceptAll(joined).count() == 0
    dims = warehouse.build_label_dimensions(s).filter("dimension = 'area_equipamento'").orderBy("label_key").collect()
    assert [(d["label_key"], d["label"]) for d in dims] == [(1, "L0"), (2, "L1"), (3, "L2")]
