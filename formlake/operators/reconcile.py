"""Reconciliations: two layers compared key by key, field by field and in
group totals.

Comparisons are joins on the order key (full outer where a key may be on
one side only) followed by an array of per-field comparisons exploded into
findings, so every difference of every row comes out of one pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake import layout
from formlake.functions.numbers import TOLERANCE, parse_number, percent
from formlake.functions.text import casefold, comparison_text, strip_ws
from formlake.operators.ordering import running_totals
from formlake.operators.silver import SILVER_COLUMNS
from formlake.operators.warehouse import LABEL_DIMENSIONS, Star, silver_from_analytic
from formlake.session import materialize

# Fields shared by the candidate table and the classified sheet: header
# name, candidate column, classified alias, numeric.
SHARED_FIELDS = (
    ("mês", "mes", "mes", False),
    ("formulário", "formulario", "formulario", False),
    ("prestador solicitado", "prestador_solicitado", "prestador", False),
    ("tipo", "tipo", "tipo", False),
    ("número de controle", "numero_controle", "controle", False),
    ("descrição do defeito", "descricao_defeito", "defeito", False),
    ("área/equipamento", "area_equipamento", "equipamento", False),
    ("local", "local", "local", False),
    ("descrição do serviço realizado", "descricao_servico_realizado", "servico", False),
    ("peças e equipamentos necessários", "pecas_equipamentos_necessarios", "pecas", False),
    ("qtd", "qtd", "qtd", True),
    ("valor unit", "valor_unit", "valor_unit", True),
    ("valor total", "valor_total", "valor_total", True),
)


def _text(c: Column) -> Column:
    return c.cast("string")


def decimal_text(c: Column) -> Column:
    """A decimal as plain text without trailing zeros (``21.000000`` -> ``21``)."""
    t = c.cast("decimal(38,10)").cast("string")
    return F.when(c.isNull(), None).otherwise(
        F.regexp_replace(F.regexp_replace(t, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    )


def missing_keys(forms: DataFrame, sheet: DataFrame) -> DataFrame:
    """Keys on one side only; each side's keys are made distinct first."""
    f = forms.select(F.col("formulario")).filter(F.col("formulario").isNotNull()).distinct().withColumn("_f", F.lit(True))
    s = sheet.select(F.col("formulario")).filter(F.col("formulario").isNotNull()).distinct().withColumn("_s", F.lit(True))
    j = f.join(s, "formulario", "full_outer")
    side = F.when(F.col("_s").isNull(), F.lit("forms_only")).when(F.col("_f").isNull(), F.lit("sheet_only"))
    return j.select("formulario", side.alias("side")).filter(F.col("side").isNotNull())


def _pick_last(df: DataFrame, key: str, order: Column) -> DataFrame:
    """One row per key: the row greatest in ``order`` (a bounded max_by)."""
    cols = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.max_by(F.struct(*cols), order).alias("_r")).select(key, "_r.*")


def diff_tolerant(candidate: DataFrame, records: DataFrame) -> DataFrame:
    """Field differences tolerant of case, spacing and half a cent.

    ``candidate`` may name in ``zeros`` the form fields that are the number 0,
    which counts as empty.
    """
    zeros = F.col("zeros") if "zeros" in candidate.columns else F.array()
    exp = _pick_last(candidate, "formulario", F.col("path"))
    act = _pick_last(
        records.select(strip_ws("formulario").alias("formulario"), "row_number",
                       *[F.col(a).alias(f"a_{a}") for _, _, a, _ in SHARED_FIELDS],
                       *[F.col(f"{a}_kind").alias(f"k_{a}") for _, _, a, _ in SHARED_FIELDS]),
        "formulario",
        F.col("row_number"),
    )
    j = exp.join(act, "formulario")
    entries = []
    for header, cand, alias, numeric in SHARED_FIELDS:
        e = F.col(cand)
        a = F.col(f"a_{alias}")
        if numeric:
            ea = decimal_text(e)
            an = parse_number(a)
            both_empty = e.isNull() & (a.isNull() | (strip_ws(a) == ""))
            equal = both_empty | F.coalesce(F.abs(e - an) <= F.lit(TOLERANCE), F.lit(False))
            etext = ea
        else:
            etext = _text(e)
            # The number 0 counts as empty, and equals an expected 0 as well.
            wanted = F.when(F.array_contains(zeros, F.lit(alias)), F.lit("")).otherwise(comparison_text(etext))
            equal = (wanted == comparison_text(a, F.col(f"k_{alias}"))) | (wanted == comparison_text(a))
        entries.append(F.struct(F.lit(header).alias("field"), etext.alias("expected"), a.alias("actual"), equal.alias("eq")))
    return (
        j.select("formulario", F.inline(F.array(*entries)))
        .filter(~F.col("eq"))
        .select("formulario", "field", "expected", "actual")
    )


def validate_sector_classification(candidate: DataFrame, records: DataFrame, header_ok: DataFrame) -> DataFrame:
    """Findings proving the sheet equals the candidate table plus ``setor``.

    ``header_ok`` has one row with ``ok``: the classified header equals the
    candidate header with ``setor`` added once.
    """
    rows = records.filter(~F.col("all_blank")).withColumn("_key", strip_ws("formulario"))
    # Each side becomes one row per key: how often it occurs, and a row to compare if once.
    ours = candidate.groupBy(F.col("formulario").alias("_key")).agg(
        F.count(F.lit(1)).alias("_cn"), F.min_by(F.struct(*[c for _, c, _, _ in SHARED_FIELDS]), "path").alias("_c")
    )
    theirs = rows.groupBy("_key").agg(
        F.count(F.lit(1)).alias("_sn"), F.min("row_number").cast("int").alias("_row"),
        F.min_by(F.struct(*[a for _, _, a, _ in SHARED_FIELDS]), "row_number").alias("_s"),
    )
    both = ours.join(theirs, "_key", "full_outer")

    def finding(found: Column, rule: str, row=None, field=None, expected=None, actual=None) -> Column:
        text = [F.lit(None).cast("string") if v is None else v for v in (field, expected, actual)]
        row = F.lit(None).cast("int") if row is None else row
        return F.when(F.coalesce(found, F.lit(False)), F.struct(
            F.lit(rule).alias("rule"), row.alias("row_number"), *[v.alias(n) for v, n in zip(text, ("field", "expected", "actual"))]
        ))

    row = F.col("_row")
    found = [
        finding(F.col("_sn").isNull(), "SEM_CLASSIFICACAO"),
        finding(F.col("_cn").isNull(), "SEM_CORRESPONDENCIA", row),
        finding(F.col("_cn") > 1, "FORMULARIO_REPETIDO", actual=F.lit("candidato")),
        finding(F.col("_sn") > 1, "FORMULARIO_REPETIDO", row, actual=F.lit("planilha")),
    ]
    once = (F.col("_cn") == 1) & (F.col("_sn") == 1)
    for header_name, cand_col, alias, numeric in SHARED_FIELDS:
        e, a = F.col("_c")[cand_col], F.col("_s")[alias]
        text = decimal_text(e) if numeric else _text(e)
        same = F.coalesce(e == a.try_cast("decimal(38,18)"), F.lit(False)) | (e.isNull() & a.isNull()) if numeric else text.eqNullSafe(a)
        found.append(finding(once & ~same, "CAMPO_MODIFICADO", row, F.lit(header_name), text, a))
    of_keys = both.select(F.col("_key").alias("formulario"), F.inline(F.array_compact(F.array(*found))))

    bad_sector = ~F.coalesce(casefold(strip_ws("setor")).isin(list(layout.SECTORS)), F.lit(False))
    of_rows = rows.filter(bad_sector).select(
        F.col("_key").alias("formulario"), F.lit("SETOR_INVALIDO").alias("rule"), F.col("row_number").cast("int").alias("row_number"),
        F.lit("setor").alias("field"), F.lit(None).cast("string").alias("expected"), F.col("setor").alias("actual"),
    )
    header = header_ok.filter(~F.col("ok")).select(F.lit("CABECALHO_DIVERGENTE").alias("rule"), F.lit(1).alias("row_number"))
    return of_keys.unionByName(of_rows).unionByName(header, allowMissingColumns=True).select(
        "rule", "formulario", "row_number", "field", "expected", "actual"
    )


def group_totals(df: DataFrame, count: Column, value: Column) -> DataFrame:
    """Counts and values by month, sector, type and overall (long form)."""
    tipo = F.coalesce(F.col("tipo"), F.lit("NULL"))
    g = df.select(
        F.col("mes_numero").cast("string").alias("mes_numero"), F.col("setor"), tipo.alias("tipo"),
        count.alias("_c"), value.alias("_v"),
    ).groupingSets([["mes_numero"], ["setor"], ["tipo"], []], "mes_numero", "setor", "tipo").agg(
        F.sum("_c").alias("cnt"), F.sum("_v").cast("decimal(28,2)").alias("val"), F.grouping_id().alias("_gid")
    )
    grouping = (
        F.when(F.col("_gid") == 3, F.lit("mes_numero"))
        .when(F.col("_gid") == 5, F.lit("setor"))
        .when(F.col("_gid") == 6, F.lit("tipo"))
        .otherwise(F.lit("total"))
    )
    gv = F.when(F.col("_gid") == 3, F.col("mes_numero")).when(F.col("_gid") == 5, F.col("setor")).when(F.col("_gid") == 6, F.col("tipo"))
    return g.select(grouping.alias("grouping"), gv.alias("group_value"), "cnt", "val")


def reconcile_group_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    l = group_totals(left, F.lit(1), F.col("valor_total_brl")).withColumnsRenamed({"cnt": "left_count", "val": "left_value"})
    r = group_totals(right, F.col("os_registradas"), F.col("valor_registrado_brl")).withColumnsRenamed(
        {"cnt": "right_count", "val": "right_value"}
    )
    on = (l["grouping"] == r["grouping"]) & l["group_value"].eqNullSafe(r["group_value"])
    j = l.join(r, on, "full_outer")
    zero = F.lit(0).cast("decimal(28,2)")
    out = j.select(
        F.coalesce(l["grouping"], r["grouping"]).alias("grouping"),
        F.coalesce(l["group_value"], r["group_value"]).alias("group_value"),
        F.coalesce(F.col("left_count"), F.lit(0)).cast("bigint").alias("left_count"),
        F.coalesce(F.col("right_count"), F.lit(0)).cast("bigint").alias("right_count"),
        F.coalesce(F.col("left_value"), zero).alias("left_value"),
        F.coalesce(F.col("right_value"), zero).alias("right_value"),
    )
    return out.withColumn(
        "matches", (F.col("left_count") == F.col("right_count")) & (F.col("left_value") == F.col("right_value"))
    )


def tables_equal(intended: DataFrame, written: DataFrame) -> DataFrame:
    """Multiset difference both ways, plus a schema row when types differ."""
    cols = intended.columns
    spark = intended.sparkSession

    def surplus() -> DataFrame:
        # Rows of one side count up, those of the other down: what is left over differs.
        both = intended.withColumn("_side", F.lit(1)).unionAll(written.select(*cols).withColumn("_side", F.lit(-1)))
        left_over = both.groupBy(*cols).agg(F.sum("_side").alias("_side")).filter(F.col("_side") != 0)
        side = F.when(F.col("_side") > 0, F.lit("intended_only")).otherwise(F.lit("written_only"))
        return left_over.select(side.alias("side"), F.abs("_side").cast("bigint").alias("copies"), F.to_json(F.struct(*cols)).alias("row_json"))

    def shape(df: DataFrame) -> list[tuple[str, str]]:
        return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]

    parts = []
    if shape(intended) != shape(written):
        parts.append(spark.createDataFrame(
            [("schema", 1, str(shape(written)))], "side string, copies bigint, row_json string"
        ))
    if [c for c, _ in shape(written)] == cols:
        parts.append(surplus())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_referential_integrity(star: Star, analytic: DataFrame) -> DataFrame:
    """Fact keys without a dimension row, repeated dimension keys, and orders
    that the joined view loses or multiplies."""
    text = F.lit(None).cast("string")
    dims = [("tempo", "mes_chave", star.time.select("mes_chave"))]
    dims += [(name, key, star.dimension(name).select(key)) for name, _, key, _ in LABEL_DIMENSIONS]
    looked_up = star.fact.select("formulario_os", *[key for _, key, _ in dims])
    repeated = []
    for name, key, rows in dims:
        uses = rows.groupBy(key).agg(F.count(F.lit(1)).alias(f"in_{name}"))
        looked_up = looked_up.join(uses, key, "left")
        repeated.append(uses.filter(F.col(f"in_{name}") > 1).select(
            F.lit("CHAVE_REPETIDA").alias("rule"), F.lit(name).alias("dimension"), text.alias("formulario_os"), F.col(key).cast("string").alias("value")
        ))
    orphans = F.array_compact(F.array(*[
        F.when(F.col(f"in_{name}").isNull(), F.struct(F.lit(name).alias("dimension"), F.col(key).cast("string").alias("value")))
        for name, key, _ in dims
    ]))
    counts = star.fact.agg(F.count(F.lit(1)).alias("f"), F.count_distinct("formulario_os").alias("k")).select(
        "f", "k", analytic.agg(F.count(F.lit(1))).scalar().alias("a")
    )
    uneven = counts.filter(~((F.col("f") == F.col("a")) & (F.col("f") == F.col("k")))).select(
        F.lit("CONTAGEM").alias("rule"), text.alias("dimension"), text.alias("formulario_os"), F.concat_ws("/", "f", "a", "k").alias("value")
    )
    found = looked_up.select(F.lit("ORFAO").alias("rule"), "formulario_os", F.inline(orphans))
    return reduce(DataFrame.unionByName, [*repeated, uneven], found.select("rule", "dimension", "formulario_os", "value"))


def check_star_constraints(silver: DataFrame) -> DataFrame:
    entries = [
        F.struct(
            F.lit("NEGATIVO").alias("rule"),
            F.coalesce((F.col("valor_total_brl") < 0) | F.coalesce(F.col("qtd") < 0, F.lit(False)), F.lit(False)).alias("bad"),
            F.when(F.col("valor_total_brl") < 0, F.col("valor_total_brl").cast("string"))
            .otherwise(F.col("qtd").cast("string")).alias("value"),
        ),
        F.struct(
            F.lit("MES_FORA").alias("rule"),
            F.coalesce(~F.col("mes_numero").between(1, 12), F.lit(False)).alias("bad"),
            F.col("mes_numero").cast("string").alias("value"),
        ),
    ]
    for column, width in layout.TEXT_WIDTHS.items():
        length = F.char_length(F.col(column))
        entries.append(F.struct(
            F.lit(f"LARGURA_{column}").alias("rule"),
            F.coalesce(length > width, F.lit(False)).alias("bad"),
            length.cast("string").alias("value"),
        ))
    return silver.select("formulario_os", F.inline(F.array(*entries))).filter(F.col("bad")).select(
        "formulario_os", "rule", "value"
    )


def reconcile_star_with_silver(expected: DataFrame, analytic: DataFrame) -> DataFrame:
    """Differences between Silver and the star mapped back to Silver's columns.

    Each side becomes one row per key, with its number of rows; one join then
    gives the missing and repeated keys and, for keys that both sides have
    once, the fields that differ. Totals by group are compared beside it.
    """
    actual = silver_from_analytic(analytic)
    cols = [c for c in SILVER_COLUMNS if c != "formulario_os"]
    none = F.lit(None).cast("string")

    def by_key(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("formulario_os").agg(F.count(F.lit(1)).alias(f"{side}_rows"), F.first(F.struct(*cols)).alias(side))

    def finding(found: Column, rule: str, side: Column = none, field: Column = none, left: Column = none, right: Column = none) -> Column:
        return F.when(found, F.struct(
            F.lit(rule).alias("rule"), side.alias("side"), field.alias("field"), left.alias("expected"), right.alias("actual")
        ))

    ours, theirs = F.col("silver_rows"), F.col("star_rows")
    found = [
        finding(ours.isNull(), "CHAVE_AUSENTE", F.lit("star")), finding(theirs.isNull(), "CHAVE_AUSENTE", F.lit("silver")),
        finding(ours > 1, "CHAVE_REPETIDA", F.lit("silver")), finding(theirs > 1, "CHAVE_REPETIDA", F.lit("star")),
    ]
    for c in cols:
        left, right = F.col("silver")[c], F.col("star")[c]
        differs = (ours == 1) & (theirs == 1) & ~left.eqNullSafe(right)
        found.append(finding(differs, "CAMPO_DIVERGENTE", none, F.lit(c), left.cast("string"), right.cast("string")))
    of_keys = by_key(expected, "silver").join(by_key(actual, "star"), "formulario_os", "full_outer").select(
        "formulario_os", F.inline(F.array_compact(F.array(*found)))
    ).select("rule", "formulario_os", "side", "field", "expected", "actual")

    def totals(df: DataFrame) -> DataFrame:
        tipo = F.coalesce(F.col("tipo"), F.lit("NULL"))
        return df.select(
            F.col("mes_numero").cast("string").alias("mes_numero"), "setor", tipo.alias("tipo"), "formulario_os", "valor_total_brl"
        ).groupingSets([["mes_numero"], ["setor"], ["tipo"], []], "mes_numero", "setor", "tipo").agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("formulario_os").alias("k"),
            F.sum("valor_total_brl").cast("decimal(28,2)").alias("v"), F.grouping_id().alias("_gid"),
        ).select(
            F.when(F.col("_gid") == 3, F.concat(F.lit("mes_numero="), F.col("mes_numero")))
            .when(F.col("_gid") == 5, F.concat(F.lit("setor="), F.col("setor")))
            .when(F.col("_gid") == 6, F.concat(F.lit("tipo="), F.col("tipo")))
            .otherwise(F.lit("total")).alias("field"),
            F.concat_ws("/", F.col("n").cast("string"), F.col("k").cast("string"), F.col("v").cast("string")).alias("t"),
        )

    te = totals(expected).withColumnRenamed("t", "expected")
    ta = totals(actual).withColumnRenamed("t", "actual")
    tot = te.join(ta, "field", "full_outer").filter(~F.col("expected").eqNullSafe(F.col("actual"))).select(
        F.lit("TOTAL_DIVERGENTE").alias("rule"), F.lit(None).cast("string").alias("formulario_os"), none.alias("side"),
        "field", "expected", "actual",
    )
    return of_keys.unionByName(tot)


# -- versions ---------------------------------------------------------------------

def version_figures(df: DataFrame, key: str, value: str) -> DataFrame:
    """One row of figures: rows, distinct keys, value and per-type figures."""
    aggs = [
        F.count(F.lit(1)).cast("decimal(28,2)").alias("linhas"),
        F.count_distinct(key).cast("decimal(28,2)").alias("formularios_distintos"),
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(28,2)").alias("valor_total"),
    ]
    for t in layout.ORDER_TYPES:
        hit = F.coalesce(F.col("tipo") == F.lit(t), F.lit(False))
        aggs.append(F.count_if(hit).cast("decimal(28,2)").alias(f"linhas_{t}"))
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col(value))), F.lit(0)).cast("decimal(28,2)").alias(f"valor_{t}"))
    return df.agg(*aggs)


def compare_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    o = version_figures(old, "formulario_os", "valor_total_brl")
    n = version_figures(new, "formulario_os", "valor_total_brl")
    names = o.columns
    entries_o = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(c).alias("indicador"), F.col(c).alias("original")) for i, c in enumerate(names)])
    entries_n = F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).alias("revisao")) for i, c in enumerate(names)])
    lo = o.select(F.inline(entries_o))
    ln = n.select(F.inline(entries_n))
    j = lo.join(ln, "i")
    diff = (F.col("revisao") - F.col("original")).cast("decimal(28,2)")
    return j.select(
        "indicador", "original", "revisao", diff.alias("diferenca"),
        F.when(F.col("original") != 0, percent(diff, F.col("original"))).alias("pct"),
    )


BRIDGE_COMPONENTS = ("ADICIONADA", "REMOVIDA", "REVALORIZADA", "CONSOLIDADA", "INALTERADA")


def version_bridge(old: DataFrame, new: DataFrame) -> DataFrame:
    o = old.select(F.coalesce(F.col("formulario_os"), F.lit("SEM_CHAVE")).alias("k"), "valor_total_brl").groupBy("k").agg(
        F.count(F.lit(1)).alias("lo"), F.sum("valor_total_brl").alias("vo")
    )
    n = new.select(F.col("formulario_os").alias("k"), "valor_total_brl").groupBy("k").agg(
        F.count(F.lit(1)).alias("ln"), F.sum("valor_total_brl").alias("vn")
    )
    j = o.join(n, "k", "full_outer")
    comp = (
        F.when(F.col("lo").isNull(), F.lit("ADICIONADA"))
        .when(F.col("ln").isNull(), F.lit("REMOVIDA"))
        .when(F.col("vo") != F.col("vn"), F.lit("REVALORIZADA"))
        .when(F.col("lo") > 1, F.lit("CONSOLIDADA"))
        .otherwise(F.lit("INALTERADA"))
    )
    zero = F.lit(0).cast("decimal(28,2)")
    per = j.groupBy(comp.alias("componente")).agg(
        F.count(F.lit(1)).alias("chaves"),
        F.coalesce(F.sum("lo"), F.lit(0)).alias("linhas_original"),
        F.coalesce(F.sum("ln"), F.lit(0)).alias("linhas_revisao"),
        F.coalesce(F.sum("vo"), zero).cast("decimal(28,2)").alias("valor_original"),
        F.coalesce(F.sum("vn"), zero).cast("decimal(28,2)").alias("valor_revisao"),
    )
    spark = old.sparkSession
    all_components = spark.createDataFrame([(c, i) for i, c in enumerate(BRIDGE_COMPONENTS)], "componente string, _o int")
    # Five fixed components: a literal table of five rows.
    out = all_components.join(F.broadcast(per), "componente", "left")
    return out.orderBy("_o").select(
        "componente",
        F.coalesce(F.col("chaves"), F.lit(0)).cast("bigint").alias("chaves"),
        F.coalesce(F.col("linhas_original"), F.lit(0)).cast("bigint").alias("linhas_original"),
        F.coalesce(F.col("linhas_revisao"), F.lit(0)).cast("bigint").alias("linhas_revisao"),
        F.coalesce(F.col("valor_original"), zero).alias("valor_original"),
        F.coalesce(F.col("valor_revisao"), zero).alias("valor_revisao"),
        (F.coalesce(F.col("valor_revisao"), zero) - F.coalesce(F.col("valor_original"), zero)).cast("decimal(28,2)").alias("delta_valor"),
    )


def number_within(df: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Number rows 1, 2, ... within each ``group`` in ``order`` (``_n``).

    A global distributed ranking over (group, order) minus the group's first
    position: a crowded group is spread over many tasks instead of one.
    """
    ranked = running_totals(df, [F.col(group).asc(), *order], position="_pos")
    firsts = ranked.groupBy(group).agg(F.min("_pos").alias("_first"))
    return ranked.join(firsts, group).withColumn("_n", F.col("_pos") - F.col("_first") + 1).drop("_pos", "_first")


def _pair_up(left: DataFrame, right: DataFrame, group: str, left_order: list[Column], right_order: list[Column]) -> DataFrame:
    """Rows of both sides joined one to one within each ``group``."""
    ours = number_within(left.filter(F.col(group).isNotNull()), group, left_order)
    theirs = number_within(right.filter(F.col(group).isNotNull()), group, right_order)
    return ours.join(theirs, [group, "_n"])


def match_rekeyed_records(old: DataFrame, new: DataFrame) -> DataFrame:
    """Propose links from earlier records to current orders of the same month,
    equipment and description, for records that were split or had another key.

    An order that an earlier record has with its key and value is settled by
    that one record. The others are linked by the best evidence they have:

    - ``ASSINATURA_E_VALOR``: an equal value.
    - ``ASSINATURA_E_SOMA``: the earlier records of one key add up to the
      order's value, alone or with those that have the order's own key.
    - ``ASSINATURA``: neither; the larger values are linked first. If one side
      has more rows, several of them share a row of the other side.

    A single record whose order only changed its value gets no link, as its
    key still finds the order. Links grow with the rows, not with their pairs.
    """
    signature = F.concat_ws("\u0001", F.upper(strip_ws("mes")), comparison_text(F.col("area_equipamento")),
                            comparison_text(F.col("descricao_servico_realizado")))
    records = materialize(old.select("linha", F.col("formulario_os").alias("formulario_original"), signature.alias("_sig"),
                                     F.col("valor_total_brl").alias("valor_original")))
    orders = materialize(new.select(F.col("formulario_os").alias("formulario_revisao"), signature.alias("_sig"),
                                    F.col("valor_total_brl").alias("valor_revisao")))

    def pair_key(value: str) -> Column:
        return F.concat("_sig", F.lit("\u0001"), F.col(value).cast("decimal(28,2)").cast("string"))

    def without(links: DataFrame, o: DataFrame, n: DataFrame) -> tuple[DataFrame, DataFrame]:
        return (materialize(o.join(links.select("linha"), "linha", "left_anti")),
                materialize(n.join(links.select("formulario_revisao"), "formulario_revisao", "left_anti")))

    same = (F.col("formulario_original") == F.col("formulario_revisao")) & F.col("valor_original").eqNullSafe(F.col("valor_revisao"))
    settled = records.join(orders.withColumnRenamed("_sig", "_new_sig"), same).groupBy("formulario_revisao").agg(
        F.min(F.struct((F.col("_sig") != F.col("_new_sig")).alias("other"), "linha")).alias("_r")
    ).select("formulario_revisao", "_r.linha")
    o, n = without(materialize(settled), records, orders)

    equal = materialize(_pair_up(
        o.select("linha", pair_key("valor_original").alias("_pair")), n.select("formulario_revisao", pair_key("valor_revisao").alias("_pair")),
        "_pair", [F.col("linha").asc()], [F.col("formulario_revisao").asc()],
    ).select("linha", "formulario_revisao", F.lit("ASSINATURA_E_VALOR").alias("evidencia")))
    o, n = without(equal, o, n)

    # What the records with an order's own key leave open of its value.
    sums = materialize(o.groupBy("_sig", "formulario_original").agg(F.sum("valor_original").alias("_sum"), F.count(F.lit(1)).alias("_parts")))
    own = sums.withColumnsRenamed({"formulario_original": "formulario_revisao", "_sum": "_own"})
    n = materialize(n.join(own, ["_sig", "formulario_revisao"], "left").withColumn(
        "_rest", F.col("valor_revisao") - F.coalesce("_own", F.lit(0))))
    owned = n.filter(F.col("_parts").isNotNull()).select("_sig", F.col("formulario_revisao").alias("formulario_original"))
    complete = F.col("_parts").isNotNull() & F.coalesce(F.col("_rest") == 0, F.lit(False))
    completed = materialize(_pair_up(
        sums.join(owned, ["_sig", "formulario_original"], "left_anti").select("_sig", "formulario_original", pair_key("_sum").alias("_pair")),
        n.filter(~complete).select("formulario_revisao", pair_key("_rest").alias("_pair")),
        "_pair", [F.col("formulario_original").asc()], [F.col("formulario_revisao").asc()],
    ).select("_sig", "formulario_original", "formulario_revisao"))
    whole = n.filter(complete).select("_sig", "formulario_revisao").unionByName(completed.select("_sig", "formulario_revisao"))
    parts = completed.unionByName(whole.withColumn("formulario_original", F.col("formulario_revisao"))).withColumnsRenamed(
        {"_sig": "_part_sig", "formulario_original": "_part"})
    summed = materialize(o.join(
        parts, (F.col("_sig") == F.col("_part_sig")) & F.col("formulario_original").eqNullSafe(F.col("_part"))
    ).select("linha", "formulario_revisao", F.lit("ASSINATURA_E_SOMA").alias("evidencia")))
    o, n = without(summed, o, n)

    # Left: split records whose order also changed its value, and the rest.
    weak = F.lit("ASSINATURA").alias("evidencia")
    revalued = n.filter(F.col("_parts").isNotNull()).select("_sig", F.col("formulario_revisao").alias("formulario_original"), "_parts")
    changed = o.join(revalued.filter(F.col("_parts") > 1), ["_sig", "formulario_original"]).select(
        "linha", F.col("formulario_original").alias("formulario_revisao"), weak)
    o = number_within(o.join(revalued, ["_sig", "formulario_original"], "left_anti").select("_sig", "linha", "valor_original"),
                      "_sig", [F.col("valor_original").desc(), F.col("linha").asc()])
    n = number_within(n.select("_sig", "formulario_revisao", "valor_revisao", F.col("_parts").isNotNull().alias("_found")),
                      "_sig", [F.col("_found").asc(), F.col("valor_revisao").desc(), F.col("formulario_revisao").asc()])
    o, n = materialize(o), materialize(n)

    def turns(df: DataFrame, other: DataFrame) -> DataFrame:
        """``df`` dealt in turn over the rows of its signature in ``other``."""
        size = other.groupBy("_sig").agg(F.count(F.lit(1)).alias("_size"))
        return df.join(size, "_sig").withColumn("_turn", (F.col("_n") - 1) % F.col("_size") + 1)

    dealt = turns(o, n).select("_sig", F.col("_turn").alias("_n"), "linha").join(n, ["_sig", "_n"]).select("linha", "formulario_revisao", weak)
    surplus = turns(n.filter(~F.col("_found")), o).filter(F.col("_n") > F.col("_size")).select(
        "_sig", F.col("_turn").alias("_n"), "formulario_revisao").join(o, ["_sig", "_n"]).select("linha", "formulario_revisao", weak)

    links = equal.unionByName(summed).unionByName(changed).unionByName(dealt).unionByName(surplus)
    return links.join(records, "linha").join(orders.drop("_sig"), "formulario_revisao").select(
        "linha", "formulario_original", "formulario_revisao", "valor_original", "valor_revisao", "evidencia")


def compare_candidates(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Two candidate tables compared by order code, tolerant of case and
    spacing, numbers within half a cent. A repeated code is compared on its
    greatest path. Keys on one side only are findings too."""
    e = _pick_last(expected, "formulario", F.col("path"))
    a = _pick_last(actual, "formulario", F.col("path"))
    fields = [c for _, c, _, _ in SHARED_FIELDS if c != "formulario"]
    ea = e.select("formulario", *[F.col(c).alias(f"e_{c}") for c in fields]).withColumn("_e", F.lit(True))
    aa = a.select("formulario", *[F.col(c).alias(f"a_{c}") for c in fields]).withColumn("_a", F.lit(True))
    j = ea.join(aa, "formulario", "full_outer")
    none = F.lit(None).cast("string")

    def finding(found: Column, rule: str, field: Column = none, expected: Column = none, actual: Column = none) -> Column:
        return F.when(F.coalesce(found, F.lit(False)), F.struct(
            F.lit(rule).alias("rule"), field.alias("field"), expected.alias("expected"), actual.alias("actual")
        ))

    found = [finding(F.col("_a").isNull(), "AUSENTE_RELEITURA"), finding(F.col("_e").isNull(), "AUSENTE_EXTRACAO")]
    numeric = {c for _, c, _, n in SHARED_FIELDS if n}
    for c in fields:
        x, y = F.col(f"e_{c}"), F.col(f"a_{c}")
        if c in numeric:
            eq = (x.isNull() & y.isNull()) | F.coalesce(F.abs(x - y) <= F.lit(TOLERANCE), F.lit(False))
            xt, yt = decimal_text(x), decimal_text(y)
        else:
            eq = comparison_text(x) == comparison_text(y)
            xt, yt = x.cast("string"), y.cast("string")
        found.append(finding(F.col("_e") & F.col("_a") & ~eq, "CAMPO_DIVERGENTE", F.lit(c), xt, yt))
    # Both sides are read once: a key's findings come out of one row.
    return j.select("formulario", F.inline(F.array_compact(F.array(*found)))).select("rule", "formulario", "field", "expected", "actual")
