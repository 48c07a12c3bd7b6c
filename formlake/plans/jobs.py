"""Jobs with side effects: the idempotent Gold sink, workbook decoding, star
publishing and the landing stream.

Every job writes below an output folder it is given (here a fresh folder
under the session's checkpoint folder when run as a query), never over
existing data, and records its outcome as append-only evidence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake import layout
from formlake.operators import forms, quality, reconcile, sector_sheet, warehouse
from formlake.plans import reports
from formlake.session import materialize, scratch_folder
from formlake.sources import lake, published_star, snapshots, workbooks
from formlake.streaming import landing_stream


def read_workbook_cells(spark: SparkSession, root: str) -> DataFrame:
    """Decode every landing workbook of the lake listing into cells."""
    return workbooks.read_workbook_cells(lake.lake_files(spark, root))


def rebuild_from_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """The annual orders straight from the form files, one outcome for each.

    Accepted orders are written as a new candidate table and rejected files
    with their reason beside it, in a new folder.
    """
    outcomes = materialize(forms.form_outcomes(workbooks.read_forms(lake.form_workbooks(spark, root))))
    out = scratch_folder(spark, "workbook-orders")
    outcomes.filter(F.col("reason").isNull()).select(*forms.CANDIDATE_COLUMNS).write.parquet(f"{out}/candidate")
    outcomes.filter(F.col("reason").isNotNull()).select("path", "reason", "item_row").write.parquet(f"{out}/rejected")
    return outcomes


def lenient_candidates(cells: DataFrame) -> DataFrame:
    """The candidate table re-read leniently: every coded form in a month
    folder, parsed items summed, nothing rejected for arithmetic."""
    headers = materialize(forms.extract_form_headers(cells))
    items = forms.extract_form_items(cells)
    eligible = forms.landing_forms(headers.select("path"))
    cons = forms.consolidate_items(headers, items).join(eligible, "path")
    return cons.join(headers, "path").select(
        "path", "mes", "formulario",
        F.col("prestador").alias("prestador_solicitado"), "tipo",
        F.col("controle").alias("numero_controle"), F.col("defeito").alias("descricao_defeito"),
        F.col("equipamento").alias("area_equipamento"), "local",
        F.col("servico").alias("descricao_servico_realizado"),
        F.col("pecas").alias("pecas_equipamentos_necessarios"), "qtd", "valor_unit", "valor_total",
    )


def audit_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Field-by-field differences between the strict extraction and a
    lenient re-reading of the same forms."""
    c = lake.cells(spark, root)
    return reconcile.compare_candidates(forms.extract_landing_orders(c), lenient_candidates(c))


def prepare_sector_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The next sheet for hand classification, written to a new folder: every
    extracted order, with the sector that people gave it before."""
    cells = lake.cells(spark, root)
    prepared = materialize(sector_sheet.prepare_sector_sheet(forms.extract_landing_orders(cells), quality.classified_records(cells)))
    sector_sheet.write_sector_sheet(prepared, scratch_folder(spark, "sector-sheet"))
    return prepared


def write_or_verify_gold(spark: SparkSession, root: str) -> DataFrame:
    """Write Gold to a new run folder (or verify an existing one)."""
    out = scratch_folder(spark, "gold")
    gold = reports.build_gold(spark, root)
    return snapshots.write_or_verify(gold, f"{out}/snapshot", f"{out}/evidence")


def stream_landing_forms(spark: SparkSession, root: str) -> DataFrame:
    """Run the landing stream over the cells table to completion and
    return the candidate table it maintains."""
    out = scratch_folder(spark, "landing-stream")
    query = landing_stream.start(spark, root, f"{out}/orders", f"{out}/checkpoint")
    query.awaitTermination()
    return landing_stream.current_orders(spark, f"{out}/orders")


def _load_rules(silver: DataFrame) -> DataFrame:
    """Silver rows breaking a load-time rule (each rejects the whole load)."""
    required = quality.check_required_fields(silver).select("formulario_os", F.concat(F.lit("NULO_"), "field").alias("rule"))
    paired = silver.filter(F.col("qtd").isNull() != F.col("valor_unitario_brl").isNull()).select(
        "formulario_os", F.lit("QTD_PRECO_PARCIAL").alias("rule"))
    totals = quality.check_line_totals(silver).filter(F.col("mode") == "load").select(
        "formulario_os", F.lit("PRODUTO_DIVERGENTE").alias("rule"))
    constraints = reconcile.check_star_constraints(silver).select("formulario_os", "rule")
    return required.unionByName(paired).unionByName(totals).unionByName(constraints)


def publish_star(silver: DataFrame, target: str, run_id: str, replace: bool = False) -> DataFrame:
    """Load Silver into the star schema under ``target``; one row per table with its outcome.

    Refused are a target whose star holds rows, unless ``replace`` is set, and
    Silver that breaks a load rule. The written tables are read back and
    reconciled with Silver; only then do readers get all of them at once, and
    the evidence is written. Until then an earlier star stays as it is.
    """
    spark = silver.sparkSession

    def outcome(text: str) -> DataFrame:
        return spark.createDataFrame([(t, text) for t in published_star.STAR_TABLES], "table string, outcome string")

    before = published_star.published_folder(spark, target)
    if not replace and published_star.holds_rows(spark, target):
        return outcome("RECUSADO_NAO_VAZIO")
    silver = materialize(silver)
    if not _load_rules(silver).isEmpty():
        return outcome("RECUSADO_REGRA_DE_CARGA")
    folder = published_star.write_tables(warehouse.build_star(silver), target, run_id)
    written = published_star.read_tables(spark, folder)
    analytic = materialize(warehouse.analytic_orders(written))
    faults = (reconcile.reconcile_star_with_silver(silver, analytic), reconcile.check_referential_integrity(written, analytic))
    if not all(found.isEmpty() for found in faults):
        return outcome("RECUSADO_RECONCILIACAO")
    if not published_star.publish(spark, target, folder, before):
        return outcome("RECUSADO_OUTRA_CARGA")
    snapshots.append_evidence(spark, f"{target}/_evidence", {
        "etapa": "SQL01", "run_id": run_id, "status": layout.PASSED, "linhas_fato": written.fact.count(),
    })
    return outcome("PUBLICADO")


def publish_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Publish the star built from Silver into a new, empty target folder."""
    target = scratch_folder(spark, "warehouse")
    return publish_star(reports.silver_rows(spark, root), target, "run")
