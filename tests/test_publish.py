import tempfile

import pytest
from pyspark.sql import functions as F

from formlake import layout
from formlake.operators import reconcile, silver, warehouse
from formlake.plans.jobs import publish_star
from formlake.sources import published_star
from tests.test_silver import classified, row


def test_publish_star_then_refuse_second_load(spark):
    rows = [row(f"OSM.MQ/EQ-{i}F2", label=f"L{i % 2}", setor=layout.SECTORS[i % 3]) for i in range(1, 12)]
    s = silver.build_silver(classified(spark, rows))
    target = tempfile.mkdtemp(prefix="star-") + "/warehouse"
    first = {r["table"]: r["outcome"] for r in publish_star(s, target, "r1").collect()}
    assert set(first.values()) == {"PUBLICADO"}
    published = published_star.read_star(spark, target)
    assert published.fact.count() == 11
    assert reconcile.tables_equal(s, warehouse.silver_from_analytic(warehouse.analytic_orders(published))).count() == 0
    second = {r["outcome"] for r in publish_star(s, target, "r2").collect()}
    assert second == {"RECUSADO_NAO_VAZIO"}


def test_publish_star_refuses_load_rule(spark):
    rows = [row("OSM.MQ/EQ-1F2", qtd="0.125", unit="1.00", total="0.13")]
    s = silver.build_silver(classified(spark, rows))
    target = tempfile.mkdtemp(prefix="star-") + "/warehouse"
    assert {r["outcome"] for r in publish_star(s, target, "r1").collect()} == {"RECUSADO_REGRA_DE_CARGA"}


def small_silver(spark, *numbers):
    return silver.build_silver(classified(spark, [row(f"OSM.MQ/EQ-{n}F2", label=f"L{n}") for n in numbers]))


def outcomes(df):
    return {r["outcome"] for r in df.collect()}


def orders_of(spark, target):
    return {r[0] for r in published_star.read_star(spark, target).fact.select("formulario_os").collect()}


def test_every_difference_between_star_and_silver_is_found(spark):
    s = small_silver(spark, 1, 2, 3, 4)
    orders = warehouse.analytic_orders(warehouse.build_star(s))
    assert reconcile.reconcile_star_with_silver(s, orders).count() == 0
    key = F.col("formulario_os")
    changed = orders.filter(key != "OSM.MQ/EQ-1F2").withColumn("local", F.when(key != "OSM.MQ/EQ-2F2", F.col("local")))
    changed = changed.unionByName(changed.filter(key == "OSM.MQ/EQ-3F2"))
    changed = changed.unionByName(changed.filter(key == "OSM.MQ/EQ-4F2").withColumn("formulario_os", F.lit("X")))
    found = {tuple(r) for r in reconcile.reconcile_star_with_silver(s, changed).collect()}
    assert {r for r in found if r[0] != "TOTAL_DIVERGENTE"} == {
        ("CHAVE_AUSENTE", "OSM.MQ/EQ-1F2", "silver", None, None, None),
        ("CHAVE_AUSENTE", "X", "star", None, None, None),
        ("CHAVE_REPETIDA", "OSM.MQ/EQ-3F2", "star", None, None, None),
        ("CAMPO_DIVERGENTE", "OSM.MQ/EQ-2F2", None, "local", "F2", None),
    }
    assert ("TOTAL_DIVERGENTE", None, None, "total", "4/4/84.00", "5/4/105.00") in found


def test_orphans_and_repeated_dimension_keys_are_found(spark):
    star = warehouse.build_star(small_silver(spark, 1, 2))
    assert reconcile.check_referential_integrity(star, warehouse.analytic_orders(star)).count() == 0
    of_sector = star.dims.filter(F.col("dimension") == "setor")
    star.dims = star.dims.filter(F.col("label") != "L2").unionByName(of_sector)
    found = {tuple(r) for r in reconcile.check_referential_integrity(star, warehouse.analytic_orders(star).limit(1)).collect()}
    assert found == {
        ("ORFAO", "area_equipamento", "OSM.MQ/EQ-2F2", "2"), ("CHAVE_REPETIDA", "setor", None, "1"), ("CONTAGEM", None, None, "2/1/2"),
    }
