import itertools
import os
import random
import re
import time

import numpy as np

from formlake.operators.silver import SILVER_SCHEMA
from formlake.operators.split_orders import possible_split_orders, similar_sets
from formlake.plans import checks, reports


def brute_force(orders, threshold=0.8):
    """Every pair of orders compared: (smaller key, greater key, similarity)."""
    def words(text):
        return set(re.findall(r"[^\W_]+", (text or "").upper().lower()))

    def scope(o):
        return o["ano"], o["mes_numero"], " ".join(o["area_equipamento"].split()).upper().lower()

    usable = [o for o in orders if o["area_equipamento"] is not None and words(o["descricao_servico_realizado"])]
    found = {}
    for _, group in itertools.groupby(sorted(usable, key=scope), key=scope):
        for a, b in itertools.combinations(sorted(group, key=lambda o: o["formulario_os"]), 2):
            x, y = words(a["descricao_servico_realizado"]), words(b["descricao_servico_realizado"])
            if len(x & y) / len(x | y) >= threshold:
                found[a["formulario_os"], b["formulario_os"]] = len(x & y) / len(x | y)
    return found


def pairs(df):
    rows = df.collect()
    found = {(r["formulario_a"], r["formulario_b"]): r["semelhanca"] for r in rows}
    assert len(found) == len(rows)
    return found


def order(spark_row, **values):
    return {name: values.get(name) for name in spark_row}


def test_pairs_equal_a_full_comparison(spark):
    names = [field.split()[0] for field in SILVER_SCHEMA.split(", ")]
    pick = random.Random(5)
    vocabulary = ["Troca", "eixo", "ROLAMENTO", "peça", "peca", "2", "motor", "solda", "da", "bomba", "óleo", "filtro"]
    orders = []
    for n in range(160):
        text = " ".join(pick.choices(vocabulary[: pick.choice((5, 12))], k=pick.choice((0, 1, 4, 5, 9, 20))))
        orders.append(order(names, formulario_os=f"OSM.MQ/EQ-{n}F2", ano=2022, mes_numero=pick.choice((1, 2)),
                            area_equipamento=pick.choice(("EIXO 1", "eixo  1", None, "forno")),
                            descricao_servico_realizado=pick.choice((text, text.upper() + "!", text + ", " + text))))
    df = spark.createDataFrame([tuple(o[n] for n in names) for o in orders], SILVER_SCHEMA)
    expected = brute_force(orders)
    assert len(expected) > 50 and any(s < 1 for s in expected.values())
    assert pairs(possible_split_orders(df)) == expected
    assert pairs(possible_split_orders(df, 0.5)) == brute_force(orders, 0.5)
    assert possible_split_orders(df.limit(0)).count() == 0


def test_pairs_of_the_lake_equal_a_full_comparison(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    silver = [r.asDict() for r in reports.build_silver(spark, folder).collect()]
    assert pairs(checks.possible_split_orders(spark, folder)) == brute_force(silver)


def test_many_texts_of_few_words_are_compared_in_time(spark):
    """One machine, one month, 7,000 texts from 60 words: every pair shares frequent words."""
    pick = random.Random(3)
    sets = [pick.sample(range(60), pick.choice((8, 15, 20, 25, 50))) for _ in range(7000)]
    rows = [(n, f"id{n}", "month and label", sorted(f"w{w}" for w in words)) for n, words in enumerate(sets)]
    df = spark.createDataFrame(rows, "number long, id string, scope string, words array<string>").repartition(4).localCheckpoint()
    begun = time.monotonic()
    found = {tuple(sorted((r["id_a"], r["id_b"]))) for r in similar_sets(df, 0.8).collect()}
    assert time.monotonic() - begun < 40
    bits = np.array([sum(1 << w for w in words) for words in sets], dtype=np.uint64)
    shared = np.bitwise_count(bits[:, None] & bits[None, :]).astype(np.int32)
    either = np.bitwise_count(bits[:, None] | bits[None, :]).astype(np.int32)
    expected = {tuple(sorted((f"id{a}", f"id{b}"))) for a, b in zip(*np.nonzero(np.triu(5 * shared >= 4 * either, 1)))}
    assert found == expected and len(expected) > 1000
