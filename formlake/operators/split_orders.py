"""Services that may have been recorded twice or split over several orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.functions.text import casefold, comparison_text
from formlake.session import materialize

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def words_of(text: str) -> Column:
    """The distinct words of a text in any case, sorted."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(casefold(text), F.lit(WORD), F.lit(0))))


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``id_a, id_b, semelhanca`` of different word sets of one ``scope``
    whose shared words are at least ``threshold`` of all their words.

    ``sets`` has ``number, id, scope, words``, each number once. Two sets that
    alike share one of their rarest words, so only sets that meet in these few
    are compared. They meet as short rows of numbers: a sketch, whose bits tell
    how many words two sets differ in at least, leaves few pairs whose words
    must be read.
    """
    # A word stands for itself within its scope. Words that share a number only add a pair to check.
    words = sets.select("number", "scope", F.explode("words").alias("word")).select("number", F.xxhash64("scope", "word").alias("word"))
    uses = words.groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    # Each word flips one of 128 bits, so two sets differ in at least as many words as bits.
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("word", F.lit(64)).cast("int"))
    low = F.pmod("word", F.lit(128)) < 64
    halves = [F.coalesce(F.bit_xor(F.when(half, bit)), F.lit(0).cast("long")).alias(name) for half, name in ((low, "low"), (~low, "high"))]
    # A word of one set alone can't be shared, but it keeps its place in the count.
    rarest_first = F.sort_array(F.collect_list(F.struct("uses", "word")))
    ordered = words.join(uses, "word").groupBy("number").agg(rarest_first.alias("words"), *halves)
    size = F.size("words")
    # The slack keeps a product such as 0.8 * 15 from being rounded up to the next word.
    needed = F.ceil(size * F.lit(threshold) - F.lit(1e-9)).cast("int")
    prefixed = materialize(ordered.select("number", size.alias("size"), "low", "high", F.slice("words", F.lit(1), size - needed + 1)["word"].alias("prefix")))

    def side(name: str) -> DataFrame:
        return prefixed.select(F.explode("prefix").alias("word"), *[F.col(c).alias(f"{c}_{name}") for c in ("number", "size", "low", "high")])

    differ = F.bit_count(F.col("low_a").bitwiseXOR(F.col("low_b"))) + F.bit_count(F.col("high_a").bitwiseXOR(F.col("high_b")))
    may_differ = (F.col("size_a") + F.col("size_b")) * F.lit((1 - threshold) / (1 + threshold)) + F.lit(1e-9)
    near = (
        side("a").join(side("b"), "word")
        .filter((F.col("number_a") < F.col("number_b")) & (differ <= may_differ))
        .select("number_a", "number_b").distinct()
    )

    def texts(name: str) -> DataFrame:
        return sets.select(*[F.col(c).alias(f"{c}_{name}") for c in ("number", "id", "scope", "words")])

    shared = F.size(F.array_intersect("words_a", "words_b"))
    return (
        near.join(texts("a"), "number_a").join(texts("b"), "number_b")
        .filter(F.col("scope_a") == F.col("scope_b"))
        .select("id_a", "id_b", (shared / (F.size("words_a") + F.size("words_b") - shared)).alias("semelhanca"))
        .filter(F.col("semelhanca") >= threshold)
    )


def possible_split_orders(silver: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of orders of one month and equipment with nearly the same words in
    their service texts, for people to check; nothing is merged.

    Orders with equal words are compared once as one set. Texts without words
    and orders without equipment are in no pair.
    """
    scope = F.to_json(F.struct("ano", "mes_numero", comparison_text("area_equipamento").alias("label")))
    orders = materialize(
        silver.filter(F.col("area_equipamento").isNotNull())
        .select(
            "formulario_os", "mes_numero", "area_equipamento", F.col("prestador_solicitado").alias("prestador"),
            F.col("valor_total_brl").alias("valor"), scope.alias("scope"), words_of("descricao_servico_realizado").alias("words"),
        )
        .filter(F.size("words") > 0)
        .withColumn("id", F.sha2(F.to_json(F.struct("scope", "words")), 256))
    )
    sets = orders.groupBy("id").agg(F.first("scope").alias("scope"), F.first("words").alias("words"), F.count(F.lit(1)).alias("orders"))
    sets = materialize(sets.withColumn("number", F.monotonically_increasing_id()))
    equal = sets.filter(F.col("orders") > 1).select(F.col("id").alias("id_a"), F.col("id").alias("id_b"), F.lit(1.0).alias("semelhanca"))
    alike = similar_sets(sets.drop("orders"), threshold).unionByName(equal)

    def side(name: str) -> DataFrame:
        order = F.struct("formulario_os", "area_equipamento", "prestador", "valor", "mes_numero")
        return orders.select(F.col("id").alias(f"id_{name}"), order.alias(name))

    first, second = F.least("a.formulario_os", "b.formulario_os"), F.greatest("a.formulario_os", "b.formulario_os")
    in_order = F.col("a.formulario_os") == first
    a, b = F.when(in_order, F.col("a")).otherwise(F.col("b")), F.when(in_order, F.col("b")).otherwise(F.col("a"))
    once = (F.col("id_a") != F.col("id_b")) | (F.col("a.formulario_os") < F.col("b.formulario_os"))
    return alike.join(side("a"), "id_a").join(side("b"), "id_b").filter(once).select(
        first.alias("formulario_a"), second.alias("formulario_b"), a["mes_numero"].alias("mes_numero"),
        a["area_equipamento"].alias("area_equipamento"), "semelhanca",
        a["prestador"].alias("prestador_a"), b["prestador"].alias("prestador_b"), a["valor"].alias("valor_a"), b["valor"].alias("valor_b"),
    )
