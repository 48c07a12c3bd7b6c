"""Mixing sources to target weights.

A source's weight is its share of all tokens to the power of an exponent
between 0 (all sources alike) and 1 (as they are). The exponent is narrowed
down until the mixture has a wanted entropy, or until it is as even as a
limit on repetition allows. Each source then fills its token budget with
passes over its documents. A pass is a permutation of the source's blocks,
and of the documents in each block; the last pass ends when the budget is
used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formlake.session import materialize

#: Values of the exponent that one job compares.
SECTIONS = 16


def log_passes(exponent: float, share: Column, budget: float | None, total: Column) -> Column:
    """The logarithm of the most passes that any source needs.

    Without a budget, the corpus is stretched until the source that is
    passed least is passed once.
    """
    least, most = F.log(F.min(share)), F.log(F.max(share))
    if budget is None:
        return (most - least) * (1 - exponent)
    return F.log(F.lit(float(budget))) - F.log(F.first(total)) + least * (exponent - 1) - F.log(F.sum(F.pow(share, F.lit(exponent))))


def find_exponent(sources: DataFrame, target_entropy: float | None, max_passes: float, budget: float | None) -> float:
    """The smallest exponent in [0, 1] whose mixture is no more even than
    ``target_entropy`` (nats) and repeats no source beyond ``max_passes``.

    1 if no exponent fits. Each job looks at one row of sums over the table
    of sources, which itself stays on the executors.
    """
    share, total = F.col("share"), F.col("total")
    low, high = -1.0 / SECTIONS, 1.0
    for _ in range(5):
        tried = [low + (high - low) * i / SECTIONS for i in range(1, SECTIONS + 1)]
        fits = []
        for a in tried:
            power = F.pow(share, F.lit(a))
            entropy = F.log(F.sum(power)) - a * F.sum(power * F.log(share)) / F.sum(power)
            even = F.lit(True) if target_entropy is None else entropy <= target_entropy + 1e-9
            fits.append(even & (log_passes(a, share, budget, total) <= F.log(F.lit(float(max_passes))) + 1e-9))
        row = sources.where("share > 0").agg(F.array(*fits).alias("fits")).first()
        good = [a for a, fit in zip(tried, row["fits"], strict=True) if fit and a >= 0]
        if not good:
            return 1.0
        high = good[0]
        low = max([a for a in tried if a < high], default=low)
    return high


def plan_mixture(
    counts: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    tokens_col: str = "n_tokens",
    target_entropy: float | None = None,
    max_passes: float = 2.0,
    budget: float | None = None,
    n_blocks: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """(id, source, pass, position) for every use of a document.

    ``counts`` has a row for each document with its source and tokens.
    Without a ``budget`` (in tokens) every document is used at least once.
    ``position``, from 0 to 1, is the share of its source's budget that comes
    before the document: in that order, any stretch of the mixture has the
    target weights. A null source is a source. Sources without tokens weigh
    nothing and are passed once. Rows that repeat an id are used like others.
    """
    rows = materialize(
        counts.select(
            F.col(f"`{id_col}`").alias("id"),
            F.col(f"`{source_col}`").alias("source"),
            F.coalesce(F.col(f"`{tokens_col}`"), F.lit(0)).cast("long").alias("tokens"),
            F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{id_col}`")), F.lit(n_blocks)).alias("block"),
        )
    )
    blocks = materialize(rows.groupBy("source", "block").agg(F.sum("tokens").alias("block_tokens")))
    per_source = blocks.groupBy("source").agg(F.sum("block_tokens").alias("source_tokens"))
    total = per_source.agg(F.sum("source_tokens").cast("double").alias("total"))
    sources = materialize(per_source.join(F.broadcast(total)).withColumn("share", F.col("source_tokens") / F.greatest("total", F.lit(1.0))))
    exponent = find_exponent(sources, target_entropy, max_passes, budget)

    power = F.pow("share", F.lit(exponent - 1))
    norm = sources.where("share > 0").agg(
        F.min(power).alias("least"), F.sum(F.pow("share", F.lit(exponent))).alias("norm")
    )
    passes = power / F.col("least") if budget is None else F.lit(float(budget)) / F.col("total") * power / F.col("norm")
    planned = sources.join(F.broadcast(norm)).select(
        F.col("source").alias("of"), "source_tokens", F.when(F.col("share") > 0, F.round(passes, 9)).otherwise(1.0).alias("passes")
    )

    # One row for each block and pass, with what the source has used before it.
    in_pass = Window.partitionBy("source", "pass").orderBy(F.xxhash64(F.lit(seed), "pass", "block"), "block").rowsBetween(Window.unboundedPreceding, -1)
    order = (
        blocks.join(planned, F.col("source").eqNullSafe(F.col("of")))
        .where("passes > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), (F.ceil("passes") - 1).cast("int"))))
        .withColumn("before", F.coalesce(F.sum("block_tokens").over(in_pass), F.lit(0)))
        .withColumn("allowed", F.when(F.col("pass") + 1 <= F.col("passes"), F.lit(None)).otherwise((F.col("passes") - F.col("pass")) * F.col("source_tokens")))
        .where("allowed is null or before < allowed")
        .select("of", F.col("block").alias("in_block"), "pass", "before", "allowed", "passes", "source_tokens")
    )
    in_block = Window.partitionBy("source", "block", "pass").orderBy(F.xxhash64(F.lit(seed), "pass", "id"), "id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(order, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in_block")))
        .withColumn("before", F.col("before") + F.coalesce(F.sum("tokens").over(in_block), F.lit(0)))
        .where("allowed is null or before < allowed")
        .select(
            F.col("id").alias(id_col),
            F.col("source").alias(source_col),
            "pass",
            ((F.col("pass") * F.col("source_tokens") + F.col("before")) / F.greatest(F.col("passes") * F.col("source_tokens"), F.lit(1.0))).alias("position"),
        )
    )
