"""Finding benchmark passages in documents by a prefix-filtered set join.

An item is read as windows of 13 words, and texts as sequences of shingles of
three words. A window can only occur where its rarest shingle does, so only
that one shingle of each window is joined with the documents. What it finds
is bounded by the document's length and then verified shingle by shingle.

Everything is a DataFrame expression. The text is read once for the shingles
that any item has; rarity is counted on those, over all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formlake.llm.common import broadcast_if_small
from formlake.session import materialize

WINDOW = 13
SHINGLE = 3
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none if it is null.

    ``lower`` does the same as ``translate`` on pure ASCII, and faster.
    """
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    return F.coalesce(F.array_remove(F.split(lowered, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def shingles(words: str, size: str) -> Column:
    """Every run of ``size`` words, joined by spaces; ``size`` is at most three."""
    run = f"CASE {size} WHEN 1 THEN w WHEN 2 THEN concat(w, ' ', {words}[i + 1]) ELSE concat(w, ' ', {words}[i + 1], ' ', {words}[i + 2]) END"
    return F.expr(
        f"CASE WHEN size({words}) >= {size} THEN transform(slice({words}, 1, size({words}) - {size} + 1), (w, i) -> {run}) "
        "ELSE cast(array() as array<string>) END"
    )


def item_shingles(benchmark: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """(item, item_id) and (item, at, shingle, length): items with equal words
    are one ``item``. ``length`` is the number of words of its windows."""
    items = materialize(
        benchmark.select(F.col(f"`{id_col}`").alias("item_id"), words_of(F.col(f"`{text_col}`")).alias("words"))
        .where("size(words) > 0")
        .withColumn("item", F.md5(F.array_join("words", " ")))
    )
    parts = (
        items.dropDuplicates(["item"])
        .withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
        .withColumn("width", F.least(F.col("length"), F.lit(SHINGLE)))
        .select("item", "length", "width", F.posexplode(shingles("words", "width")).alias("at", "shingle"))
    )
    return items.select("item", "item_id").distinct(), materialize(parts)


def shingle_hits(texts: DataFrame, parts: DataFrame) -> DataFrame:
    """(row_id, n_words, pos, shingle) for all places where a text has a shingle of an item."""
    wanted = broadcast_if_small(parts.select("shingle").distinct())
    found = None
    for width in sorted(row["width"] for row in parts.select("width").distinct().collect()):
        placed = texts.select("row_id", F.size("words").alias("n_words"), F.posexplode(shingles("words", str(width))).alias("pos", "shingle"))
        hits = placed.join(wanted, "shingle")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = texts.select("row_id", F.lit(0).alias("n_words"), F.lit(0).alias("pos"), F.lit("").alias("shingle")).limit(0)
    return materialize(found.select("row_id", "n_words", "pos", "shingle"))


def occurring_windows(hits: DataFrame, parts: DataFrame) -> DataFrame:
    """(row_id, item, start, stop) for every occurrence of a window, in word positions."""
    rarity = hits.groupBy("shingle").count()
    ahead = Window.partitionBy("item").orderBy("at").rowsBetween(0, WINDOW - SHINGLE)
    windows = (
        parts.join(rarity, "shingle", "left")
        .withColumn("rarest", F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "at", "shingle")).over(ahead))
        .withColumn("left", F.count("*").over(ahead))
        .where(F.col("left") == F.col("length") - F.col("width") + 1)
        .where("rarest.n > 0")
    )
    prefixes = materialize(
        windows.groupBy("item", "length", F.col("rarest.shingle").alias("shingle"), F.col("rarest.at").alias("anchor")).agg(
            F.min("at").alias("first"), F.max("at").alias("last")
        )
    )
    # The shift between item and document; one window at least must fit in.
    shift = F.col("pos") - F.col("anchor")
    candidates = (
        hits.join(broadcast_if_small(prefixes), "shingle")
        .where((shift + F.col("last") >= 0) & (shift + F.greatest("first", -shift) + F.col("length") <= F.col("n_words")))
        .select("row_id", "item", shift.alias("shift"))
        .distinct()
    )
    expected = candidates.join(broadcast_if_small(parts), "item").withColumn("pos", F.col("shift") + F.col("at"))
    present = expected.join(
        hits.select(F.col("row_id").alias("_row_id"), F.col("pos").alias("_pos"), F.col("shingle").alias("_shingle")),
        F.col("row_id").eqNullSafe(F.col("_row_id")) & (F.col("pos") == F.col("_pos")) & (F.col("shingle") == F.col("_shingle")),
        "left_semi",
    )
    run = Window.partitionBy("row_id", "item", "shift").orderBy("at").rangeBetween(0, WINDOW - SHINGLE)
    return (
        present.withColumn("run", F.count("*").over(run))
        .where(F.col("run") == F.col("length") - F.col("width") + 1)
        .select("row_id", "item", F.col("pos").alias("start"), (F.col("pos") + F.col("length")).alias("stop"))
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(id, n_hit, item_ids) for each document in which a window of an item occurs.

    ``n_hit`` counts the words inside any occurrence; ``item_ids`` are sorted
    as strings. An item shorter than a window is one window. Null and empty
    texts and items have no words. A null item id counts its words but is not
    listed. Rows that share an id, a null one included, are judged together.
    """
    ids, parts = item_shingles(benchmark, item_id_col, item_text_col)
    texts = documents.select(F.col(f"`{id_col}`").alias("row_id"), words_of(F.col(f"`{text_col}`")).alias("words"))
    found = materialize(occurring_windows(shingle_hits(texts, parts), parts))

    earlier = Window.partitionBy("row_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    words = (
        found.select("row_id", "start", "stop")
        .distinct()
        .withColumn("reached", F.coalesce(F.max("stop").over(earlier), F.lit(0)))
        .groupBy("row_id")
        .agg(F.sum(F.greatest(F.lit(0), F.col("stop") - F.greatest("start", "reached"))).cast("long").alias("n_hit"))
    )
    items = (
        found.select("row_id", "item")
        .distinct()
        .join(broadcast_if_small(ids), "item")
        .groupBy(F.col("row_id").alias("_row_id"))
        .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    )
    return words.join(items, F.col("row_id").eqNullSafe(F.col("_row_id"))).select(F.col("row_id").alias(id_col), "n_hit", "item_ids")


def judge_contamination(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", one_in: int = 20, **columns: str
) -> DataFrame:
    """(id, n_words, n_hit, item_ids, contaminated) for every document.

    A document is contaminated if at least one word in ``one_in`` is inside
    an occurrence of a benchmark window. Every input row gives one row.
    """
    found = find_contamination(documents, benchmark, id_col, text_col, **columns).withColumnRenamed(id_col, "_found_id")
    counted = documents.select(F.col(f"`{id_col}`").alias(id_col), F.size(words_of(F.col(f"`{text_col}`"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return counted.join(found, F.col(id_col).eqNullSafe(F.col("_found_id")), "left").select(
        id_col,
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"),
    )
