"""Groups of near-duplicate texts by an exact Jaccard join on word shingles.

Every text is its set of hashed shingles, and texts with one set are one
node. Shingles are ordered by rarity, as a sketch of fixed size estimates it
over all texts. Two sets as similar as asked must share one of their rarest
shingles, so only that prefix of each set is compared; a set whose prefix has
frequent shingles lengthens it and asks for correspondingly more matches, as
do two sets of similar size.

A crowd of near copies would still pair up each with each. So first every set
in a crowd is compared with one member only, the one that has the fewest rarer
shingles, and what that links becomes one component. The full join then only
looks for links between different components. Texts that merely share passages
meet once a passage, not once a shingle, and a bitmap of each whole set tells
most of them apart before they become a pair.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formlake.llm.common import broadcast_if_small
from formlake.session import materialize

#: Buckets of the sketch, and the slices in which they are added up.
SKETCH = 1 << 22
SLICES = 64
MOST_MATCHES = 4
#: Sets with one rare shingle that are many enough to look for their centre first.
CROWD = 10
#: 64-bit words in the bitmap of a set. It tells sets of up to about 1,000 shingles apart.
WORDS = 8
#: Ids that may be sent to every executor, to pick texts without moving them.
BROADCAST_IDS = 2_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[ord("A") : ord("Z") + 1] += 32


@lru_cache(maxsize=1)
def first_powers() -> np.ndarray:
    return np.cumprod(np.full(256, FACTOR))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of ``FACTOR``, modulo 2 to the 64th."""
    return first_powers() if n <= 256 else np.cumprod(np.full(n, FACTOR))


def mixed(values: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def shingles_of(text: str | None, size: int) -> np.ndarray:
    """The set of hashed shingles of ``size`` words, ascending.

    Words are what white space (blank, tab to carriage return) separates,
    with A-Z lower-cased. Fewer words than ``size`` are one shingle.
    """
    raw = LOWERED[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    visible = (raw != 32) & ((raw < 9) | (raw > 13))
    starts = np.flatnonzero(visible & ~np.concatenate([[False], visible[:-1]]))
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    stops = np.flatnonzero(visible & ~np.concatenate([visible[1:], [False]])) + 1
    lengths = stops - starts
    first = np.cumsum(lengths) - lengths
    within = np.arange(lengths.sum()) - np.repeat(first, lengths)
    words = mixed(np.add.reduceat((raw[visible].astype(np.uint64) + np.uint64(1)) * powers(lengths.max())[within], first))
    width = min(size, len(words))
    joined = words[: len(words) - width + 1].copy()
    for i in range(1, width):
        joined *= FACTOR
        joined += words[i : len(words) - width + 1 + i]
    joined = mixed(joined)
    joined.sort()
    return joined[np.concatenate([[True], joined[1:] != joined[:-1]])]


def set_key(shingles: np.ndarray) -> bytes:
    """128 bits that stand for a set of shingles."""
    return hashlib.md5(shingles.tobytes()).digest()


def read_sets(texts: DataFrame, size: int) -> DataFrame:
    """(row_id, n, key, sketch): a row for each text, and one for each task
    with how often it met the shingles of each bucket."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SKETCH, dtype=np.uint32)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingles_of(text, size)
                counts[(shingles % np.uint64(SKETCH)).astype(np.int64)] += 1
                rows.append((len(shingles), set_key(shingles)))
            out = pd.DataFrame(rows, columns=["n", "key"])
            out.insert(0, "row_id", batch["row_id"].array)
            yield out.assign(sketch=None)
        yield pd.DataFrame({"row_id": pd.array([None], dtype="Int64"), "n": [-1], "key": [None], "sketch": [zlib.compress(counts.tobytes(), 1)]})

    return materialize(texts.mapInPandas(read, "row_id long, n long, key binary, sketch binary"))


def add_sketches(sets: DataFrame) -> np.ndarray:
    """How often each bucket was met beyond chance, up to 65,535 times.

    The counts of all tasks are added up slice by slice on the executors; the
    driver gets the short result.
    """
    size = SKETCH // SLICES

    def sliced(row: tuple) -> Iterator[tuple[int, np.ndarray]]:
        counts = np.frombuffer(zlib.decompress(row[0]), dtype=np.uint32)
        for part in range(SLICES):
            yield part, counts[part * size : (part + 1) * size].copy()

    def packed(total: np.ndarray) -> bytes:
        return zlib.compress(np.clip(total.astype(np.int64) - int(2 * total.mean()) - 1, 0, 65_535).astype(np.uint16).tobytes(), 1)

    totals = sets.where("n < 0").select("sketch").rdd.flatMap(sliced).reduceByKey(np.add, SLICES).mapValues(packed).collect()
    often = np.zeros(SKETCH, dtype=np.uint16)
    for part, counts in totals:
        often[part * size : (part + 1) * size] = np.frombuffer(zlib.decompress(counts), dtype=np.uint16)
    return often


def prefix_of(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles, which must hold a match with any similar set.

    Each further shingle asks for one more match. The number chosen has the
    lowest estimated cost: shingles to move, and candidates to check.
    ``counts`` are those above what a bucket has by chance.
    """
    n = len(shingles)
    needed = -(-percent * n // 100)
    often = counts[(shingles % np.uint64(SKETCH)).astype(np.int64)].astype(np.int64)
    order = np.argsort(often, kind="stable")
    most = min(MOST_MATCHES, needed)
    lengths = n - needed + np.arange(1, most + 1)
    costs = lengths + np.cumsum(often[order])[lengths - 1] / np.arange(1, most + 1) ** 2
    return shingles[order[: lengths[np.argmin(costs)]]]


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """For each bucket of shingles, whether the set has an odd number of them.

    Two sets differ by at least as many shingles as their bitmaps by bits.
    """
    counts = np.bincount((shingles % np.uint64(64 * WORDS)).astype(np.int64), minlength=64 * WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def similar(shared: Column, a: Column, b: Column, percent: int) -> Column:
    return shared * 100 >= (a + b - shared) * percent


def least_overlap(a: str, b: str, percent: int) -> Column:
    """How many shingles two similar sets share at least, by their sizes."""
    return F.ceil((F.col(f"n{a}") + F.col(f"n{b}")) * percent / (100 + percent) - 1e-6)


def matches_needed(a: str, b: str, percent: int) -> Column:
    """How many shingles the prefixes of two similar sets share at least.

    ``a`` and ``b`` are suffixes of the columns n and length, the sizes of a
    set and its prefix. Of the shingles that similar sets must share, those
    beyond a prefix can hide no more than the rest of its set.
    """
    n_a, n_b = F.col(f"n{a}"), F.col(f"n{b}")
    return F.greatest(F.lit(1), least_overlap(a, b, percent) - F.greatest(n_a - F.col(f"length{a}"), n_b - F.col(f"length{b}")))


def components(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """(key, component): the smallest key that ``links`` (a, b) connect each
    key of ``nodes`` with. Every round takes over the neighbours' smallest
    label and then that label's own label."""
    both = materialize(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    linked = materialize(both.groupBy(F.col("a").alias("key")).agg(F.least(F.first("a"), F.min("b")).alias("component")))
    while True:
        near = both.join(linked.select(F.col("key").alias("b"), F.col("component").alias("theirs")), "b").groupBy(F.col("a").alias("key")).agg(F.min("theirs").alias("theirs"))
        lower = linked.join(near, "key").select("key", F.col("component").alias("old"), F.least("component", "theirs").alias("component"))
        jump = linked.select(F.col("key").alias("component"), F.col("component").alias("further"))
        after = materialize(lower.join(jump, "component", "left").select("key", "old", F.least("component", "further").alias("component")))
        linked = after.select("key", "component")
        if not after.where("old <> component").limit(1).count():
            return nodes.join(linked, "key", "left").withColumn("component", F.coalesce("component", "key"))


def verified(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole sets are similar.

    Only the texts in question are read again; ``nodes`` has a row id for
    each key.
    """
    wanted = pairs.select(F.col("a").alias("key")).unionAll(pairs.select(F.col("b").alias("key"))).distinct().join(nodes, "key")

    def whole_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles_of(text, size) for text in batch["text"]]
            yield pd.DataFrame({"key": [set_key(x) for x in found], "shingles": [x.view(np.int64) for x in found]})

    chosen = texts.join(broadcast_if_small(materialize(wanted.select("row_id").distinct()), BROADCAST_IDS), "row_id")
    sets = materialize(chosen.mapInPandas(whole_sets, "key binary, shingles array<long>"))
    left, right = (sets.select(F.col("key").alias(side), F.col("shingles").alias(f"set_{side}")) for side in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    alike = similar(shared, F.size("set_a"), F.size("set_b"), percent)
    return materialize(broadcast_if_small(pairs, BROADCAST_IDS).join(left, "a").join(right, "b").where(alike).select("a", "b").distinct())


def shared_passages(listed: DataFrame) -> DataFrame:
    """(holders, passage, key, rest) of shingles that several components have.

    Shingles with the same holders are one passage. ``rest`` counts the
    shingles of a set from this passage on, those with fewest holders first.
    """
    holders = listed.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.bit_xor(F.xxhash64("key")).alias("passage"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    several = holders.where("low <> high").select("shingle", "holders", "passage")
    passages = listed.join(several, "shingle").groupBy("holders", "passage", "key").agg(F.count("*").alias("shingles"))
    onwards = Window.partitionBy("key").orderBy(F.desc("holders"), F.desc("passage"))
    return passages.select("holders", "passage", "key", F.sum("shingles").over(onwards).alias("rest"))


def candidate_pairs(listed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) of sets in different components that may be similar.

    ``listed`` has (shingle, key, component), ``sets`` (key, n, length, bits,
    component). Only the first passage that two sets share is looked for, so on
    both sides enough of the listed shingles must follow it. Sets meet those of
    their own size or the next, and never others of the component that has most
    holders of a common passage, so a crowd of near copies does not meet itself.
    """
    passage = ["holders", "passage"]
    rows = materialize(shared_passages(listed).join(sets, "key"))
    most = rows.where(F.col("holders") > CROWD).groupBy(*passage, "component").count().groupBy(passage).agg(F.max_by("component", F.struct("count", "component")).alias("crowd"))
    # Steps of size are a little wider than similar sets can differ, against rounding.
    level = F.floor(F.log("n") / math.log(101 / percent))
    rows = rows.join(broadcast_if_small(materialize(most), BROADCAST_IDS), passage, "left").withColumn("level", level)
    rows = rows.withColumn("crowded", F.coalesce(F.col("component") == F.col("crowd"), F.lit(False))).drop("crowd")
    meets = F.when(F.col("crowded"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    small = rows.withColumn("crowded", F.explode(meets)).withColumnRenamed("key", "a")
    large = rows.withColumn("level", F.explode(F.array("level", F.col("level") - 1))).select(
        *passage, "level", "crowded", F.col("key").alias("b"), *(F.col(name).alias(f"{name}_b") for name in ("n", "length", "rest", "bits", "component"))
    )
    needed = matches_needed("", "_b", percent)
    apart = sum((F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(WORDS)), F.lit(0))
    return (
        small.join(large, [*passage, "level", "crowded"])
        .where((F.col("n") < F.col("n_b")) | ((F.col("n") == F.col("n_b")) & (F.col("a") < F.col("b"))))
        .where((F.col("component") != F.col("component_b")) & (F.col("n") * 100 >= F.col("n_b") * percent))
        .where((F.col("rest") >= needed) & (F.col("rest_b") >= needed))
        .where(apart <= F.col("n") + F.col("n_b") - 2 * least_overlap("", "_b", percent))
        .select("a", "b")
        .distinct()
    )


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) for every text.

    Texts are linked if their sets of shingles of ``size`` words have a
    Jaccard similarity of ``percent`` or more; a component is what links
    connect, named by its smallest id. A null text, or one without words, has
    no shingles and is alone. Every input row gives one row. A row without an
    id never names a component, and only texts equal to its own bring it into
    one. Shingles are compared by 64-bit hashes.
    """
    texts = documents.select(F.col(f"`{id_col}`").cast("long").alias("row_id"), F.col(f"`{text_col}`").alias("text"))
    read = read_sets(texts, size)
    rows = read.where("n >= 0").select("row_id", "n", "key")
    often = documents.sparkSession.sparkContext.broadcast(add_sketches(read))

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                if len(shingles := shingles_of(text, size)):
                    out.append((set_key(shingles), len(shingles), bitmap(shingles), prefix_of(shingles, often.value, percent).view(np.int64)))
            yield pd.DataFrame(out, columns=["key", "n", "bits", "prefix"])

    nodes = materialize(rows.where("n > 0").groupBy("key").agg(F.min("row_id").alias("row_id")))
    found = materialize(texts.mapInPandas(prefixes, "key binary, n int, bits array<long>, prefix array<long>").dropDuplicates(["key"]))
    prefix = found.select("key", "n", F.size("prefix").alias("length"), F.posexplode("prefix").alias("pos", "shingle"))

    # Most shingles have one holder and go. The others are listed by holder.
    shared = materialize(prefix.groupBy("shingle").count().where("count > 1").select("shingle"))
    listed = materialize(prefix.join(broadcast_if_small(shared, BROADCAST_IDS), "shingle"))

    # The text that a crowd was copied from has the fewest shingles of its own.
    own = listed.groupBy("key").agg((F.first("length") - F.count("*")).alias("own"))
    lead = F.min(F.struct("own", "pos", "n", "length", "key")).alias("lead")
    leads = listed.join(own, "key").groupBy("shingle").agg(F.count("*").alias("holders"), lead).where(F.col("holders") > CROWD)
    stars = materialize(
        listed.join(leads, "shingle")
        .where(F.col("key") != F.col("lead.key"))
        .groupBy("key", "n", "length", F.col("lead.key").alias("lead"), F.col("lead.n").alias("n_b"), F.col("lead.length").alias("length_b"))
        .count()
        .where((F.col("count") * 2 >= matches_needed("", "_b", percent)) & (F.col("count") * 4 >= F.col("length")))
        .groupBy(F.col("key").alias("a"))
        .agg(F.max(F.struct("count", "lead"))["lead"].alias("b"))
    )
    first_links = verified(stars, texts, nodes, size, percent)

    grouped = materialize(components(first_links, listed.select("key").distinct()))
    sets = found.select("key", "n", F.size("prefix").alias("length"), "bits").join(grouped, "key")
    pairs = materialize(candidate_pairs(listed.select("shingle", "key").join(grouped, "key"), sets, percent))
    links = first_links.unionAll(verified(pairs, texts, nodes, size, percent))
    final = components(links, nodes.select("key"))

    named = rows.join(final, "key", "left")
    names = named.where("n > 0").groupBy("component").agg(F.min("row_id").alias("component_id"))
    return named.join(names, "component", "left").select(
        F.col("row_id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "row_id").alias("component_id")
    )
