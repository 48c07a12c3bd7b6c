"""A Merkle manifest of a table of documents: one hash that vouches for every row.

Each language is a tree of its own, whose leaves stand in the order of their
ids. No sort finds a leaf's place: the ids of a group are merged into
compressed bitmaps of 65,536 bits, a directory holds how many ids come before
each bitmap, and the rank of an id is that number plus the bits set below its
own. Ranks key slot arrays of 4,096 nodes, and a task folds such an array four
levels up at a time. The roots of the languages are the leaves of the last tree.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formlake.operators.ordering import running_totals
from formlake.session import materialize

FANOUT = 8
#: Nodes in a slot array, a power of ``FANOUT``, and how many levels it has.
SLOTS, LEVELS = 4096, 4
#: Ids in a bitmap, as a number of bits, and the mask of an id's place in it.
CHUNK_BITS = 16
LAST_ID = (1 << CHUNK_BITS) - 1
#: Bits of a chunk's number that one directory covers.
DIRECTORY_BITS = 24
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left: string, right: string>>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def framed(value: Column) -> Column:
    """A value with its length in bytes ahead, so that no two rows read alike; ``-`` if null."""
    value = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def leaf_hash(*values: Column) -> Column:
    return F.sha2(F.concat(*[framed(value) for value in values]), 256)


def lowered(text: Column) -> Column:
    """``text`` with only A-Z lower-cased."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def bitmaps(rows: DataFrame) -> DataFrame:
    """(tree, chunk, bits, n) for each stretch of 65,536 ids in which ``rows``
    (tree, id) has any; ``n`` counts rows, repeated ids included."""

    def packed(trees: pd.Series, ids: np.ndarray) -> Iterator[tuple]:
        for (tree, chunk), places in pd.DataFrame({"tree": trees, "chunk": ids >> CHUNK_BITS}).groupby(["tree", "chunk"]).indices.items():
            bits = np.zeros(1 << CHUNK_BITS, dtype=bool)
            bits[ids[places] & LAST_ID] = True
            yield tree, chunk, zlib.compress(np.packbits(bits).tobytes(), 1), len(places)

    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(packed(batch["tree"], batch["id"].to_numpy()), columns=["tree", "chunk", "bits", "n"])

    def merged(parts: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << (CHUNK_BITS - 3), dtype=np.uint8)
        for part in parts["bits"]:
            bits |= np.frombuffer(zlib.decompress(part), dtype=np.uint8)
        return parts.head(1)[["tree", "chunk"]].assign(bits=zlib.compress(bits.tobytes(), 1), n=parts["n"].sum())

    schema = "tree string, chunk long, bits binary, n long"
    return materialize(rows.mapInPandas(of_task, schema).groupBy("tree", "chunk").applyInPandas(merged, schema))


def rows_before(count: str, order: str, *group: str) -> Column:
    """The sum of ``count`` over the rows ahead in ``order``."""
    ahead = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(count).over(ahead), F.lit(0))


def directory(chunks: DataFrame) -> DataFrame:
    """(tree, chunk, before, size): the rows before each bitmap, and in its tree.

    Chunks are counted in two steps, so a window never spans more than
    2^24 of them, however large the ids are.
    """
    chunks = chunks.withColumn("shelf", F.shiftright("chunk", DIRECTORY_BITS))
    shelves = chunks.groupBy("tree", "shelf").agg(F.sum("n").alias("held"))
    shelves = shelves.withColumn("ahead", rows_before("held", "shelf", "tree")).withColumn("size", F.sum("held").over(Window.partitionBy("tree")))
    inside = chunks.withColumn("inside", rows_before("n", "chunk", "tree", "shelf"))
    return inside.join(shelves, ["tree", "shelf"]).select("tree", "chunk", "bits", (F.col("ahead") + F.col("inside")).alias("before"), "size")


def ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, id, node, found) with their ``slot`` in the tree and its ``size``."""

    def looked_up(rows: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        above = index.iloc[0]
        below = np.cumsum(np.unpackbits(np.frombuffer(zlib.decompress(above["bits"]), dtype=np.uint8)), dtype=np.int64)
        at = rows["id"].to_numpy() & LAST_ID
        slots = below[at] - 1
        if below[-1] < len(rows):
            # Rows that share an id share a bit; the smaller hash comes first.
            slots[np.lexsort((rows["node"], at))] = np.arange(len(rows))
        return rows.drop(columns="chunk").assign(slot=above["before"] + slots, size=above["size"])

    index = directory(bitmaps(leaves.select("tree", "id")))
    keyed = leaves.withColumn("chunk", F.shiftright("id", CHUNK_BITS))
    schema = "tree string, id long, node string, found string, slot long, size long"
    return materialize(keyed.groupBy("tree", "chunk").cogroup(index.groupBy("tree", "chunk")).applyInPandas(looked_up, schema))


def height(size: int) -> int:
    """Levels above ``size`` nodes until one is left."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def slot_array(rows: pd.DataFrame) -> tuple[list[int], list[list[str]]]:
    """The places of ``rows`` in their array, and its nodes level by level, as far up as it goes."""
    at = (rows["slot"] % SLOTS).to_numpy()
    nodes = np.empty(len(rows), dtype=object)
    nodes[at] = rows["node"]
    steps = [nodes.tolist()]
    for _ in range(min(LEVELS, height(int(rows["size"].iloc[0])))):
        below = steps[-1]
        steps.append([digest(below[i : i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return at.tolist(), steps


def siblings(steps: list[list[str]], at: int) -> list[tuple[str, str]]:
    """What stands left and right of node ``at`` in its run, level by level."""
    path = []
    for nodes in steps[:-1]:
        start = at - at % FANOUT
        path.append(("".join(nodes[start:at]), "".join(nodes[at + 1 : start + FANOUT])))
        at //= FANOUT
    return path


def in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("slot") / SLOTS))


def with_paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """(tree, slot, root, path) of every node, given those of the tops of their slot arrays."""

    def paths(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        at, steps = slot_array(rows)
        upper = [(step["left"], step["right"]) for step in above["path"].iloc[0]]
        return rows[["tree", "slot"]].assign(root=above["root"].iloc[0], path=[siblings(steps, i) + upper for i in at])

    tops = above.select("tree", F.col("slot").alias("block"), "root", "path")
    grouped = in_blocks(nodes).groupBy("tree", "block").cogroup(tops.groupBy("tree", "block"))
    return grouped.applyInPandas(paths, f"tree string, slot long, root string, path {PATH}")


def climb(nodes: DataFrame) -> DataFrame:
    """(tree, slot, root, path) for the top of every slot array of ``nodes``
    (tree, slot, size, node); ``path`` has the siblings up to the tree's root."""

    def top(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        return pd.DataFrame([(first["tree"], first["block"], -(-first["size"] // SLOTS), slot_array(rows)[1][-1][0])], columns=["tree", "slot", "size", "node"])

    blocks = in_blocks(nodes.select("tree", "slot", "size", "node"))
    tops = materialize(blocks.groupBy("tree", "block").applyInPandas(top, "tree string, slot long, size long, node string"))
    roots = tops.where("size = 1").select("tree", "slot", F.col("node").alias("root"), F.array().cast(PATH).alias("path"))
    rest = tops.where("size > 1")
    return roots.unionByName(with_paths(rest, climb(rest))) if rest.limit(1).count() else roots


def folded(node: str, path: list[tuple[str, str]]) -> str:
    """The root that a node leads to with the siblings on its way."""
    for left, right in path:
        node = digest([left, node, right])
    return node


def merkle_manifest(documents: DataFrame, found: dict[str, Column] | None = None, group_col: str = "lang", id_col: str = "doc_id", columns: tuple[str, ...] = FIELDS) -> DataFrame:
    """(id, leaf, subroot, root, proof_sha256, folded_root, verified) for every row.

    ``leaf`` is the hash of ``columns``; ``subroot`` that of the row's group
    and ``root`` that of the table; ``proof_sha256`` is the digest of all
    siblings on the way there. ``found`` gives columns as they are read back
    now: the row is verified if its hash with them still leads to the root.

    Null values, null groups and empty texts are hashed as such. Rows without
    an id have no place in the order, so the manifest doesn't cover them: they
    get their leaf only and aren't verified. Rows that share a group and an id
    are leaves side by side, by ascending hash.
    """
    values = {name: F.col(f"`{name}`") for name in columns}
    now = leaf_hash(*(values | (found or {})).values())
    group = F.col(f"`{group_col}`").cast("string")
    rows = documents.select(
        F.coalesce(F.concat(F.lit("+"), group), F.lit("")).alias("tree"),
        F.col(f"`{id_col}`").cast("long").alias("id"),
        leaf_hash(*values.values()).alias("node"),
        (now if found else F.lit(None).cast("string")).alias("found"),
    )
    leaves = ranked(rows.where("id is not null"))

    groups = climb(leaves)
    subroots = materialize(groups.where("slot = 0").select(F.col("tree").alias("group"), F.col("root").alias("node")))
    placed = running_totals(subroots, [F.col("group")], position="place").select(
        F.lit("").alias("tree"), (F.col("place") - 1).alias("slot"), F.lit(subroots.count()).cast("long").alias("size"), "node", "group"
    )
    placed = materialize(placed)
    of_group = placed.select("slot", "group").join(with_paths(placed, climb(placed)), "slot").select(F.col("group").alias("tree"), F.col("root").alias("whole"), F.col("path").alias("last"))
    above = groups.join(of_group, "tree").select("tree", F.col("slot").alias("block"), "root", "whole", F.concat("path", "last").alias("path"))

    def proofs(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        at, steps = slot_array(rows)
        top = above.iloc[0]
        upper = [(step["left"], step["right"]) for step in top["path"]]
        out = []
        for row_id, node, now, place in zip(rows["id"], rows["node"], rows["found"], at, strict=True):
            path = siblings(steps, place) + upper
            end = folded(now or node, path)
            out.append((row_id, node, top["root"], top["whole"], digest([a + b for a, b in path]), end, end == top["whole"]))
        return pd.DataFrame(out, columns=["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    schema = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    covered = in_blocks(leaves).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInPandas(proofs, schema)
    outside = rows.where("id is null").select("id", F.col("node").alias("leaf"), F.lit(False).alias("verified"))
    return covered.unionByName(outside, allowMissingColumns=True).withColumnRenamed("id", id_col)
