"""Nearest vectors by greedy search in neighbour graphs.

The vectors are dealt to shards of a few thousand. In each shard a neighbour
graph starts from random blocks and is then improved by joining neighbours
with their neighbours (NN-descent): whoever is near a near vector is probably
near as well. A query walks every shard's graph greedily from a set of entry
points, always on from the best vectors found so far, and its best finds of
all shards are merged.

Equal vectors are one node of a graph, so a crowd of copies cannot fill
everyone's neighbour list.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formlake.session import materialize

#: Vectors in a shard, about.
SHARD = 8192
#: Vectors that the first neighbours of a vector are chosen from, twice.
BLOCK = 512
NEAR, REVERSE, ROUNDS = 20, 12, 5
#: Vectors that a search keeps, starts from, and walks on from at a time.
WIDTH, ENTRIES, STEP = 200, 256, 24
QUERIES_IN_TASK = 20_000


def usable_vectors(embeddings: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) without missing ids and vectors that are null, empty
    or zero, have null or non-finite components, or a length of their own."""
    rows = embeddings.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = rows.where("vec_id is not null and size(vector) > 0").where(F.forall("vector", number) & F.exists("vector", lambda x: x != 0))
    lengths = good.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").limit(1)
    return good.join(F.broadcast(lengths.select("length")), F.size("vector") == F.col("length"), "left_semi").distinct()


def graph_nodes(vectors: DataFrame, copies: int) -> DataFrame:
    """(shard, place, vector, members): one row for each different vector with
    the ``copies`` smallest ids that have it; places count from 0 in a shard."""
    of_vector = Window.partitionBy("vector").orderBy("vec_id")
    nodes = materialize(
        vectors.withColumn("rank", F.row_number().over(of_vector)).where(F.col("rank") <= copies).groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("members"))
    )
    shards = nodes.count() // SHARD + 1
    placed = nodes.withColumn("shard", F.pmod(F.xxhash64(F.col("members")[0]), F.lit(shards)).cast("int"))
    return materialize(placed.withColumn("place", F.row_number().over(Window.partitionBy("shard").orderBy(F.col("members")[0])) - 1))


def first_neighbours(shard: pd.DataFrame) -> pd.DataFrame:
    """The best of two random blocks for each node."""
    shard = shard.sort_values("place", ignore_index=True)
    vectors = np.stack(shard["vector"].to_numpy())
    near: list[list[int]] = [[] for _ in vectors]
    for turn in range(2):
        order = np.random.default_rng(turn).permutation(len(vectors))
        for block in np.array_split(order, len(vectors) // BLOCK + 1):
            scores = vectors[block] @ vectors[block].T
            np.fill_diagonal(scores, -np.inf)
            for node, best in zip(block, np.argsort(-scores, axis=1)[:, : min(NEAR // 2, len(block) - 1)], strict=True):
                near[node] += [other for other in block[best].tolist() if other not in near[node]]
    return pd.DataFrame({"shard": shard["shard"], "place": shard["place"], "near": near})


def closest_candidates(shard: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
    """For each node its ``NEAR`` best candidates, best first."""
    vectors = np.stack(shard.sort_values("place")["vector"].to_numpy())
    near = []
    for place, others in zip(candidates["place"], candidates["others"], strict=True):
        others = others[others != place]
        near.append(others[np.argsort(-(vectors[others] @ vectors[place]), kind="stable")[:NEAR]].tolist())
    return pd.DataFrame({"shard": candidates["shard"], "place": candidates["place"], "near": near})


def both_ways(graph: DataFrame) -> DataFrame:
    """(shard, place, linked): each node's neighbours, and the ``REVERSE``
    nodes that rank it highest among theirs."""
    links = graph.select("shard", "place", F.posexplode("near").alias("rank", "other"))
    back = Window.partitionBy("shard", "other").orderBy("rank", "place")
    reverse = links.withColumn("turn", F.row_number().over(back)).where(F.col("turn") <= REVERSE)
    both = links.select("shard", "place", "other").unionAll(reverse.select("shard", F.col("other").alias("place"), F.col("place").alias("other")))
    return both.groupBy("shard", "place").agg(F.collect_set("other").alias("linked"))


def build_graph(nodes: DataFrame) -> DataFrame:
    """(shard, place, linked) of the neighbour graph of each shard."""
    kind = "shard int, place int, near array<int>"
    graph = materialize(nodes.select("shard", "place", "vector").groupBy("shard").applyInPandas(first_neighbours, kind))
    for _ in range(ROUNDS):
        linked = materialize(both_ways(graph))
        others = linked.select("shard", F.col("place").alias("other"), F.col("linked").alias("beyond"))
        candidates = (
            linked.select("shard", "place", F.explode("linked").alias("other"))
            .join(others, ["shard", "other"])
            .groupBy("shard", "place")
            .agg(F.array_distinct(F.concat(F.flatten(F.collect_list("beyond")), F.collect_list("other"))).alias("others"))
        )
        vectors = nodes.select("shard", "place", "vector").groupBy("shard")
        graph = materialize(vectors.cogroup(candidates.groupBy("shard")).applyInPandas(closest_candidates, kind))
    return materialize(both_ways(graph))


def walk(query: np.ndarray, vectors: np.ndarray, linked: list[np.ndarray], entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places and scores of the best vectors that a greedy search finds."""
    seen, done = np.zeros(len(vectors), dtype=bool), np.zeros(len(vectors), dtype=bool)
    seen[entries] = True
    places, scores = entries, vectors[entries] @ query
    while True:
        best = np.argsort(-scores, kind="stable")[:WIDTH]
        places, scores = places[best], scores[best]
        if not len(onward := places[~done[places]][:STEP]):
            return places, scores
        done[onward] = True
        new = np.unique(np.concatenate([linked[place] for place in onward]))
        new = new[~seen[new]]
        seen[new] = True
        places, scores = np.concatenate([places, new]), np.concatenate([scores, vectors[new] @ query])


def search_graphs(nodes: DataFrame, graph: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best finds of each query
    (query_id, query) in all shards, itself left out."""
    blocks = queries.count() // QUERIES_IN_TASK + 1
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    shards = nodes.select("shard").distinct()
    asked = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).join(F.broadcast(shards))
    index = nodes.join(graph, ["shard", "place"], "left").withColumn("block", every_block)

    def searched(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        index = index.sort_values("place")
        vectors = np.stack(index["vector"].to_numpy())
        linked = [np.empty(0, dtype=int) if x is None else np.asarray(x) for x in index["linked"]]
        members = index["members"].to_numpy()
        entries = np.random.default_rng(0).permutation(len(vectors))[:ENTRIES]
        rows = []
        for query_id, vector in zip(asked["query_id"], asked["query"], strict=True):
            places, scores = walk(vector, vectors, linked, entries)
            found = [(query_id, int(i), float(s)) for p, s in zip(places[: k + 1], scores, strict=False) for i in members[p] if i != query_id]
            rows += sorted(found, key=lambda row: (-row[2], row[1]))[:k]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    keys = ["shard", "block"]
    found = index.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(searched, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(embeddings: DataFrame, every: int = 20, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each one whose id ``every`` divides.

    Nearness is the inner product in double precision; equally near ones come
    in the order of their ids. A query with fewer than ``k`` others gets them
    all. Vectors that ``usable_vectors`` leaves out take no part.
    """
    vectors = materialize(usable_vectors(embeddings, id_col, vector_col))
    nodes = graph_nodes(vectors, k + 1)
    queries = vectors.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    return search_graphs(nodes, build_graph(nodes), queries, k)
