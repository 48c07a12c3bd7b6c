"""Ranked full-text search over whole collections with Block-Max MaxScore.

Every task turns its documents into shards: an inverted index of the terms
that the queries use, with postings in compressed blocks. A block's header has
its last document, its highest term frequency and its shortest document, which
bound what the term can add to any score in it.

A search keeps the k best documents of its task so far. It reads the lists of
the terms that can add most, until the others together can't lift a new
document into the k best. On those others it only looks up the documents
found, and only in blocks whose bound could still make the difference; other
blocks are never decompressed. The heaps of all tasks are merged at the end.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formlake.llm.common import blank_slices, sum_vectors
from formlake.session import materialize

#: Documents in a shard, and postings in a block, at most.
SHARD = 1 << 14
BLOCK = 256
#: Bytes of query text that are searched for in one go.
QUERY_BYTES = 16 << 20
#: Letters and digits as lower case, everything else in ASCII as a blank.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
SCALE = 1_000_000_000


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    for part in blank_slices((text or "").encode("utf-8", "surrogatepass").translate(FOLDED)):
        yield part.split()


def contribution(tf: np.ndarray, length: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What one occurrence in the query of a term of weight 1 adds to a score.

    Grows with the term's frequency and falls with the document's length.
    """
    m = 25 + (75 * length * n_docs) // n_terms
    return (SCALE * tf) // (1000 * tf + 8 * m)


@dataclass
class Postings:
    """A term's documents in a shard, in blocks of ascending places."""

    last: np.ndarray
    most: np.ndarray
    shortest: np.ndarray
    blocks: list[bytes]

    @classmethod
    def pack(cls, places: np.ndarray, tf: np.ndarray, lengths: np.ndarray) -> Postings:
        starts = np.arange(0, len(places), BLOCK)
        blocks = [zlib.compress(places[i : i + BLOCK].astype(np.uint16).tobytes() + tf[i : i + BLOCK].astype(np.uint32).tobytes(), 1) for i in starts]
        return cls(places[np.append(starts[1:], len(places)) - 1], np.maximum.reduceat(tf, starts), np.minimum.reduceat(lengths[places], starts), blocks)

    def read(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and term frequencies in the blocks ``wanted``."""
        raw = [zlib.decompress(self.blocks[i]) for i in wanted]
        places = [np.frombuffer(r, dtype=np.uint16, count=len(r) // 6) for r in raw]
        tf = [np.frombuffer(r, dtype=np.uint32, offset=len(r) // 3) for r in raw]
        return np.concatenate(places).astype(np.int64), np.concatenate(tf).astype(np.int64)


@dataclass
class Shard:
    ids: np.ndarray
    lengths: np.ndarray
    terms: dict[int, Postings]


def build_shard(ids: list[int], lengths: list[int], found: list[dict[int, int]]) -> Shard:
    """From the query terms, by number, and their frequency in each document.

    Documents are placed by length, so those in a block are about as long as
    each other and its bound is tight.
    """
    sizes = np.array(lengths, dtype=np.int64)
    by_length = np.argsort(sizes, kind="stable")
    ids, sizes, found = np.array(ids, dtype=np.int64)[by_length], sizes[by_length], [found[i] for i in by_length]
    place = np.repeat(np.arange(len(found)), [len(f) for f in found])
    term = np.fromiter((t for f in found for t in f), dtype=np.int64, count=len(place))
    tf = np.fromiter((n for f in found for n in f.values()), dtype=np.int64, count=len(place))
    order = np.argsort(term, kind="stable")
    term, place, tf = term[order], place[order], tf[order]
    starts = np.flatnonzero(np.diff(term, prepend=-1))
    stops = np.append(starts, len(term))[1:]
    return Shard(ids, sizes, {int(term[a]): Postings.pack(place[a:b], tf[a:b], sizes) for a, b in zip(starts, stops, strict=True)})


def index_documents(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(shard, counts): an index of ``documents`` (id, text), and for each shard
    the documents with each term, those with any term at all, and their terms."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def packed(ids: list, lengths: list, found: list, totals: np.ndarray) -> pd.DataFrame:
        for of_document in found:
            totals[list(of_document)] += 1
        return pd.DataFrame({"shard": [pickle.dumps(build_shard(ids, lengths, found))], "counts": [totals.tobytes()]})

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        ids, lengths, found, totals = [], [], [], np.zeros(len(known) + 2)
        for batch in batches:
            for row_id, text in zip(batch["id"], batch["text"], strict=True):
                counts, length = Counter(), 0
                for terms in terms_of(text):
                    counts.update(terms)
                    length += len(terms)
                if not length:
                    continue
                totals[-2:] += 1, length
                ids.append(row_id)
                lengths.append(length)
                found.append({known[t]: n for t, n in counts.items() if t in known})
                if len(ids) == SHARD:
                    yield packed(ids, lengths, found, totals)
                    ids, lengths, found, totals = [], [], [], np.zeros(len(known) + 2)
        if ids:
            yield packed(ids, lengths, found, totals)

    return materialize(documents.mapInPandas(indexed, "shard binary, counts binary"))


def kth_largest(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


@dataclass
class Heap:
    """The best documents of a query so far, best first; the smaller id wins a tie."""

    k: int
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=np.int64))

    def least(self) -> int:
        """The score that a document must reach to get in."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def push(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
        best = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[best], scores[best]


@dataclass
class Searcher:
    """``weights`` by number of term, over all documents."""

    weights: np.ndarray
    n_docs: int
    n_terms: int

    def added(self, tf: np.ndarray, length: np.ndarray, factor: int) -> np.ndarray:
        return factor * contribution(tf, length, self.n_docs, self.n_terms)

    def search(self, shard: Shard, query: dict[int, int], heap: Heap) -> None:
        """Put the best documents of ``shard`` for ``query`` (term: occurrences) into ``heap``."""
        lists = []
        for term, times in query.items():
            if term in shard.terms and self.weights[term]:
                postings, factor = shard.terms[term], times * int(self.weights[term])
                bounds = self.added(postings.most, postings.shortest, factor)
                lists.append((int(bounds.max()), postings, factor, bounds))
        lists.sort(key=lambda entry: -entry[0])
        rest = sum(entry[0] for entry in lists)
        scores = np.zeros(len(shard.ids), dtype=np.int64)
        least = heap.least()
        while lists and rest >= least:
            most, postings, factor, _ = lists.pop(0)
            places, tf = postings.read(np.arange(len(postings.blocks)))
            scores[places] += self.added(tf, shard.lengths[places], factor)
            rest -= most
            least = max(least, kth_largest(scores[places], heap.k))

        found = np.flatnonzero((scores > 0) & (scores + rest >= least))
        # What the blocks that hold a document allow it to gain, list by list.
        block_of = [np.searchsorted(postings.last, found) for _, postings, _, _ in lists]
        gains = [np.append(bounds, 0)[block] for (_, _, _, bounds), block in zip(lists, block_of, strict=True)]
        ahead = sum(gains, np.zeros(len(found), dtype=np.int64))
        for (_, postings, factor, _), block, gain in zip(lists, block_of, gains, strict=True):
            open_ = (scores[found] + ahead >= least) & (gain > 0)
            ahead = ahead - gain
            if open_.any():
                places, tf = postings.read(np.unique(block[open_]))
                hit = np.isin(places, found[open_], assume_unique=True)
                places, tf = places[hit], tf[hit]
                scores[places] += self.added(tf, shard.lengths[places], factor)
                least = max(least, kth_largest(scores[found], heap.k))
        best = found[scores[found] >= least]
        heap.push(shard.ids[best], scores[best])


def search_block(documents: DataFrame, queries: list[tuple[int, str]], k: int) -> DataFrame:
    """(query, id, score): the k best documents of every task for each query."""
    texts = {number: Counter(t for terms in terms_of(text) for t in terms) for number, text in queries}
    vocabulary = {term: at for at, term in enumerate(sorted(set().union(*texts.values())))}
    asked = {number: {vocabulary[t]: n for t, n in counts.items()} for number, counts in texts.items()}

    index = index_documents(documents, vocabulary)
    *df, n_docs, n_terms = sum_vectors(index, "counts", len(vocabulary) + 2)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df], dtype=np.int64)
    shared = documents.sparkSession.sparkContext.broadcast((Searcher(weights, int(n_docs), int(n_terms)), asked))

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        searcher, asked = shared.value
        heaps = {number: Heap(k) for number in asked}
        for batch in batches:
            for packed in batch["shard"]:
                shard = pickle.loads(packed)
                for number, query in asked.items():
                    searcher.search(shard, query, heaps[number])
        for number, heap in heaps.items():
            yield pd.DataFrame({"query": number, "id": heap.ids, "score": heap.scores})

    return index.select("shard").mapInPandas(searched, "query long, id long, score long")


def ranked_search(
    documents: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text", k: int = 10
) -> DataFrame:
    """(query id, rank, id, score): the k best documents for each row of ``queries``.

    Whole texts on both sides. Terms weigh more the fewer documents have them,
    and count less the longer a document is; a term repeated in a query counts
    each time. Equal scores rank by ascending id. Null and empty texts have no
    terms: such a query has no result, and such a document is never found and
    counts in no statistic. A document without an id is never found either.
    Repeated query rows count once. Queries are searched for in blocks of
    ``QUERY_BYTES``, each with its own pass over the documents.
    """
    asked = queries.select(F.col(f"`{query_id_col}`").alias("query_id"), F.col(f"`{query_text_col}`").alias("query_text")).distinct()
    asked = materialize(asked.where("query_text is not null").withColumn("query", F.monotonically_increasing_id()))
    n_blocks = 1 + (asked.agg(F.sum(F.octet_length("query_text"))).first()[0] or 0) // QUERY_BYTES
    texts = documents.where(F.col(f"`{id_col}`").isNotNull()).select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    found = None
    for block in range(n_blocks):
        rows = asked.where(F.pmod(F.xxhash64("query"), F.lit(n_blocks)) == block).select("query", "query_text").collect()
        part = search_block(texts, [tuple(row) for row in rows], k)
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(asked, "query").select(F.col("query_id").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
