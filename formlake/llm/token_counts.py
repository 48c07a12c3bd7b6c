"""Word-piece counts of texts by greedy longest match in linear time.

The pieces of a vocabulary form a trie. Every trie node also knows the node
that is left when the longest piece on its path has been cut off (its
failure link) and how many pieces that cuts. Reading a word then takes one
step for each character, and the number of pieces is a sum of stored counts:
no piece is ever built, and no character is read twice.

A word's last character is a symbol of its own, so a piece that ends a word
never matches inside one.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

#: Runs of letters, single digits, runs of other visible characters.
WORDS = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+")
WORD_END = "</w>"
#: Added to the code of a byte that ends a word.
END = 256
#: Words whose counts a task remembers before it starts afresh.
MEMORY = 500_000


@dataclass(frozen=True)
class PieceCounter:
    """Counts the pieces of words. ``steps`` maps (node * 512 + symbol) to the
    next node, ``links`` and ``cuts`` hold each node's failure link and the
    number of pieces cut on the way there. Node 0 is the root."""

    steps: dict[int, int]
    links: list[int]
    cuts: list[int]

    @classmethod
    def build(cls, pieces: Iterable[tuple[bytes, bool]]) -> PieceCounter:
        """From (bytes, ends a word) pairs."""
        steps: dict[int, int] = {}
        paths: list[tuple[int, int]] = [(0, 0)]
        final = {0: False}
        for raw, ends in pieces:
            node = 0
            for i, symbol in enumerate(raw):
                symbol += END * (ends and i == len(raw) - 1)
                key = node * 512 + symbol
                if key not in steps:
                    steps[key] = len(paths)
                    paths.append((node, symbol))
                    final[len(paths) - 1] = False
                node = steps[key]
            if node:
                final[node] = True
        depth = [0] * len(paths)
        for node in range(1, len(paths)):
            depth[node] = depth[paths[node][0]] + 1
        links, cuts = [-1] * len(paths), [0] * len(paths)
        for node in sorted(range(1, len(paths)), key=depth.__getitem__):
            parent, symbol = paths[node]
            if final[node]:
                links[node], cuts[node] = 0, 1
                continue
            at, cut = links[parent], cuts[parent]
            while at >= 0 and at * 512 + symbol not in steps:
                cut, at = cut + cuts[at], links[at]
            if at >= 0:
                links[node], cuts[node] = steps[at * 512 + symbol], cut
        return cls(steps, links, cuts)

    def count(self, word: str) -> int:
        """The number of pieces; 0 if the vocabulary cannot spell the word."""
        raw = word.encode("utf-8", "surrogatepass")
        steps, links, cuts = self.steps, self.links, self.cuts
        node = total = 0
        last = len(raw) - 1
        for i, symbol in enumerate(raw):
            if i == last:
                symbol += END
            while (after := steps.get(node * 512 + symbol)) is None:
                total += cuts[node]
                node = links[node]
                if node < 0:
                    return 0
            node = after
        while node > 0:
            total += cuts[node]
            node = links[node]
        return total if node == 0 else 0


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters stand for themselves, the others follow
    from code 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def load_pieces(path: str) -> list[tuple[bytes, bool]]:
    """The pieces of a byte-level vocabulary file (JSON) with word ends.

    Special tokens, which never come from text, are left out.
    """
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    special = {token["content"] for token in data.get("added_tokens", [])}
    codes = printable_bytes()
    return [
        (bytes(codes[c] for c in piece.removesuffix(WORD_END)), piece.endswith(WORD_END))
        for piece in data["model"]["vocab"]
        if piece not in special
    ]


def count_tokens(
    spark: SparkSession, documents: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokens and words of every whole text: (id, n_tokens, n_words, n_unknown).

    Texts are lower-cased and cut into words (``WORDS``); white space costs
    nothing. A word that the vocabulary cannot spell is one unknown token.
    A null or empty text has no tokens. Every input row gives one row, so
    repeated ids stay repeated. The vocabulary is a file of fixed size that
    the driver reads and sends to each executor once; by default it is
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counter = spark.sparkContext.broadcast(PieceCounter.build(load_pieces(vocabulary)))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = Counter(WORDS.findall(text.lower())) if text else {}
                tokens = unknown = 0
                for word, times in words.items():
                    if (pieces := known.get(word)) is None:
                        if len(known) >= MEMORY:
                            known.clear()
                        pieces = known[word] = counter.value.count(word)
                    tokens += times * (pieces or 1)
                    unknown += 0 if pieces else times
                rows.append((tokens, sum(words.values()), unknown))
            out = pd.DataFrame(rows, columns=["n_tokens", "n_words", "n_unknown"], dtype="int64")
            out.insert(0, "id", batch["id"].array)
            yield out

    kind = documents.schema[id_col].dataType.simpleString()
    return (
        documents.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")
        .mapInPandas(counted, f"id {kind}, n_tokens long, n_words long, n_unknown long")
        .withColumnRenamed("id", id_col)
    )
