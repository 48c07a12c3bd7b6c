"""Quality rules on how much of a text repeats itself.

Every word gets a rolling hash; runs of several lengths get theirs from it, a
length at a time. What is measured is coverage: the words, and their
characters, that lie inside a run found more than once. The limits on the
share of repeated characters are those published for large web corpora.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from formlake.llm.common import blank_slices
from formlake.llm.near_duplicates import FACTOR, mixed, powers

#: The window of the plain rule on repeated words.
WINDOW = 5
#: Largest share of characters in repeated runs, by the run's length in words.
RUN_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20
#: Most symbols for each word.
SYMBOL_LIMIT = 0.10
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
BLANKS = np.isin(np.arange(256), np.frombuffer(b" \t\n\x0b\x0c\r", dtype=np.uint8))
#: Bytes that start a character in UTF-8.
FIRST_BYTES = (np.arange(256) & 0xC0) != 0x80

COLUMNS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "line_share": "double",
    "run_share": "double",
    "base_failed": "boolean",
    "kept": "boolean",
}


def hashed_words(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash and the number of characters of each word of a UTF-8 text."""
    hashes, sizes = [np.empty(0, dtype=np.uint64)], [np.empty(0, dtype=np.int64)]
    for part in blank_slices(raw):
        codes = np.frombuffer(part, dtype=np.uint8)
        visible = ~BLANKS[codes]
        edges = np.flatnonzero(np.diff(visible, prepend=False, append=False))
        if not len(edges):
            continue
        lengths = edges[1::2] - edges[::2]
        first = np.cumsum(lengths) - lengths
        within = np.arange(lengths.sum()) - np.repeat(first, lengths)
        codes = codes[visible]
        hashes.append(mixed(np.add.reduceat((codes.astype(np.uint64) + np.uint64(1)) * powers(lengths.max())[within], first)))
        sizes.append(np.add.reduceat(FIRST_BYTES[codes].astype(np.int64), first))
    return np.concatenate(hashes), np.concatenate(sizes)


def covered(runs: np.ndarray, size: int, keep_first: bool) -> np.ndarray:
    """Which words lie in a run of ``size`` words that is found more than once.

    With ``keep_first``, the first occurrence of a run does not count.
    """
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    repeated = np.zeros(len(runs), dtype=bool)
    repeated[order[1:][same]] = True
    if not keep_first:
        repeated[order[:-1][same]] = True
    change = np.zeros(len(runs) + size, dtype=np.int64)
    change[:-size] += repeated
    change[size:] -= repeated
    return np.cumsum(change)[:-1] > 0


def repeated_lines(text: str) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and the characters in them."""
    seen, n, chars = set(), 0, 0
    for line in text.split("\n"):
        if bare := line.strip(" \t\x0b\x0c\r"):
            if line in seen:
                n, chars = n + 1, chars + len(bare)
            seen.add(line)
    return n, chars


def measure(text: str | None) -> tuple:
    """The values of ``COLUMNS`` for one whole text."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words, sizes = hashed_words(raw)
    n, chars = len(words), int(sizes.sum())
    n_symbols = int(sum(SYMBOLS[np.frombuffer(part, dtype=np.uint8)].sum() for part in blank_slices(raw)))
    n_lines, line_chars = repeated_lines(text)
    line_share = line_chars / len(text) if text else 0.0
    n_repeat, excess, run_share = 0, False, 0.0
    runs = words
    for size in range(2, max(RUN_LIMITS) + 1):
        if size > n:
            break
        runs = runs[:-1] * FACTOR + words[size - 1 :]
        if size == WINDOW:
            n_repeat = int(covered(runs, size, keep_first=False).sum())
            if not n_repeat:
                break  # Longer runs hold shorter ones, so none repeats.
        if size in RUN_LIMITS:
            share = sizes[covered(runs, size, keep_first=True)].sum() / chars
            run_share = max(run_share, float(share))
            excess |= share > RUN_LIMITS[size]
    base_failed = n < 10 or 100 * n_repeat > 20 * n
    kept = not (base_failed or excess or line_share > LINE_LIMIT or n_symbols > SYMBOL_LIMIT * n)
    return n, chars, n_symbols, n_lines, n_repeat, line_share, run_share, base_failed, bool(kept)


def judge_repetition(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, *COLUMNS) for every whole text.

    Words are what white space (blank, tab to carriage return) separates, as
    written. ``n_repeat_words`` are the words in runs of five found twice or
    more, ``run_share`` is the largest share of characters in further
    occurrences of a run of five to ten words, and ``line_share`` that in
    lines equal to an earlier one. A text fails the plain rule with fewer than
    ten words or more than a fifth of them repeated; it is kept if no share is
    above its limit either, nor the number of symbols for each word. A null or empty text has no words and fails.
    Every input row gives one row.
    """

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame([measure(text) for text in batch["text"]], columns=list(COLUMNS))
            out.insert(0, "id", batch["id"].array)
            yield out

    kind = documents.schema[id_col].dataType.simpleString()
    fields = ", ".join(f"{name} {kind}" for name, kind in COLUMNS.items())
    return documents.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text").mapInPandas(judged, f"id {kind}, {fields}").withColumnRenamed("id", id_col)
