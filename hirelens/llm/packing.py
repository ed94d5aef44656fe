"""Packing token sequences by cutting-stock column generation.

Documents are cut into whole sequences of ``capacity`` tokens and a rest.  How
the rests share sequences is a cutting-stock problem over the histogram of
their lengths: a linear program chooses how often each pattern of lengths is
used, and a knapsack over its prices proposes the next pattern until none
helps.  Every task then fills the patterns, scaled to its own documents and
rounded down, with documents ranked by length.  What is left is packed largest
first, and a document is cut to close a gap.

Only the histogram, at most one row per length class, reaches the driver.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.bpe import BytePairEncoder
from hirelens.llm.texts import map_values, once_per_worker, or_empty, store

# Words up to this many bytes are merged without a queue.
SHORT_WORD = 48
# Classes of rest lengths in the linear program.
LENGTH_CLASSES = 128
# Gaps from this many tokens on are closed by cutting a document.
SMALLEST_CUT = 16
# A task packs this many documents or tokens at a time.
DOCUMENTS_AT_A_TIME = 8192
TOKENS_AT_A_TIME = 16_000_000

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def price_pattern(prices: np.ndarray, sizes: np.ndarray, classes: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits into ``classes`` units."""
    best = np.zeros(classes + 1)
    taken = np.full(classes + 1, -1)
    for room in range(1, classes + 1):
        fitting = int(np.searchsorted(sizes, room, "right"))
        best[room] = best[room - 1]
        if fitting:
            values = best[room - sizes[:fitting]] + prices[:fitting]
            item = int(values.argmax())
            if values[item] > best[room]:
                best[room], taken[room] = values[item], item
    pattern, room = np.zeros(len(sizes)), classes
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return best[classes], pattern


def solve_patterns(histogram: dict[int, int], classes: int = LENGTH_CLASSES,
                   tolerance: float = 1e-3) -> list[tuple[dict[int, int], float]]:
    """Patterns and how often each is used, covering ``histogram`` with few sequences.

    ``histogram`` counts the items by size in units, ``classes`` units filling
    a sequence.  A revised simplex keeps the basis inverse; it ends when the
    bound from the knapsack's value is within ``tolerance`` of the optimum.
    """
    sizes = np.array(sorted(histogram), int)
    if not len(sizes):
        return []
    demand = np.array([histogram[s] for s in sizes], float)
    basis = np.diag((classes // sizes).astype(float))
    inverse = np.diag(1 / basis.diagonal())
    used = inverse @ demand
    for _ in range(60 * len(sizes)):
        prices = inverse.sum(axis=0)
        value, pattern = price_pattern(prices, sizes, classes)
        if value <= 1 + tolerance:
            break
        column = inverse @ pattern
        rows = np.flatnonzero(column > 1e-9)
        row = rows[np.argmin(used[rows] / column[rows])]
        step = max(used[row], 0) / column[row]
        used -= step * column
        used[row] = step
        inverse[row] /= column[row]
        others = np.arange(len(sizes)) != row
        inverse[others] -= np.outer(column[others], inverse[row])
        basis[:, row] = pattern
    return [({int(sizes[i]): int(n) for i, n in enumerate(basis[:, j]) if n}, float(used[j]))
            for j in range(len(sizes)) if used[j] > 0]


def plan_rests(lengths: np.ndarray, patterns: list, share: float, capacity: int,
               classes: int = LENGTH_CLASSES) -> list[list[tuple[int, int, int]]]:
    """Sequences of (item, start, length) that hold every token of the items once.

    ``share`` is this group's part of all items that the patterns were made for.
    """
    unit = capacity // classes
    ranked = defaultdict(list)
    for item in np.argsort(lengths, kind="stable"):
        if lengths[item]:
            ranked[int(-(-lengths[item] // unit))].append(int(item))
    sequences = []
    for pattern, times in patterns:
        fitting = min(len(ranked[size]) // n for size, n in pattern.items())
        for _ in range(min(int(times * share), fitting)):
            sequences.append([(item, 0, int(lengths[item])) for size, n in pattern.items()
                              for item in [ranked[size].pop() for _ in range(n)]])
    waiting = sorted((int(lengths[i]), i, 0) for items in ranked.values() for i in items)
    gaps = [capacity - sum(x[2] for x in s) for s in sequences]
    while waiting:
        sequences.append([])
        gaps.append(capacity)
        while waiting and gaps[-1] >= SMALLEST_CUT:
            # The longest that fits, or else a part of the shortest.
            place = _last_fitting(waiting, gaps[-1])
            size, item, start = waiting.pop(max(place, 0))
            taken = min(size, gaps[-1])
            sequences[-1].append((item, start, taken))
            gaps[-1] -= taken
            if taken < size:
                rest = size - taken, item, start + taken
                waiting.insert(_last_fitting(waiting, rest[0]) + 1, rest)
    return sequences


def _last_fitting(waiting: list, room: int) -> int:
    low, high = 0, len(waiting)
    while low < high:
        middle = (low + high) // 2
        if waiting[middle][0] <= room:
            low = middle + 1
        else:
            high = middle
    return low - 1


class ShortWordEncoder(BytePairEncoder):
    """Gives the same ids, but looks for a short word's next merge in a plain list of ranks."""

    def merge(self, symbols: list[int]) -> list[int]:
        if len(symbols) > SHORT_WORD:
            return super().merge(symbols)
        never = len(self.merged)
        rank_of = self.merges.get
        ranks = [rank_of(a << 32 | b, never) for a, b in zip(symbols, symbols[1:])]
        while ranks and (rank := min(ranks)) < never:
            left = ranks.index(rank)
            symbols[left] = merged = self.merged[rank]
            del symbols[left + 1], ranks[left]
            if left < len(ranks):
                ranks[left] = rank_of(merged << 32 | symbols[left + 1], never)
            if left:
                ranks[left - 1] = rank_of(symbols[left - 1] << 32 | merged, never)
        return symbols


def encoder(path: str) -> ShortWordEncoder:
    """The encoder of a vocabulary file, loaded once per Python worker."""
    return once_per_worker("ShortWordEncoder", path, ShortWordEncoder)


def tokenize_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``tokens``: each text's ids and ``end_id``, 32-bit little-endian."""
    def make():
        coder, end = encoder(tokenizer_path), np.uint32(end_id).astype("<u4").tobytes()

        def work(texts: list[str]) -> list:
            tokens = [coder.encode_bytes(text) + end for text in texts]
            return [[len(t) // 4 for t in tokens], tokens]
        return work

    filled = docs.select("doc_id", or_empty("text").alias("text"))
    return map_values(filled, ["doc_id"], "text", "n_tokens long, tokens binary", make)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1,
                   capacity: int = 2048) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``capacity`` tokens.

    Every text is followed by ``end_id``; a null or empty text is that id alone.
    Returns one row per piece of a document: ``start`` and ``length`` in its
    document, the ``ids`` (32-bit little-endian), ``doc_tokens``, and its
    ``offset`` in ``sequence_id``, without gaps.  Rows with equal ids are packed
    as documents of their own; other columns are ignored.
    """
    encoded = store(tokenize_documents(docs, tokenizer_path, end_id), "packing")
    unit = capacity // LENGTH_CLASSES
    size = F.ceil((F.col("n_tokens") % capacity) / unit)
    histogram = {r[0]: r[1] for r in encoded.groupBy(size).count().collect()}
    total = sum(histogram.values())
    histogram.pop(0, None)
    patterns = solve_patterns(histogram)

    def pack(rows: list[tuple[int, bytes]], first: int) -> tuple[list, int]:
        """The pieces of some documents, and the next free sequence number."""
        whole = [len(t) // 4 // capacity * capacity for _, t in rows]
        rests = np.array([len(t) // 4 - w for (_, t), w in zip(rows, whole)])
        pieces = []
        for i, end in enumerate(whole):
            for start in range(0, end, capacity):
                pieces.append((i, start, capacity, first, 0))
                first += 1
        for sequence in plan_rests(rests, patterns, len(rows) / total, capacity):
            offset = 0
            for i, start, length in sequence:
                pieces.append((i, whole[i] + start, length, first, offset))
                offset += length
            first += 1
        return [(rows[i][0], start, length, rows[i][1][4 * start:4 * (start + length)],
                 len(rows[i][1]) // 4, sequence, offset)
                for i, start, length, sequence, offset in pieces], first

    names = [f.split(" ")[0] for f in PIECES.split(", ")]
    types = [pa.binary() if n == "ids" else pa.int64() for n in names]

    def run(batches):
        following = TaskContext.get().partitionId() << 40
        rows, tokens = [], 0
        for batch in batches:
            for doc_id, ids in zip(*(c.to_pylist() for c in batch.columns)):
                rows.append((doc_id, ids))
                tokens += len(ids) // 4
                if len(rows) == DOCUMENTS_AT_A_TIME or tokens >= TOKENS_AT_A_TIME:
                    pieces, following = pack(rows, following)
                    yield from _batches(pieces, names, types)
                    rows, tokens = [], 0
        if rows:
            yield from _batches(pack(rows, following)[0], names, types)

    return encoded.select("doc_id", "tokens").mapInArrow(run, PIECES)


def _batches(rows: list[tuple], names: list[str], types: list[pa.DataType]):
    for start in range(0, len(rows), 4096):
        columns = zip(*rows[start:start + 4096])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
