"""Byte-pair encoding and decoding with a queue of merges over linked symbols.

A word starts as one symbol per byte.  Each pair of neighbours that the
vocabulary can merge goes into a priority queue by merge rank, then position.
Merging relinks the neighbours and queues the two new pairs; entries whose
symbols have changed since are skipped when they come up.  This takes
O(n log n) for a word of n bytes, so long unbroken texts are no special case.
"""

from __future__ import annotations

import heapq
import json
import re
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hirelens.llm.texts import map_values, once_per_worker, or_empty

# Words remembered per Python worker; the memory is emptied when it is full.
REMEMBERED_WORDS = 1_200_000
# Longer words are rarely seen again and are not remembered.
LONGEST_REMEMBERED = 64
# Separators for str.split() that the vocabulary treats as symbols of their own.
NOT_SPACES = "\x1c\x1d\x1e\x1f"
# Words of ASCII and Latin-1 letters, digits and signs need no normalisation but lower case.
PLAIN_WORD = re.compile(r"[!-&(-;=-~\xc0-\xd6\xd8-\xf6\xf8-\xff]+")
PLAIN_PARTS = re.compile(r"[a-z\xc0-\xff]+|[0-9]|[!-/:-@\[-`{-~]+")
WORDS_WITH_SIGNS = re.compile(rf"(?:\S|[{NOT_SPACES}])+")


class BytePairEncoder:
    """Encodes texts by the vocabulary file of a byte-level BPE with word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids = model["vocab"]
        self.word_end = model["end_of_word_suffix"] or ""
        self.strings = {i: s for s, i in self.ids.items()}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings.update({i: s for s, i in self.specials.items()})
        self.merges = {}
        self.merged = []
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[self.ids[left] << 32 | self.ids[right]] = rank
            self.merged.append(self.ids[left + right])
        library = Tokenizer.from_file(path)
        self.normalize = library.normalizer.normalize_str
        self.pre_tokenize = library.pre_tokenizer.pre_tokenize_str
        # Ids of the 256 bytes, inside a word and at its end.
        signs = _byte_signs()
        self.inner = [self.ids[c] for c in signs]
        self.last = [self.ids[c + self.word_end] for c in signs]
        self.known: dict[str, bytes] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to one word's symbols, lowest rank first, leftmost on ties."""
        rank_of, size = self.merges.get, len(symbols)
        before, after = [*range(-1, size - 1)], [*range(1, size + 1)]
        # An entry is a rank and, in the low bits, the place of the pair's left symbol.
        queue = [rank << 32 | left for left in range(size - 1)
                 if (rank := rank_of(symbols[left] << 32 | symbols[left + 1])) is not None]
        heapq.heapify(queue)
        symbols.append(-1)
        while queue:
            entry = heapq.heappop(queue)
            left, rank = entry & 0xFFFFFFFF, entry >> 32
            right = after[left]
            if symbols[left] < 0 or right == size or (
                    rank_of(symbols[left] << 32 | symbols[right]) != rank):
                continue
            symbols[left], symbols[right] = self.merged[rank], -1
            after[left] = following = after[right]
            if following < size:
                before[following] = left
                rank = rank_of(symbols[left] << 32 | symbols[following])
                if rank is not None:
                    heapq.heappush(queue, rank << 32 | left)
            previous = before[left]
            if previous >= 0:
                rank = rank_of(symbols[previous] << 32 | symbols[left])
                if rank is not None:
                    heapq.heappush(queue, rank << 32 | previous)
        return [s for s in symbols if s >= 0]

    def pieces(self, word: str) -> bytes:
        """Ids of a text without white space, by the library's normalisation and splitting."""
        for special, token in self.specials.items():
            if special in word:
                head, _, tail = word.partition(special)
                return self.pieces(head) + np.uint32(token).tobytes() + self.pieces(tail)
        parts = self.pre_tokenize(self.normalize(word)) if word else []
        return b"".join([self.merged_ids([*map(self.ids.__getitem__, part[:-1]),
                                          self.ids[part[-1] + self.word_end]])
                         for part, _ in parts])

    def merged_ids(self, symbols: list[int]) -> bytes:
        merged = self.merge(symbols)
        return struct.pack(f"<{len(merged)}I", *merged)

    def word(self, word: str) -> bytes:
        """A word's ids as little-endian 32-bit integers."""
        if not PLAIN_WORD.fullmatch(word):
            ids = self.pieces(word)
        elif (parts := PLAIN_PARTS.findall(word.lower())) != [word]:
            ids = b"".join([self.known.get(part) or self.word(part) for part in parts])
        else:
            signs = word.encode()
            ids = self.merged_ids([*map(self.inner.__getitem__, signs[:-1]), self.last[signs[-1]]])
        if len(word) <= LONGEST_REMEMBERED:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            self.known[word] = ids
        return ids

    def encode_bytes(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        known = self.known.get
        return b"".join([known(w) or self.word(w) for w in split_text(text)])

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of ``ids``, joined by one space."""
        return " ".join([*map(self.strings.__getitem__, ids)])


def split_text(text: str) -> list[str]:
    """The parts between white space, none of which merges with another."""
    signs = any(c in text for c in NOT_SPACES)
    return WORDS_WITH_SIGNS.findall(text) if signs else text.split()


def _byte_signs() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others for characters from U+0100 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(i if i in own else next(others)) for i in range(256)]


def encoder(path: str) -> BytePairEncoder:
    """The encoder of a vocabulary file, loaded once per Python worker."""
    return once_per_worker("BytePairEncoder", path, BytePairEncoder)


def encode_documents(docs: DataFrame, tokenizer_path: str, text: str = "text",
                     keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns the ``keep`` columns, ``ids`` (array of int) and ``decoded``.  A
    null or blank text has no ids and decodes to the empty text.  Repeated rows
    give repeated results; other columns are ignored.
    """
    def make():
        coder = encoder(tokenizer_path)

        def work(texts: list[str]) -> list:
            raw = [coder.encode_bytes(value) for value in texts]
            ends = np.cumsum([0, *map(len, raw)]) // 4
            flat = np.frombuffer(b"".join(raw), "<i4")
            decoded = [coder.decode(flat[a:b].tolist()) for a, b in zip(ends, ends[1:])]
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)), decoded]
        return work

    filled = docs.select(*[docs[c] for c in keep], or_empty(text).alias("_text"))
    return map_values(filled, [*keep], "_text", "ids array<int>, decoded string", make)
