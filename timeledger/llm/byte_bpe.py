"""Byte-level BPE: texts to token ids and back, without a regular expression.

Where a text splits into words depends on the kinds of neighbouring characters,
and on whether an apostrophe may begin a contraction there.  The latter is a small
automaton.  A character acts on its four states as a function, functions compose,
and composing is associative: so the states of all characters of a block come from
a scan over rows of characters at once.  The slices between the splits are merged
pair by pair, each different slice once.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.llm.arrays import blocks, spread, sums
from timeledger.llm.shipping import map_arrow
from timeledger.llm.word_pieces import SliceCache

LETTER, NUMBER, OTHER, BLANK, WHITE = range(5)
#: Unicode's White_Space characters, of which the plain blank can lead a word.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]

#: States before a character: an apostrophe may begin a contraction, it may not (it joins
#: what is before it), or one or two letters of a contraction are still to come.
FREE, JOINED, ONE_LEFT, TWO_LEFT = range(4)
#: What characters do to the states FREE, JOINED, ONE_LEFT and TWO_LEFT.
ALNUM, GLUE, GAP, SHORT, LONG = (
    (FREE, FREE, FREE, ONE_LEFT),
    (JOINED, JOINED, JOINED, JOINED),
    (FREE, FREE, FREE, FREE),
    (ONE_LEFT, JOINED, ONE_LEFT, ONE_LEFT),
    (TWO_LEFT, JOINED, TWO_LEFT, TWO_LEFT),
)
EVERY = np.arange(256)
#: A function of four states is one byte, two bits for each state; COMPOSED[f, g] does f, then g.
COMPOSED = sum((EVERY[None] >> 2 * (EVERY[:, None] >> 2 * s & 3) & 3) << 2 * s for s in range(4)).astype(np.uint8)


def as_byte(function: tuple[int, ...]) -> int:
    return sum(to << 2 * state for state, to in enumerate(function))


#: By kind: letters and numbers, other characters, the blank and other white space.
KIND_FUNCTION = np.array([as_byte(f) for f in (ALNUM, ALNUM, GLUE, GLUE, GAP)], np.uint8)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    kind = {"L": LETTER, "N": NUMBER}
    kinds = np.array([kind.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    kinds[WHITE_SPACE] = WHITE
    kinds[ord(" ")] = BLANK
    return kinds


def states_before(functions: np.ndarray, width: int = 512) -> np.ndarray:
    """The automaton's state before each character, from FREE on."""
    rows = -(-len(functions) // width)
    across = np.full(rows * width, as_byte((0, 1, 2, 3)), np.uint8)
    across[: len(functions)] = functions
    across = np.ascontiguousarray(across.reshape(rows, width).T)
    for i in range(1, width):
        across[i] = COMPOSED[across[i - 1], across[i]]
    enter, state = np.empty(rows, np.uint8), FREE
    for row, function in enumerate(across[-1].tolist()):
        enter[row], state = state, function >> 2 * state & 3
    after = (across >> 2 * enter & 3).T.reshape(-1)[: len(functions)]
    return np.concatenate([[FREE], after[:-1]])


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin in the UTF-8 bytes ``data`` of texts that begin at ``offsets``."""
    at = np.flatnonzero(data & 0xC0 != 0x80)
    lead = data[at].astype(np.int32)
    code = lead.copy()
    padded = np.append(data, np.zeros(3, np.uint8))
    for size, low, mask in ((2, 0xC0, 0x1F), (3, 0xE0, 0x0F), (4, 0xF0, 0x07)):
        some = np.flatnonzero((lead >= low) & (lead < (low | mask) + 1))
        value = lead[some] & mask
        for i in range(1, size):
            value = value << 6 | padded[at[some] + i] & 0x3F
        code[some] = value
    kind = character_kinds()[code]
    first = np.zeros(len(at) + 1, bool)
    first[np.searchsorted(at, offsets)] = True  # also after the last text
    text_end, first = first[1:], first[:-1]

    functions = KIND_FUNCTION[kind]
    quotes = np.flatnonzero(code == ord("'"))
    for ending in CONTRACTIONS:
        fits = np.ones(len(quotes), bool)
        for i, letter in enumerate(ending):
            there = np.minimum(quotes + i + 1, len(at) - 1)
            fits &= (code[there] == ord(letter)) & ~text_end[there - 1]
        functions[quotes[fits]] = as_byte(SHORT if len(ending) == 1 else LONG)
    functions[text_end] = as_byte(GAP)
    state = states_before(functions)

    before = np.concatenate([[LETTER], kind[:-1]]).astype(np.uint8)
    white = kind >= BLANK
    last_white = white & ~text_end & ~np.append(white[1:], True)
    starts = np.where(white, (before < BLANK) | last_white, (before != kind) & (before != BLANK))
    starts &= state < ONE_LEFT
    starts[1:] |= state[:-1] == ONE_LEFT
    return at[starts | first]


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Join the neighbours whose union has the lowest rank, the leftmost first, while there are any."""
    if piece in ranks:
        return [ranks[piece]]
    none, size = len(ranks) + 1, len(piece)
    if size <= 64:
        cut = list(range(size + 1))
        joined = [ranks.get(piece[i : i + 2], none) for i in range(size - 1)]
        while joined and (best := min(joined)) < none:
            i = joined.index(best)
            del cut[i + 1], joined[i]
            if i < len(joined):
                joined[i] = ranks.get(piece[cut[i] : cut[i + 2]], none)
            if i:
                joined[i - 1] = ranks.get(piece[cut[i - 1] : cut[i + 1]], none)
        return [ranks[piece[a:b]] for a, b in zip(cut[:-1], cut[1:], strict=True)]
    # A long piece keeps its pairs in a heap; a pair is stale once either part has changed.
    end, start = list(range(1, size + 1)), list(range(-1, size - 1))  # of the part at i, and of the one before it
    heap = [(r, i, i + 2) for i in range(size - 1) if (r := ranks.get(piece[i : i + 2], none)) < none]
    heapq.heapify(heap)
    gone = bytearray(size)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if gone[i] or middle >= size or end[middle] != stop:
            continue
        gone[middle], end[i] = 1, stop
        if stop < size:
            start[stop] = i
            if (r := ranks.get(piece[i : end[stop]], none)) < none:
                heapq.heappush(heap, (r, i, end[stop]))
        if i and (r := ranks.get(piece[start[i] : stop], none)) < none:
            heapq.heappush(heap, (r, start[i], stop))
    return [ranks[piece[i : end[i]]] for i in range(size) if not gone[i]]


class ByteBpe:
    """A vocabulary of byte strings with their ranks, which are their ids."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.slices = SliceCache(lambda new: [array("I", merge(s, self.ranks)).tobytes() for s in new])
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_size = np.array([len(t) for t in tokens])
        self.token_start = np.cumsum(self.token_size) - self.token_size
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the offsets of the texts in it."""
        if not len(data):
            return np.zeros(0, "<u4"), np.zeros(len(offsets), np.int64)
        starts = word_starts(data, offsets)
        ids, counts = self.slices(data, starts)
        return ids, np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts in one array, and the offsets of the texts in it."""
        size = self.token_size[ids]
        return self.token_bytes[spread(self.token_start[ids], size)], np.concatenate([[0], np.cumsum(sums(size, offsets))])


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One vocabulary for each file and Python worker, with the slices it has merged so far."""
    return ByteBpe(path)


def binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rows of an array's bytes between consecutive offsets."""
    ends = pa.py_buffer((offsets * values.itemsize).astype(np.int64))
    rows = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, ends, pa.py_buffer(np.ascontiguousarray(values))])
    return rows.cast(pa.binary())


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """The ids of every text: doc_id, n_tokens, ids (little-endian unsigned 32-bit integers).

    ``ranks`` is a file of base64 byte strings and their ranks.  Special tokens have no
    meaning in a text.  A null or empty text has no ids; repeated rows stay, columns other
    than ``doc_id`` and ``text`` are left out.
    """

    def encode(batches):
        bpe = byte_bpe(ranks)
        for batch in batches:
            for rows, data, offsets in blocks(batch.column("text")):
                ids, ends = bpe.encode(data, offsets)
                columns = [batch.column("doc_id")[rows], pa.array(np.diff(ends)), binary_rows(ids, ends)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return map_arrow(texts, encode, "doc_id long, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for, to the rows of ``encode_texts``."""

    def decode(batches):
        bpe = byte_bpe(ranks)
        for batch in batches:
            for rows, data, offsets in blocks(batch.column("ids").cast(pa.large_binary())):
                texts, ends = bpe.decode(data.view("<u4"), offsets // 4)
                columns = [c[rows] for c in batch.columns]
                yield pa.RecordBatch.from_arrays([*columns, binary_rows(texts, ends)], [*batch.schema.names, "decoded"])

    return map_arrow(encoded, decode, "doc_id long, n_tokens long, ids binary, decoded binary")
