"""Counts the tokens of texts with an automaton compiled from a BPE vocabulary.

The last token of a text's encoding follows from a bounded past: it ends where the
text ends, begins where an earlier encoding ended, and must not merge with that
one's last token.  So a state is the longest end of the text that begins some token,
with the last token and the count at each place in it, and a transition for each byte
is annotated with the tokens that the byte adds to (or takes from) the count.  States
are compiled when a text first reaches them.

Texts run in chunks side by side, one byte of every chunk at a time.  Every chunk gets a
map from the states in which it may be entered to the state it ends in and the tokens it
adds.  The first entry is what the bytes before the chunk suggest.  Where the chunk before
ends in another state, that is an entry too, also of the chunks that follow: of one at
first, then of two, four and so on, until no map lacks an entry.  A text that never falls
back into step, such as a long run of one character, so takes few rounds and small maps.
A parallel prefix scan then composes the maps of each text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.llm.arrays import blocks, spread
from timeledger.llm.shipping import map_arrow

BLANK = "▁"  # how the vocabulary writes a space
CHUNK, LOOK_BACK = 256, 32
#: A transition holds the next state and, in its lowest bits, the added tokens plus half their range.
DELTA_BITS = 8
HALF = 1 << DELTA_BITS - 1
UNKNOWN = -1
STATE_BITS = 32  # of an entry into a chunk; the chunk's number stands above them
#: A state: the end of the text that may go on in a longer token, the places in it where such a
#: token may begin (with the token before, and its count less the text's), and bytes of a character
#: that isn't complete.  This one has nothing before it, as after an unknown character.
START = ("", ((0, "", 0),), b"")


class CountingAutomaton:
    """Transitions over UTF-8 bytes for the pieces (and their scores) of a BPE model with byte fallback."""

    def __init__(self, scores: dict[str, float], limit: int = 300_000):
        self.scores, self.limit = scores, limit
        self.begins = {piece[:i] for piece in scores for i in range(len(piece))}
        self.apart: dict[tuple[str, str], bool] = {}
        self.reset()

    def reset(self) -> None:
        """Start with no states but the first."""
        self.column = np.zeros(256, np.uint8)  # of each byte that has occurred, from 1 on
        self.table = np.full((1024, 32), UNKNOWN, np.int32)
        self.states: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self.number(START)

    def number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            if len(self.states) > len(self.table):
                more = np.full((len(self.table) // 2, self.table.shape[1]), UNKNOWN, np.int32)
                self.table = np.concatenate([self.table, more])
        return self.numbers[state]

    def columns(self, data: np.ndarray) -> np.ndarray:
        """The table's column of each byte; new bytes get one."""
        for byte in np.flatnonzero((np.bincount(data, minlength=256) > 0) & (self.column == 0)):
            self.column[byte] = self.column.max() + 1
        if (width := int(self.column.max()) + 1) > self.table.shape[1]:
            self.table = np.pad(self.table, ((0, 0), (0, width + 15 - self.table.shape[1])), constant_values=UNKNOWN)
        return self.column[data]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether two tokens next to each other are encoded as these two."""
        pair = left, right
        if pair not in self.apart:
            if len(self.apart) > 20 * self.limit:
                self.apart = {}
            parts = [*left, *right]
            while len(parts) > 1:
                joined = [self.scores.get(a + b, -np.inf) for a, b in zip(parts[:-1], parts[1:], strict=True)]
                if (best := max(joined)) == -np.inf:
                    break
                i = joined.index(best)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.apart[pair] = parts == [left, right] if left else parts == [right]
        return self.apart[pair]

    def after(self, state: tuple, byte: int) -> tuple[tuple, int]:
        """The next state, and the tokens that the byte adds."""
        text, places, pending = state
        pending += bytes([byte])
        need = 1 if pending[0] < 0xC0 else 2 if pending[0] < 0xE0 else 3 if pending[0] < 0xF0 else 4
        if len(pending) < need:
            return (text, places, pending), 0
        char = pending.decode(errors="replace")
        char = BLANK if char == " " else char
        if char not in self.scores:
            return START, len(pending)
        if char == BLANK and text.strip(BLANK):  # no token goes on after a blank that follows a word
            text, places, _ = START
        text += char
        for i, before, count in places:
            if (token := text[i:]) in self.scores and self.stay_apart(before, token):
                break
        else:
            raise ValueError(f"no token ends {text!r}")
        added = count + 1
        open_places = [(i, t, c - added) for i, t, c in places if text[i:] in self.begins]
        keep = open_places[0][0] if open_places else len(text)
        places = (*((i - keep, t, c) for i, t, c in open_places), (len(text) - keep, token, 0))
        return (text[keep:], places, b""), added

    def compile(self, states: np.ndarray, columns: np.ndarray) -> None:
        byte_of = np.argsort(self.column, kind="stable")[-int(self.column.max()) :]
        for pair in np.unique(states.astype(np.int64) << 8 | columns).tolist():
            state, column = pair >> 8, pair & 255
            following, added = self.after(self.states[state], int(byte_of[column - 1]))
            following = self.number(following)  # may make the table larger
            self.table[state, column] = following << DELTA_BITS | added + HALF

    def run(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run all spans of ``data`` (columns) from their states: the states they end in, and their counts."""
        order = np.argsort(starts - ends, kind="stable")  # the longest first
        at, size, state = starts[order], (ends - starts)[order], states[order].copy()
        count = np.zeros(len(at), np.int64)
        active = len(at)
        for step in range(int(size[0]) if len(size) else 0):
            active = int(np.searchsorted(-size[:active], -step, "left"))
            now, byte = state[:active], data[at[:active] + step]
            found = self.table[now, byte]
            if (missing := found == UNKNOWN).any():
                self.compile(now[missing], byte[missing])
                found = self.table[now, byte]
            state[:active] = found >> DELTA_BITS
            count[:active] += (found & 2 * HALF - 1) - HALF
        back = np.argsort(order)
        return state[back], count[back]

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The tokens of each text; a text begins as if a space stood before it."""
        if len(self.states) > self.limit:
            self.reset()
        following, added = self.after(START, ord(" "))
        opening = self.number(following)
        data, size = self.columns(data), np.diff(offsets)
        chunks = -(-size // CHUNK)
        text = np.repeat(np.arange(len(size)), chunks)
        starts = spread(np.zeros(len(size), np.int64), chunks) * CHUNK + offsets[:-1][text]
        ends = np.minimum(starts + CHUNK, offsets[1:][text])
        leads = np.concatenate([[True], text[1:] != text[:-1]])[: len(text)]
        entered, _ = self.run(data, np.maximum(starts - LOOK_BACK, 0), starts, np.zeros(len(text), np.int64))
        entered[leads] = opening
        maps = self.chunk_maps(data, starts, ends, entered, (np.cumsum(chunks) - 1)[text])
        added_by_text = compose(*maps, np.flatnonzero(leads) << STATE_BITS | opening)
        counts = np.zeros(len(size), np.int64)
        counts[size > 0] = added_by_text + added
        return counts

    def chunk_maps(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, entered: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The maps of all chunks: sorted entries (chunk and state in one number), the entry of the next chunk
        that each leads to (-1 at the end of a text), and the tokens on the way.  ``last`` is the last chunk of each
        chunk's text."""
        known = following = counts = np.zeros(0, np.int64)
        new = np.arange(len(starts)) << STATE_BITS | entered
        reach = 1
        while len(new):
            chunk = new >> STATE_BITS
            left, count = self.run(data, starts[chunk], ends[chunk], new & (1 << STATE_BITS) - 1)
            onward = np.where(chunk == last[chunk], -1, chunk + 1 << STATE_BITS | left)
            known, following, counts = (np.concatenate(x) for x in ((known, new), (following, onward), (counts, count)))
            missing = np.setdiff1d(onward[onward >= 0], known)
            new = np.setdiff1d(further(missing, last, reach), known)
            reach *= 2
        order = np.argsort(known)
        return known[order], following[order], counts[order]


def further(entries: np.ndarray, last: np.ndarray, reach: int) -> np.ndarray:
    """The entries, each with the same state in up to ``reach`` chunks from its own on, within its text."""
    chunk, state = entries >> STATE_BITS, entries & (1 << STATE_BITS) - 1
    order = np.lexsort((chunk, state))
    chunk, state = chunk[order], state[order]
    room = last[chunk] - chunk + 1
    same = state[1:] == state[:-1]
    room[:-1][same] = np.minimum(room[:-1], np.diff(chunk))[same]  # the next one goes on from there
    size = np.minimum(room, reach)
    return spread(chunk, size) << STATE_BITS | np.repeat(state, size)


def compose(entries: np.ndarray, following: np.ndarray, counts: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """The tokens from each of the entries ``heads`` to the end of its text.

    Each step joins every map with the one that follows what it covers, so it covers twice as many chunks.
    """
    end = len(entries)
    onward = np.append(np.where(following < 0, end, np.searchsorted(entries, following)), end)
    counts = np.append(counts, 0)
    while (onward < end).any():
        counts = counts + counts[onward]
        onward = onward[onward]
    return counts[np.searchsorted(entries, heads)]


@lru_cache(maxsize=2)
def counting_automaton(path: str) -> CountingAutomaton:
    """One automaton for each model file and Python worker, with the states it has compiled so far."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    normal = (i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return CountingAutomaton({model.id_to_piece(i): model.get_score(i) for i in normal})


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every text, without begin and end tokens.

    ``model`` is a sentencepiece BPE file with byte fallback, no normalisation and pieces
    that hold a blank only at their beginning.  A null or empty text has no tokens; repeated
    rows are counted one by one, and columns other than ``doc_id`` and ``text`` are left out.
    """

    def count(batches):
        automaton = counting_automaton(model)
        for batch in batches:
            for rows, data, offsets in blocks(batch.column("text")):
                counts = automaton.count(data, offsets)
                columns = [batch.column("doc_id")[rows], pa.array(np.diff(offsets)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return map_arrow(texts, count, "doc_id long, n_bytes long, n_tokens long")
