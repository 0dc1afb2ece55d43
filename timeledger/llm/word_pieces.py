"""Token ids of whole columns with a word-level BPE of the ``tokenizers`` library.

The vocabularies meant here lower-case a text, drop its white space and split
it into words, single digits and runs of punctuation before any merge.  So a
text can be cut where such a split always falls, and each different slice needs
the library only once: a corpus repeats its words far more often than it brings
new ones.
"""

from __future__ import annotations

import os
from array import array
from codecs import charmap_decode
from functools import lru_cache

import numpy as np
import pyarrow as pa

from timeledger.llm.arrays import spread

SPACE, LETTER, DIGIT, APOSTROPHE, PUNCTUATION, OTHER = range(6)
#: Kinds of the 256 byte values; bytes of multi-byte characters are OTHER.
BYTE_KIND = np.array(
    [
        SPACE if b in b" \t\n\v\f\r" else
        LETTER if chr(b).isalpha() and b < 128 else
        DIGIT if chr(b).isdigit() and b < 128 else
        APOSTROPHE if b == ord("'") else
        PUNCTUATION if b < 128 else
        OTHER
        for b in range(256)
    ],
    np.uint8,
)
#: CUTS[a, b]: a split always falls between kinds a and b.
CUTS = np.zeros((6, 6), bool)
CUTS[SPACE, :] = CUTS[:, SPACE] = CUTS[DIGIT, :] = CUTS[:, DIGIT] = True
CUTS[SPACE, SPACE] = False
CUTS[LETTER, PUNCTUATION] = CUTS[LETTER, APOSTROPHE] = CUTS[PUNCTUATION, LETTER] = True


#: Byte-level vocabularies write a byte as the character of its code if that is printable, and
#: the others as the characters from 256 on, in order.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTER = "".join(
    chr(b) if b in PRINTABLE else chr(256 + sum(a not in PRINTABLE for a in range(b))) for b in range(256)
)
#: What lower-case words of Latin letters consist of, next to the signs × and ÷.
LATIN_BYTES = bytes([*range(97, 123), 0xC3, *range(0x80, 0xC0)])


class SliceCache:
    """Ids of text slices; each different slice is encoded once."""

    def __init__(self, encode, limit: int = 600_000):
        self.encode, self.limit, self.known = encode, limit, {}

    def __call__(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the slices that begin at ``starts`` and fill ``data``, and how many each has."""
        offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        slices = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        different = slices.dictionary.to_pylist()
        if len(self.known) + len(different) > self.limit:
            self.known = {}
        new = [s for s in different if s not in self.known]
        self.known.update(zip(new, self.encode(new), strict=True))
        ids = [self.known[s] for s in different]
        counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), "<u4")
        where = slices.indices.to_numpy(zero_copy_only=False)
        return flat[spread((np.cumsum(counts) - counts)[where], counts[where])], counts[where]


class WordPieces:
    """Encodes blocks of texts; without added special tokens, like ``add_special_tokens=False``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [token.content.encode() for token in added]
        self.slices = SliceCache(self._encode_new)

    def _encode_slices(self, slices: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([s.decode() for s in slices], add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _encode_new(self, slices: list[bytes]) -> list[bytes]:
        """A lower-case word of Latin letters needs the merges alone, which is half the work."""
        merge, out, rest = self.tokenizer.model.tokenize, {}, []
        for s in slices:
            if s.translate(None, LATIN_BYTES) or b"\xc3\x97" in s or b"\xc3\xb7" in s:
                rest.append(s)
            else:
                found = merge(charmap_decode(s, "strict", BYTE_CHARACTER)[0])
                out[s] = array("I", [token.id for token in found]).tobytes()
        out.update(zip(rest, self._encode_slices(rest), strict=True))
        return [out[s] for s in slices]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows in one array, and the offsets of the rows in it."""
        raw = data.tobytes()
        if any(s in raw for s in self.special):  # such a string is one token wherever it stands
            texts = [raw[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            ids = self._encode_slices(texts)
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
            return np.frombuffer(b"".join(ids), "<u4"), ends
        kind = BYTE_KIND[data]
        # The letters of two bytes that begin with C3 (à to ÿ), all but the signs × and ÷.
        lead = np.flatnonzero(data[:-1] == 0xC3)
        lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
        kind[lead] = kind[lead + 1] = LETTER
        first = np.empty(len(data), bool)
        first[:1] = True
        first[1:] = CUTS[kind[:-1], kind[1:]]
        first[offsets[:-1][offsets[:-1] < len(data)]] = True
        word = kind != SPACE
        # The library joins letters and accents before it lower-cases them, and the other way round
        # more of them join.  So it gets letters before other characters as they are.
        alone = np.append(kind[1:] != OTHER, True)
        alone[offsets[1:] - 1] = True
        lower = data + 32 * ((data >= 65) & (data <= 90) & alone).view(np.uint8)
        lower[lead + 1] += 32 * ((data[lead + 1] < 0x9F) & alone[lead + 1]).view(np.uint8)
        kept = lower[word]
        first &= word
        ids, counts = self.slices(kept, np.flatnonzero(first[word]))
        slices_before = np.concatenate([[0], np.cumsum(first, dtype=np.int64)])[offsets]
        return ids, np.concatenate([[0], np.cumsum(counts)])[slices_before]


@lru_cache(maxsize=2)
def word_pieces(path: str) -> WordPieces:
    """One encoder for each vocabulary and Python worker, with what it has learnt so far."""
    return WordPieces(path)


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every row."""
    return np.insert(ids, offsets[1:], end_id).astype("<u4"), offsets + np.arange(len(offsets))


