"""The words of many texts at once: where they lie, hashes of them, and texts made of some of them.

Words are separated by spaces, tabs, line breaks, vertical tabs and form feeds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from timeledger.llm.arrays import spread
from timeledger.llm.windows import StringHashes

WHITE = np.isin(np.arange(256), [*b" \t\n\v\f\r"])


@dataclass
class Words:
    """Word i of all texts is ``data[starts[i]:ends[i]]``; text t has the words ``offsets[t]`` to ``offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Words:
        """The words of the texts in ``data`` between consecutive ``offsets``."""
        white = WHITE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before, after = edge.copy(), edge
        before[1:] |= white
        after[:-1] |= white
        starts, ends = np.flatnonzero(~white & before[:-1]), np.flatnonzero(~white & after[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return StringHashes(self.data).of(self.starts, self.ends)

    def joined(self, kept: np.ndarray) -> pa.Array:
        """Each text's words for which ``kept`` holds, with one space between them, as binary."""
        starts, sizes = self.starts[kept], (self.ends - self.starts)[kept] + 1
        last = np.cumsum(sizes) - 1
        out = np.append(self.data, np.uint8(32))[spread(starts, sizes)]
        out[last] = 32
        words = np.concatenate([[0], np.cumsum(kept)])[self.offsets]
        # The space after the last word of a text goes.
        whole = np.ones(len(out), bool)
        ends = words[1:][words[1:] > words[:-1]]
        whole[last[ends - 1]] = False
        size = np.concatenate([[0], np.cumsum(sizes)])[words]
        size = np.concatenate([[0], np.cumsum(np.maximum(np.diff(size) - 1, 0))])
        buffers = [None, pa.py_buffer(size.astype(np.int64)), pa.py_buffer(out[whole])]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers).cast(pa.binary())


def covered(firsts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges from ``firsts`` up to ``ends``."""
    return np.cumsum(np.bincount(firsts, minlength=size + 1) - np.bincount(ends, minlength=size + 1))[:size] > 0
