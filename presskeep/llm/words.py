"""Words as runs of chosen bytes, held in Arrow arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from presskeep.llm.common import word_spans

SPACE = 0x20


def word_bytes(letters: bytes) -> np.ndarray:
    """Byte table for :func:`split_words`: A-Z lower-cased, other bytes that belong to no word made blanks.

    Words consist of the ASCII characters ``letters`` (lower case) and of
    every character beyond ASCII.
    """
    table = np.full(256, SPACE, np.uint8)
    table[128:] = np.arange(128, 256)
    table[list(letters)] = list(letters)
    table[65:91] = table[97:123]
    return table


def split_words(data: np.ndarray, bounds: np.ndarray,
                table: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """(words, starts, ends, first word of each document and one past the last) of documents in one buffer."""
    data = table[data]
    starts, ends, firsts = word_spans(data, bounds)
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    words = pa.Array.from_buffers(pa.binary(), len(starts),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(data[data != SPACE])])
    return words, starts, ends, firsts
