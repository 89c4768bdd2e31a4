"""Words of many texts as NumPy arrays.

Python tasks that look at every word of a corpus spend most of their time on
word boundaries and dictionary look-ups.  These helpers find the words of a
whole batch of texts at once and give each word a 64-bit hash, ASCII letters
counting as lower case.  Temporary arrays are bounded by ``BLOCK_BYTES``,
however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 16


@lru_cache(4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)

_LOWER = bytes(range(256)).lower()
#: Bytes that belong to a word: all but the ASCII white space.
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
#: Bytes of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Bytes of ASCII letters and of all non-ASCII characters.
ALPHABETIC = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _span_hashes(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of non-empty byte spans of one block."""
    size = max(2 * BLOCK_BYTES, 1 << len(buf).bit_length())
    up, down = _powers(_BASE, size), _powers(_INVERSE, size)
    total = np.zeros(len(buf) + 1, np.uint64)
    values = buf.astype(np.uint64)
    values *= up[: len(buf)]
    np.cumsum(values, out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def joined(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts in lower case (ASCII letters only) as one byte array, a line feed after each, and where each starts (and the end)."""
    texts = [t or b"" for t in texts]
    at = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=at[1:])
    return np.frombuffer(b"\n".join([*texts, b""]).translate(_LOWER), np.uint8), at


def word_spans(buf: np.ndarray, word_bytes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of ``word_bytes``."""
    inside = np.zeros(len(buf) + 2, np.int8)
    inside[1:-1] = np.frombuffer(buf.tobytes().translate(word_bytes.tobytes()), np.int8)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def hash_spans(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of sorted, non-empty, disjoint byte spans."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, "right")))
        high = int(ends[j - 1])
        out[i:j] = _span_hashes(buf[low:high], starts[i:j] - low, ends[i:j] - low)
        i = j
    return out


def words(texts: list[bytes | None], word_bytes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts, and the offsets at which each text's words start (and the end)."""
    buf, at = joined(texts)
    starts, ends = word_spans(buf, word_bytes)
    return hash_spans(buf, starts, ends), np.searchsorted(starts, at)


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive words; empty when there are fewer."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out *= np.uint64(_BASE)
        out += hashes[k : k + size]
    return mix(out)


def pieces(batches: Iterator[pa.RecordBatch], limit: int = 1 << 21) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cuts record batches so that each holds about ``limit`` bytes of text (or one longer text), and gives the texts as UTF-8.

    The text is the column ``text``, or that field of the struct column ``document``.
    """
    for batch in batches:
        if "text" in batch.schema.names:
            texts = batch.column("text").cast(pa.binary())
        else:
            texts = batch.column("document").field("text").cast(pa.binary())
        size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            before = int(size[first - 1]) if first else 0
            last = max(first + 1, int(np.searchsorted(size, before + limit, "right")))
            yield batch.slice(first, last - first), texts.slice(first, last - first).to_pylist()
            first = last


def with_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    """The batch's first column and new ones."""
    return pa.RecordBatch.from_arrays([batch.column(0), *columns.values()], [batch.schema.names[0], *columns])
