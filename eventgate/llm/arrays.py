"""Words, lines and n-grams of an Arrow text column as numpy arrays.

A column is worked on in blocks of whole texts. Every word or line gets a
64-bit rolling hash taken from running sums over the block's bytes, so no
Python object is made per word. Working memory follows the block size, or the
longest single text where that is longer.

Words are runs of bytes other than the six ASCII white-space characters.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_C_LIBRARY = ctypes.CDLL(None)
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Everything but letters and digits; bytes of non-ASCII characters count as letters.
PUNCTUATION = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def task_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A task's batches; at their end, free memory goes back to the system.

    Spark keeps Python workers for later stages, where what they hold without
    need would add up with the memory of the executor itself.
    """
    yield from batches
    pa.default_memory_pool().release_unused()
    if hasattr(_C_LIBRARY, "malloc_trim"):  # the GNU C library has it, others may not
        _C_LIBRARY.malloc_trim(0)


def _power_table(name: str, base: int, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that related inputs look unrelated."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class TextBlock:
    """Consecutive texts of a column: their joined bytes and where each one starts."""

    data: np.ndarray
    starts: np.ndarray  # one more entry than texts; the last is the end of the data
    _sums: np.ndarray | None = None

    @property
    def texts(self) -> int:
        return len(self.starts) - 1

    def lowered(self) -> TextBlock:
        """The same texts with A-Z in lower case."""
        return TextBlock(_LOWER[self.data], self.starts)

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes of each span; equal bytes give equal hashes wherever they stand."""
        n = len(self.data)
        if self._sums is None:
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _power_table("up", _BASE, n + 1)[:n], out=self._sums[1:])
        return mix((self._sums[end] - self._sums[begin]) * _power_table("down", _BASE_INVERSE, n + 1)[begin])

    def words(self, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and text number of every word, in order; ``between`` tells which bytes separate words."""
        inside = ~between[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.starts] = True
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        begin = np.flatnonzero(begins)
        return begin, np.flatnonzero(ends) + 1, self.text_of(begin)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and text number of every line, the newline left out."""
        breaks = np.flatnonzero(self.data == 10)
        text = np.concatenate([np.arange(self.texts), self.text_of(breaks)])
        begin = np.concatenate([self.starts[:-1], breaks + 1])
        end = np.concatenate([breaks, self.starts[1:]])
        order = np.lexsort((begin, text))
        text_of_end = np.concatenate([self.text_of(breaks), np.arange(self.texts)])
        return begin[order], end[np.lexsort((end, text_of_end))], text[order]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1

    def char_counts(self) -> np.ndarray:
        """Running count of characters: entry p is how many characters begin before byte p."""
        counts = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=counts[1:])
        return counts


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into blocks of whole texts; NULL reads as an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextBlock(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def ngram_hashes(words: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hash of every run of n words inside one text, and the run's first word."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rolled = words[:count].copy()
    for k in range(1, n):
        rolled = rolled * _STEP + words[k : k + count]
    first = np.flatnonzero(text[:count] == text[n - 1 :])
    return mix(rolled[first]), first


def within_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only when both the value and its text are equal."""
    return mix(hashes + text.astype(np.uint64) * _STEP)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys
