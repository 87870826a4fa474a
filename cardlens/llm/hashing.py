"""Vectorised word, shingle and MinHash hashing of Arrow text columns.

All functions work on the UTF-8 bytes of many texts at once.  Hashes are 64
bits wide and the same in every process, so they can be compared between
tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)
_powers: dict[int, np.ndarray] = {}

#: Bytes that separate words of plain white-space tokenization: space and \t to \r.
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
#: Bytes that belong to alphanumeric words: digits, ASCII letters and everything beyond ASCII.
ALPHANUMERIC = np.array([chr(b).isalnum() or b >= 128 for b in range(128)] + [True] * 128)
#: Maps A-Z to a-z and leaves all other bytes alone.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(1 << 20, 1 << int(n - 1).bit_length())
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def text_blocks(column: pa.Array, max_bytes: int = 1 << 18) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``max_bytes`` (a longer text is a run of its own).

    The default keeps the arrays made from a run inside the processor's cache.
    Yields first row, last row (exclusive), the bytes and the text offsets in them.  Null texts are empty.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    buffers, n = column.buffers(), len(column)
    if not n:
        return
    offsets = np.frombuffer(buffers[1], np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None and buffers[2].size else np.zeros(0, np.uint8)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + max_bytes, "right")) - 1)
        yield low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def word_spans(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every maximal run of ``word_byte`` bytes; runs end where a text ends."""
    inside = word_byte[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span, from one running sum over all bytes."""
    n = len(data)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, n + 1)[starts])


def code_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of code points."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(mix(codes.astype(np.uint64) + _U(1)) * _power(_BASE, len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(codes) + 1)[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray = ~SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word, with A-Z lower-cased."""
    data = LOWER[data]
    starts, ends, text = word_spans(data, offsets, word_byte)
    return span_hashes(data, starts, ends), text


def join_hashes(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each sequence of as many hashes as there are parts."""
    total = np.full(parts[0].shape, len(parts), dtype=np.uint64)
    for part in parts:
        total = total * _U(_BASE) + part
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; for many 64-bit hashes a plain sort is much faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def shingle_sets(words: np.ndarray, text: np.ndarray, n_texts: int, k: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the k-word shingles of every text.

    A text with fewer words than ``k`` has its whole word sequence as its
    only shingle; a text without words has none.
    """
    counts = np.bincount(text, minlength=n_texts)
    ends = np.cumsum(counts)
    windows = join_hashes([words[i:len(words) - k + 1 + i] for i in range(k)]) if len(words) >= k else words[:0]
    sets = []
    for count, end in zip(counts.tolist(), ends.tolist()):
        if count >= k:
            sets.append(distinct(windows[end - count:end - k + 1]))
        elif count:
            sets.append(join_hashes([words[i:i + 1] for i in range(end - count, end)]))
        else:
            sets.append(words[:0])
    return sets


def hash_family(n: int, seed: int = 11) -> np.ndarray:
    """One row for each MinHash function: bits to flip and an odd factor."""
    return np.random.default_rng(seed).integers(0, 1 << 32, (n, 2), dtype=np.uint32) | np.array([0, 1], np.uint32)


def min_hashes(sets: list[np.ndarray], family: np.ndarray) -> np.ndarray:
    """Big-endian 32-bit minima, one row for each set and one column for each function; empty sets are not allowed."""
    return grouped_minima(np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]]), family)


def grouped_minima(values: np.ndarray, starts: np.ndarray, family: np.ndarray) -> np.ndarray:
    """``min_hashes`` of sets that lie one after another in ``values`` and begin at ``starts``."""
    out = np.empty((len(starts), len(family)), dtype=">u4")
    values = (values >> _U(32)).astype(np.uint32)
    hashed = np.empty_like(values)
    for i, (flip, factor) in enumerate(family):
        np.multiply(np.bitwise_xor(values, flip, out=hashed), factor, out=hashed)
        out[:, i] = np.minimum.reduceat(hashed, starts)
    return out


def jaccard_at_least(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted distinct arrays overlap by ``percent`` of their union or more, in whole numbers."""
    if not len(a) or not len(b):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def alike(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int, percent: int) -> np.ndarray:
    """``jaccard_at_least`` for ``n`` pairs at once.

    Each side has the hashes of all its sets and the pair that each belongs to; hashes may repeat.  A pair's number takes
    the place of the lowest bits of the hashes, so that one sort does for all pairs.
    """
    bits = _U(64 - n.bit_length())
    a, b = (distinct((pair.astype(np.uint64) << bits) | (values >> (_U(64) - bits))) for values, pair in (a, b))
    both = np.concatenate([a, b])
    both.sort()
    both = both[1:][both[1:] == both[:-1]]
    n_a, n_b, n_both = (np.bincount((x >> bits).astype(np.int64), minlength=n) for x in (a, b, both))
    return (n_a > 0) & (n_b > 0) & (100 * n_both >= percent * (n_a + n_b - n_both))
