"""Word hashes of many texts at once, as numpy arrays, for use inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
CASED_LETTERS = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 64, 256, dtype=np.uint64)
LETTERS = CASED_LETTERS.copy()
LETTERS[65:91] = LETTERS[97:123]  # A-Z count as a-z
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) <= n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES) + 1, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order is as good as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts; NULL is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(raw: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about BLOCK_BYTES that cut no word (a very long word makes a long range)."""
    at, size = 0, len(raw)
    while at < size:
        end = min(at + BLOCK_BYTES, size)
        if end < size:
            text_end = offsets[np.searchsorted(offsets, end, "right") - 1]
            if text_end > at:
                end = int(text_end)
            else:
                gaps = np.flatnonzero(~is_word[raw[at:end]])
                if len(gaps):
                    end = at + int(gaps[-1]) + 1
                else:
                    stop = int(offsets[np.searchsorted(offsets, end, "right")])
                    while end < stop and is_word[raw[end]]:
                        end += 1
        yield at, end
        at = end


def word_hashes(raw: np.ndarray, offsets: np.ndarray, is_word: np.ndarray, prefixes: tuple[int, ...] = (),
                letters: np.ndarray = LETTERS) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Hashes of all words, where each text's words start, and hashes of their first bytes.

    ``is_word`` says for each byte value whether it belongs to words. For each length in
    ``prefixes``, the third result holds the hash of the words' first so many bytes,
    which is 0 for words that aren't longer. With ``letters=CASED_LETTERS``, case counts.
    """
    found, starts_at = [], []
    begun = [[] for _ in prefixes]
    for at, end in blocks(raw, offsets, is_word):
        part = raw[at:end]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = is_word[part]
        first = inside[1:-1] & ~inside[:-2]
        last = inside[1:-1] & ~inside[2:]
        cuts = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, end, "left")] - at
        if len(cuts):  # a text's first byte ends the word of the text before
            first[cuts] |= inside[1:-1][cuts]
            last[cuts - 1] |= inside[1:-1][cuts - 1]
        a, b = np.flatnonzero(first), np.flatnonzero(last) + 1
        power, inverse = _powers_up_to(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(letters[part] * power[:len(part)], out=sums[1:])
        found.append(mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64)))
        for k, n in enumerate(prefixes):
            cut = np.minimum(a + n, len(part))
            begun[k].append(np.where(b - a > n, mix((sums[cut] - sums[a]) * inverse[a] + np.uint64(n << 32)), np.uint64(0)))
        starts_at.append(a + at)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    where = join(starts_at, np.int64)
    return join(found, np.uint64), np.searchsorted(where, offsets), [join(x, np.uint64) for x in begun]


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each run of ``size`` words; fewer words make one run."""
    if not len(words):
        return np.zeros(0, np.int64)
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k:len(words) - size + 1 + k]
    return mix(total + np.uint64(size)).view(np.int64)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each run of ``size`` words, at a cost that doesn't grow with ``size``."""
    if len(words) < size:
        return np.zeros(0, np.int64)
    power, inverse = _powers_up_to(len(words))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power[:len(words)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * inverse[:len(words) - size + 1]).view(np.int64)
