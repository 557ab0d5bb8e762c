"""Words of many texts at once, as numpy arrays.

A word is a run of letters and digits in lower case; punctuation and white space only separate
words. Characters of scripts written without spaces (kana, CJK ideographs) are words of their
own. All texts of a batch are laid end to end as code points, so finding, hashing and comparing
words are array operations whatever the number or length of the texts.
"""

from __future__ import annotations

from functools import cache, lru_cache

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_CHUNK_CHARS = 250_000


@cache
def _kinds() -> np.ndarray:
    """For every code point: 0 separator, 1 digit, 2 letter, 3 letter that is a word by itself."""
    kinds = np.zeros(0x110000, dtype="uint8")
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            kinds[code] = 3 if 0x3040 <= code < 0xA000 or 0x20000 <= code < 0x32000 else 2
        elif c.isdigit():
            kinds[code] = 1
    return kinds


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64, for 2 ** bits exponents."""
    out = np.full(1 << bits, base, dtype="uint64")
    out[0] = 1
    return np.cumprod(out, dtype="uint64")


class RunningHash:
    """Hashes of any run of ``values``, from running sums over all of them.

    The hash of v0 v1 ... is the sum of vi * F ** i modulo 2 ** 64.
    """

    def __init__(self, values: np.ndarray):
        bits = max(18, (len(values) + 2).bit_length())
        self._down = _powers(_INVERSE, bits)
        self.sums = np.zeros(len(values) + 1, dtype="uint64")
        np.cumsum(values * _powers(_FACTOR, bits)[: len(values)], out=self.sums[1:])

    def part(self, begin, end, first):
        """Hash of the values from ``begin`` to ``end``, in a run whose value 0 is at ``first``."""
        return (self.sums[end] - self.sums[begin]) * self._down[first]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the finalizer of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class Words:
    """The words of ``texts`` (null counts as empty).

    ``codes`` holds all code points, each text followed by a separator; ``start`` and ``end``
    delimit each word; words of text i are ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, texts: list[str | None], digits: bool = True):
        lowered = [(t or "").lower() for t in texts]
        data = "\0".join([*lowered, ""]).encode("utf-32-le", "surrogatepass")
        self.codes = np.frombuffer(data, dtype="<u4")
        kind = _kinds()[self.codes]
        inside = kind >= (1 if digits else 2)
        alone = kind == 3
        before = np.concatenate([[False], inside[:-1] & ~alone[:-1]])
        self.start = np.flatnonzero(inside & (~before | alone))
        after = np.concatenate([inside[1:] & ~alone[1:], [False]])
        self.end = np.flatnonzero(inside & (~after | alone)) + 1
        self.text_start = np.concatenate([[0], np.cumsum([len(t) + 1 for t in lowered])]).astype("int64")
        self.first = np.searchsorted(self.start, self.text_start)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.start):
            return np.zeros(0, dtype="uint64")
        h = np.zeros(len(self.start), dtype="uint64")
        length = self.end - self.start
        # Horner's rule over the words that are still long enough; few are longer than a dozen.
        at = np.arange(len(h))
        for i in range(int(length.max())):
            at = at[length[at] > i]
            if len(at) < 64 and i > 40:
                break
            h[at] = h[at] * np.uint64(_FACTOR) + self.codes[self.start[at] + i] + np.uint64(1)
        else:
            return mix(h)
        for w in at:  # a few very long words: one product each
            codes = self.codes[self.start[w] : self.end[w]].astype("uint64") + np.uint64(1)
            h[w] = (codes[::-1] * _powers(_FACTOR, len(codes).bit_length())[: len(codes)]).sum(dtype="uint64")
        return mix(h)

    def prefix_hashes(self, n: int) -> np.ndarray:
        """A 64-bit hash of the first ``n`` characters of each word, or of all if it is shorter."""
        h = np.zeros(len(self.start), dtype="uint64")
        for i in range(n):
            at = self.start + i
            inside = at < self.end
            h = np.where(inside, h * np.uint64(_FACTOR) + self.codes[np.minimum(at, len(self.codes) - 1)] + np.uint64(1), h)
        return mix(h)


def chunks(texts: list[str | None], size: int = _CHUNK_CHARS):
    """Index ranges of ``texts`` whose lengths add up to about ``size`` characters each."""
    begin = total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= size:
            yield begin, i + 1
            begin, total = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


def runs(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` consecutive words, and the index of each run's first word.

    No run crosses from one text into the next.
    """
    if len(hashes) < n:
        return np.zeros(0, dtype="uint64"), np.zeros(0, dtype="int64")
    count = len(hashes) - n + 1
    h = np.zeros(count, dtype="uint64")
    for i in range(n):
        h = h * np.uint64(_FACTOR) + hashes[i : count + i]
    last = np.repeat(first[1:], np.diff(first))[:count]
    at = np.flatnonzero(np.arange(count) + n <= last)
    return mix(h[at]), at
