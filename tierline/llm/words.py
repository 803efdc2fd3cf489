"""Words, word hashes, shingles and MinHash values of many texts at once.

A word is a maximal run of ASCII letters, digits and non-ASCII characters;
A-Z count as a-z.  In UTF-8 every byte of a non-ASCII character is 0x80 or
more, so one byte table does the whole normalisation.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5

_KEEP = b"0123456789abcdefghijklmnopqrstuvwxyz"
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b in _KEEP or b >= 128 else 32
               for b in range(256))
_PIECE = 1 << 20


def plain_bytes(text: str | None) -> bytes:
    """Lower-cased words of a text with a space for every other character.

    The result has one byte for each UTF-8 byte of the text, so offsets in
    one are offsets in the other.  Null counts as an empty text.
    """
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN)


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n - 1, b, np.uint64)], dtype=np.uint64)
                 for b in (base, pow(base, -1, 2**64)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(plain: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in order, and each text's word count.

    Works through the joined texts in pieces that end between words, so memory
    depends on neither the number nor the length of the texts.
    """
    data = b" ".join(plain) + b" "
    hashes, starts, lo = [], [], 0
    while lo < len(data):
        hi = min(lo + _PIECE, len(data))
        cut = data.rfind(b" ", lo, hi)
        hi = cut + 1 if cut >= 0 else data.find(b" ", hi) + 1
        a = np.frombuffer(data, np.uint8, hi - lo, lo)
        inside = np.r_[False, a != 32, False]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        begin, end = edges[::2], edges[1::2]
        power, inverse = _powers(1 << max(20, len(a).bit_length()))
        total = np.r_[np.uint64(0), np.cumsum(_byte_codes()[a] * power[:len(a)], dtype=np.uint64)]
        hashes.append(mix((total[end] - total[begin]) * inverse[begin]))
        starts.append(begin + lo)
        lo = hi
    ends = np.cumsum([len(p) + 1 for p in plain])
    upto = np.searchsorted(np.concatenate(starts), ends) if starts else np.zeros(0, np.int64)
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64),
            np.diff(upto, prepend=0))


def shingles(hashes: np.ndarray, counts: np.ndarray, lead: int = 0,
             size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and their number for each text.

    ``lead`` blanks stand before each text that has words.  What is still
    shorter than a shingle is filled up with blanks behind, so every text with
    words has at least one shingle.
    """
    length = np.where(counts > 0, np.maximum(counts + lead, size), 0)
    first = np.cumsum(length) - length
    row = np.zeros(int(length.sum()), np.uint64)
    row[np.arange(len(hashes)) + np.repeat(first + lead - (np.cumsum(counts) - counts), counts)] = hashes
    number = np.where(length > 0, length - size + 1, 0)
    if not len(row):
        return row, number
    code = np.zeros(len(row) - size + 1, np.uint64)
    for j in range(size):
        code = code * np.uint64(0xD1342543DE82EF95) + row[j:len(row) - size + 1 + j]
    begin = np.repeat(first - (np.cumsum(number) - number), number)
    return mix(code[np.arange(int(number.sum())) + begin]), number


@lru_cache(maxsize=4)
def permutations(n: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Factors and offsets of ``n`` universal hash permutations of 32-bit integers."""
    rng = np.random.default_rng(seed)
    return (rng.integers(0, 2**31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 2**32, n, dtype=np.uint32))


def minhash(codes: np.ndarray, number: np.ndarray, n: int) -> np.ndarray:
    """The least value of each permutation over each text's shingles, 32 bits each.

    Texts without shingles get the largest value everywhere.
    """
    out = np.full((len(number), n), 0xFFFFFFFF, np.uint32)
    some = np.flatnonzero(number)
    begin = (np.cumsum(number) - number)[some]
    short = (codes >> np.uint64(32)).astype(np.uint32)
    factor, offset = permutations(n)
    lo = 0
    while lo < len(some):
        hi = max(lo + 1, int(np.searchsorted(begin, begin[lo] + 32768)))
        to = begin[hi] if hi < len(some) else len(short)
        part, at = short[begin[lo]:to], begin[lo:hi] - begin[lo]
        for k in range(n):
            out[some[lo:hi], k] = np.minimum.reduceat(part * factor[k] + offset[k], at)
        lo = hi
    return out
