"""Words of whole texts as 64-bit numbers, worked out with NumPy inside tasks.

Words are the stretches between ASCII white space.  Equal words get equal numbers;
different ones collide with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: Bytes worked on at a time, which bounds the memory of the temporary arrays.
PIECE = 1 << 21
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
FOLD = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C13)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, one to one."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    """1, b, b**2 ... modulo 2**64."""
    out = np.full(n, _STEP, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _piece(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words in a stretch of bytes that ends outside a word."""
    inside = ~SPACES[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    lengths = ends - starts
    letters = _BYTES[raw[inside]]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    letters *= _powers(int(lengths.max()) + 1)[place]
    return mix(np.add.reduceat(letters, first) + lengths.astype(np.uint64)), starts


def hash_words(texts: Sequence[str | None], fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts, one text after the other, and the number of words of each text.

    A null text has no words.  ``fold_case`` reads A-Z as a-z.
    """
    raws = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.fromiter(map(len, raws), np.int64, len(raws)) + 1
    data = np.frombuffer(b"\n".join([*raws, b""]), np.uint8)
    if fold_case:
        data = FOLD[data]
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        while end < len(data) and not SPACES[data[end - 1]]:
            ahead = np.flatnonzero(SPACES[data[end:end + PIECE]])
            end = end + int(ahead[0]) + 1 if len(ahead) else min(end + PIECE, len(data))
        found, where = _piece(data[at:end])
        hashes.append(found)
        starts.append(where + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(raws), np.int64)
    counts = np.diff(np.searchsorted(np.concatenate(starts), np.cumsum(sizes)), prepend=0)
    return np.concatenate(hashes), counts


def runs(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash for every run of ``length`` consecutive numbers, by its first place."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    base = np.uint64(0xD1342543DE82EF95 + 8 * seed)
    out, done, power = None, 0, mix(words + np.uint64(seed))
    width = 1
    while width <= length:  # runs of 1, 2, 4 ... put together to the length asked for
        if length & width:
            part = power[done:done + n]
            out = part.copy() if out is None else mix(out * base + part)
            done += width
        if 2 * width <= length:
            power = mix(power[:-width] * base + power[width:])
        width *= 2
    return out
