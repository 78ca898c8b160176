"""Sets of word shingles of texts, hashed with whole-batch array arithmetic."""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import blake2b

import numpy as np

SHINGLE_WORDS = 5
# Texts are hashed together up to about this many bytes.
CHUNK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_PLACES = np.array([0x9FB21C651E98DF25, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                    0x8EBC6AF09C88C6E3], dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def unspaced_characters(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts without spaces begin in UTF-8 text: Thai, Lao, Burmese, Khmer, Chinese, Japanese."""
    lead = np.flatnonzero((data >= 0xE0) & (data <= 0xE9))
    lead = lead[lead + 2 < len(data)]
    code = ((data[lead].astype(int) & 15) << 12) | ((data[lead + 1].astype(int) & 63) << 6) | (data[lead + 2] & 63)
    ranges = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3000, 0x9FFF)]
    return lead[np.any([(code >= low) & (code <= high) for low, high in ranges], axis=0)]


def word_hashes(data: np.ndarray, separators: np.ndarray = SPACES,
                alone: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of ``data``; A-Z count as a-z, and the marked bytes separate words.

    ``alone`` holds the places of three-byte characters that are words of their own.
    """
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = ~separators[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if alone is not None and len(alone):
        cuts = np.concatenate((alone, alone + 3))
        cuts = cuts[(cuts < len(data))]
        cuts = cuts[inside[cuts]]
        starts, ends = np.union1d(starts, cuts), np.union1d(ends, cuts[inside[cuts - 1] & (cuts > 0)])
    hashes = np.zeros(len(starts), dtype=np.uint64)
    live, at = np.arange(len(starts)), 0
    while len(live):  # the k-th letter of every word that has one
        letter = data[starts[live] + at].astype(np.uint64)
        hashes[live] = (hashes[live] ^ (letter + np.uint64(1))) * np.uint64(_MULTIPLIER)
        hashes[live] ^= hashes[live] >> np.uint64(29)
        at += 1
        live = live[starts[live] + at < ends[live]]
        if at == 64:
            break
    for k in live:  # the rest of very long words, one by one
        rest = blake2b(data[starts[k] + at:ends[k]].tobytes(), digest_size=8).digest()
        hashes[k] ^= np.uint64(int.from_bytes(rest, "little"))
    return starts, mixed(hashes)


def shingle_sets(texts: Iterable[str | None], words: int = SHINGLE_WORDS) -> Iterable[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``words`` words has its whole word sequence as its
    only shingle; a null text or one without words has none.
    """
    chunk, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        chunk.append(data)
        size += len(data)
        if size >= CHUNK_BYTES:
            yield from _chunk_sets(chunk, words)
            chunk, size = [], 0
    yield from _chunk_sets(chunk, words)


def _chunk_sets(chunk: list[bytes], words: int) -> Iterable[np.ndarray]:
    if not chunk:
        return
    starts, hashes = word_hashes(np.frombuffer(b" ".join(chunk) + b" ", dtype=np.uint8))
    begins = np.concatenate(([0], np.cumsum([len(data) + 1 for data in chunk])))
    first = np.searchsorted(starts, begins)
    places = _PLACES[:words] if words <= len(_PLACES) else mixed(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    count = max(0, len(hashes) - words + 1)
    joined = np.zeros(count, dtype=np.uint64)
    for place, factor in enumerate(places):
        joined += hashes[place:place + count] * factor
    joined = mixed(joined)
    for low, high in zip(first[:-1], first[1:]):
        if high - low >= words:
            yield np.unique(joined[low:high - words + 1])
        elif high > low:
            short = (hashes[low:high] * places[:high - low]).sum(dtype=np.uint64, keepdims=True)
            yield mixed(short ^ np.uint64(high - low))
        else:
            yield np.empty(0, dtype=np.uint64)
