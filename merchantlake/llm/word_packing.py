"""Pack unsigned integers into 64-bit words: small ones share a word, large ones get more bits.

Each word holds a selector in its top four bits and up to 60 bits of values of
one width.  Values over 60 bits are kept aside and their word only counts them
in.  Every block of values starts a new word, and the number of the word where
it starts is stored, so blocks can be decoded on their own.
"""

from __future__ import annotations

import numpy as np

# Values per word by selector, as many as fit into 60 bits: each gets 60 // values bits.
VALUES_PER_WORD = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = 60 // VALUES_PER_WORD
ESCAPE = 14  # one value, stored aside with its 64 bits
BLOCK = 1024
_PAYLOAD = np.uint64((1 << 60) - 1)


def _best_selectors(values: np.ndarray) -> np.ndarray:
    """For every place, the selector of the word that takes the most values from there on within the block."""
    blocks = -(-len(values) // BLOCK)
    bits = np.full(blocks * BLOCK, 64, dtype=np.uint8)
    bits[:len(values)] = np.frexp(values.astype(np.float64))[1]
    widest, length = bits.reshape(blocks, BLOCK), 1  # of the next ``length`` values
    # What fits into one selector's word fits into that of any with fewer values, so counting them is enough.
    best = np.full((blocks, BLOCK), ESCAPE, dtype=np.int8)
    for selector in range(ESCAPE - 1, -1, -1):
        more = int(VALUES_PER_WORD[selector]) - length
        widest = np.maximum(widest[:, :widest.shape[1] - more], widest[:, more:])
        length += more
        best[:, :widest.shape[1]] -= widest <= np.uint8(WIDTHS[selector])
    return best.reshape(-1)


def pack_words(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``words, block_starts, escaped`` of the unsigned 64-bit ``values``; ``block_starts`` counts words."""
    values = np.ascontiguousarray(values, dtype=np.uint64)
    if not len(values):
        return values, np.zeros(0, dtype=np.int64), values
    first = np.arange(0, len(values), BLOCK)
    last = np.minimum(first + BLOCK, len(values))
    best = _best_selectors(values)
    begins = np.zeros(len(values), dtype=bool)
    at, ends = first, last
    while len(at):  # one step places a word in every block
        begins[at] = True
        at = at + VALUES_PER_WORD[best[at]]
        at, ends = at[at < ends], ends[at < ends]
    at = np.flatnonzero(begins)
    selectors = best[at]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in range(ESCAPE):
        own = np.flatnonzero(selectors == selector)
        for place in range(VALUES_PER_WORD[selector] if len(own) else 0):
            words[own] |= values[at[own] + place] << np.uint64(place * WIDTHS[selector])
    return words, np.searchsorted(at, first), values[at[selectors == ESCAPE]]


def unpack_words(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The values of ``words``, which may be any whole blocks with their escaped values."""
    selectors = (words >> np.uint64(60)).astype(np.int8)
    counts = VALUES_PER_WORD[selectors]
    starts = np.cumsum(counts) - counts
    values = np.empty(int(counts.sum()), dtype=np.uint64)
    for selector in range(ESCAPE):
        own = np.flatnonzero(selectors == selector)
        payload = words[own] & _PAYLOAD
        low = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for place in range(VALUES_PER_WORD[selector] if len(own) else 0):
            values[starts[own] + place] = (payload >> np.uint64(place * WIDTHS[selector])) & low
    values[starts[selectors == ESCAPE]] = escaped
    return values
