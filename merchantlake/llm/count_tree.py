"""R-tree over the group counts of shingle sets, for joining sets by overlap.

The shingles of a set are hashed into groups; the counts per group are the
set's point.  Two sets share at most the sum of their coordinate-wise minima,
and so do any two points of two boxes with the boxes' upper corners.
"""

from __future__ import annotations

import numpy as np

GROUP_BITS = 8
FAN_OUT = 32
# Box or point pairs whose bounds are worked out together.
PAIRS_AT_ONCE = 4096


class CountTree:
    """Sets packed into leaves by size and counts, with boxes above them up to one root."""

    def __init__(self, sets: list[np.ndarray]):
        groups = 1 << GROUP_BITS
        counts = np.array([np.bincount((s >> np.uint64(64 - GROUP_BITS)).astype(np.intp), minlength=groups)
                           for s in sets], dtype=np.int32)
        sizes = np.array([len(s) for s in sets])
        # Slabs of like size, ordered inside by the counts that differ most.
        slab = np.argsort(np.argsort(sizes, kind="stable")) // (FAN_OUT * FAN_OUT)
        telling = np.argsort(counts.var(axis=0))[-3:] if len(sets) > FAN_OUT else [0]
        order = np.lexsort([*(counts[:, g] for g in telling), slab])
        self.order = order
        self.upper, self.least, self.most = [counts[order]], [sizes[order]], [sizes[order]]
        while len(self.upper[-1]) > 1:
            starts = np.arange(0, len(self.upper[-1]), FAN_OUT)
            self.upper.append(np.maximum.reduceat(self.upper[-1], starts))
            self.least.append(np.minimum.reduceat(self.least[-1], starts))
            self.most.append(np.maximum.reduceat(self.most[-1], starts))

    def _promising(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether sets below the boxes a and b can reach the similarity."""
        least, most, upper = self.least[level], self.most[level], self.upper[level]
        good = (100 * most[a] >= percent * least[b]) & (100 * most[b] >= percent * least[a])
        at = np.flatnonzero(good)
        shared = np.minimum(upper[a[at]], upper[b[at]]).sum(axis=1, dtype=np.int64)
        good[at] = (100 + percent) * shared >= percent * (least[a[at]] + least[b[at]])
        return good

    def candidate_pairs(self, percent: int, joined):
        """Pairs of positions in ``order`` that the bounds cannot exclude, some at a time, nearest first.

        ``joined(level)`` gives per box the component that holds everything
        below it, or -1; pairs inside one component are not looked at again.
        """
        stack = [(len(self.upper) - 1, np.array([0]), np.array([0]))]
        while stack:
            level, a, b = stack.pop()
            if len(a) > PAIRS_AT_ONCE:
                stack.append((level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:]))
                a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
            whole = joined(level)
            apart = (whole[a] != whole[b]) | (whole[a] < 0)
            if level == 0:
                apart &= a < b
            a, b = a[apart], b[apart]
            good = self._promising(level, a, b, percent)
            a, b = a[good], b[good]
            if level == 0:
                yield a, b
                continue
            size = len(self.upper[level - 1])
            for first in range(0, len(a), 4)[::-1]:
                some_a, some_b = a[first:first + 4], b[first:first + 4]
                below = np.arange(FAN_OUT)
                one = (some_a[:, None, None] * FAN_OUT + below[:, None] + 0 * below).ravel()
                two = (some_b[:, None, None] * FAN_OUT + below + 0 * below[:, None]).ravel()
                kept = (one < size) & (two < size) & (one <= two)
                one, two = one[kept], two[kept]
                near = np.argsort(two - one, kind="stable")
                stack.append((level - 1, one[near], two[near]))


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())


def linked_sets(sets: list[np.ndarray], components: list[int], percent: int) -> list[list[int]]:
    """Numbers of sets that pairs with a Jaccard similarity of ``percent`` or more connect, group by group.

    ``components`` tells which sets are known to be connected; sets that are,
    or become so, are not compared again, and a group names one set or more of
    each component that it joins.  Sets are sorted, distinct and not empty.
    """
    tree = CountTree(sets)
    order = tree.order
    label = np.unique(np.array(components)[order], return_inverse=True)[1]
    members = {k: [] for k in set(label.tolist())}
    for position, k in enumerate(label.tolist()):
        members[k].append(position)
    whole: list[np.ndarray | None] = [None] * len(tree.upper)

    def joined(level: int) -> np.ndarray:
        if level == 0:
            return label
        if whole[level] is None:
            low, high = label, label
            for _ in range(level):
                starts = np.arange(0, len(low), FAN_OUT)
                low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            whole[level] = np.where(low == high, low, -1)
        return whole[level]

    joins: dict[int, list[int]] = {}
    for left, right in tree.candidate_pairs(percent, joined):
        for a, b in zip(left.tolist(), right.tolist()):
            if label[a] == label[b]:
                continue
            one, two = sets[order[a]], sets[order[b]]
            if (100 + percent) * _shared(one, two) >= percent * (len(one) + len(two)):
                small, large = sorted((int(label[a]), int(label[b])), key=lambda k: len(members[k]))
                joins.setdefault(large, []).extend([*joins.pop(small, []), int(order[a]), int(order[b])])
                label[members[small]] = large
                members[large] += members.pop(small)
                whole[:] = [None] * len(whole)
    return list(joins.values())
