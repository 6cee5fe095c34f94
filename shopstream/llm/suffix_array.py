"""Suffix arrays by prefix doubling.

Each round sorts all suffixes by twice as many symbols as the one before: a suffix is known by
its rank among the prefixes compared so far and by the rank of the suffix that follows them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def suffix_array(text: Sequence[int] | np.ndarray) -> list[int]:
    """Start positions of all suffixes of ``text`` in lexicographic order."""
    n, compared = len(text), 1
    order, rank = np.arange(n), np.unique(np.asarray(text, np.int64), return_inverse=True)[1] + 1
    ranks = 0
    while ranks < n:
        follows = np.zeros(n, np.int64)  # nothing sorts before every symbol
        follows[:-compared] = rank[compared:]
        key = rank * (n + 1) + follows
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.diff(key[order], prepend=-1) > 0)
        ranks, compared = rank[order[-1]], 2 * compared
    return order.tolist()
