"""The smallest word-level difference of two texts.

The longest common subsequence is found row by row with one long integer per
word: a bit for each word of the other text, which is 0 where the common
subsequence grows. So a text of 30,000 words takes 30,000 steps, not 900 million.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

#: Bits of rows kept to read a subsequence back; longer pairs of texts are cut in two.
KEPT_BITS = 1 << 28


def _rows(old: Sequence[str], new: Sequence[str]) -> Iterator[int]:
    """After each old word, which new words do not add to the common subsequence."""
    places: dict[str, int] = defaultdict(int)
    for i, word in enumerate(new):
        places[word] |= 1 << i
    every = row = (1 << len(new)) - 1
    for word in old:
        matched = row & places.get(word, 0)
        row = ((row + matched) | (row - matched)) & every
        yield row


def _lengths(old: Sequence[str], new: Sequence[str]) -> np.ndarray:
    """Length of the common subsequence of ``old`` with each beginning of ``new``."""
    row = (1 << len(new)) - 1
    for row in _rows(old, new):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(new) // 8 + 1, "little"), "u1"), bitorder="little")[:len(new)]
    return np.r_[0, np.cumsum(1 - bits.astype(np.int64))]


def common_words(old: Sequence[str], new: Sequence[str]) -> list[tuple[int, int]]:
    """Places of a longest common subsequence in both texts, ascending."""
    start, last = 0, min(len(old), len(new))
    while start < last and old[start] == new[start]:
        start += 1
    end = 0
    while end < last - start and old[-1 - end] == new[-1 - end]:
        end += 1
    a, b = old[start:len(old) - end], new[start:len(new) - end]
    if len(a) * len(b) > KEPT_BITS and len(a) > 1:
        half = len(a) // 2
        cut = int(np.argmax(_lengths(a[:half], b) + _lengths(a[half:][::-1], b[::-1])[::-1]))
        inner = common_words(a[:half], b[:cut]) + [(i + half, j + cut) for i, j in common_words(a[half:], b[cut:])]
    else:
        rows, inner, i, j = [-1, *_rows(a, b)], [], len(a), len(b)
        while i and j:
            if rows[i] >> (j - 1) & 1:
                j -= 1
            elif i > 1 and not rows[i - 1] >> (j - 1) & 1:
                i -= 1
            else:
                i, j = i - 1, j - 1
                inner.append((i, j))
        inner.reverse()
    return ([(i, i) for i in range(start)] + [(i + start, j + start) for i, j in inner]
            + [(len(old) - k, len(new) - k) for k in range(end, 0, -1)])


def word_changes(old: Sequence[str], new: Sequence[str]) -> tuple[int, list[tuple[int, int, list[str]]]]:
    """How many words stay, and (place in ``old``, words removed there, words put
    in their place) of each change, in order."""
    kept, changes, i, j = common_words(old, new), [], 0, 0
    for a, b in [*kept, (len(old), len(new))]:
        if a > i or b > j:
            changes.append((i, a - i, list(new[j:b])))
        i, j = a + 1, b + 1
    return len(kept), changes
