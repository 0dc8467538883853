"""Suffix arrays by induced sorting, vectorised bucket by bucket.

Suffixes are of type L (larger than the next one) or S (smaller).  The
leftmost S suffix of each rising stretch (LMS) starts a substring; once the LMS
suffixes are in order, two linear passes induce the order of all others.  Inside
a pass everything that starts with one character is placed at once: a run of
that character is ordered by its remaining length, so no step depends on another
of the same bucket.

The order is exact for the first ``depth`` characters, which is all that a
search for repeats of that length needs; suffixes that agree further may come in
any order.
"""

from __future__ import annotations

import numpy as np

from factorlake.llm.text import mix

_VALUES = 300
_BASE = 0x9E3779B97F4A7C15


class Prefixes:
    """Hashes of any substring, from one running total."""

    def __init__(self, text: np.ndarray):
        powers = np.full(text.size, _BASE, np.uint64)
        powers[:1] = 1
        np.cumprod(powers, out=powers)
        self.total = np.zeros(text.size + 1, np.uint64)
        np.cumsum(mix(np.arange(1, _VALUES, dtype=np.uint64))[text] * powers, out=self.total[1:])
        back = np.full(text.size + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        back[0] = 1
        self.inverse = np.cumprod(back, out=back)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.total[ends] - self.total[starts]) * self.inverse[starts]


class _Text:
    """A text that ends with its only smallest character, and the runs of equal characters in it."""

    def __init__(self, text: np.ndarray):
        self.text, size = text, text.size
        starts = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
        lengths = np.diff(starts, append=size)
        letters = text[starts].astype(np.int32)
        rising = np.append(letters[1:] > letters[:-1], False)
        leftmost = starts[1:][rising[1:] & ~rising[:-1]]
        self.lms = leftmost.astype(np.int32)
        self.length = np.repeat(lengths.astype(np.int32), lengths)  # of the run that a position is in
        self.letters = int(text.max()) + 1

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """All suffixes in order, from LMS suffixes in order."""
        larger = self._pass(self._by_letter(seeds), False)
        smaller = self._pass([part[::-1] for part in larger], True)
        end = np.array([self.text.size - 1], np.int32)
        return np.concatenate([end, *(x for c in range(1, len(larger)) for x in (larger[c], smaller[c][::-1]))])

    def _by_letter(self, positions: np.ndarray) -> list[np.ndarray]:
        letters = self.text[positions]
        order = np.argsort(letters, kind="stable")
        return np.split(positions[order], np.cumsum(np.bincount(letters, minlength=self.letters))[:-1])

    def _pass(self, given: list[np.ndarray], down: bool) -> list[np.ndarray]:
        """Place one type: upwards the L suffixes, downwards the S suffixes, largest first.

        ``given`` holds, for each letter, the suffixes of the other type that lend their order.
        """
        size = self.letters
        arrived: list[list[np.ndarray]] = [[] for _ in range(size)]
        placed = [np.empty(0, np.int32)] * size
        for c in range(size - 1, -1, -1) if down else range(size):
            own = np.concatenate(arrived[c]) if arrived[c] else placed[c]
            arrived[c] = []
            if own.size:
                own = placed[c] = self._with_runs(own)
            sources = np.concatenate([own, given[c]]) if given[c].size else own
            before = sources[sources > 0] - 1
            letters = self.text[before]
            here = letters < c if down else letters > c
            before, letters = before[here], letters[here]
            if not before.size:
                continue
            order = np.argsort(letters, kind="stable")
            before, each = before[order], np.bincount(letters, minlength=size)
            at = 0
            for d in np.flatnonzero(each).tolist():
                arrived[d].append(before[at:at + each[d]])
                at += each[d]
        return placed

    def _with_runs(self, last: np.ndarray) -> np.ndarray:
        """Suffixes that start inside the runs whose last positions are given, nearest the end first."""
        lengths = self.length[last]
        if lengths.max() == 1:
            return last
        which = np.repeat(np.arange(last.size, dtype=np.int32), lengths)
        back = np.arange(which.size, dtype=np.int32) - np.repeat(np.cumsum(lengths) - lengths, lengths).astype(np.int32)
        order = np.argsort(back, kind="stable")
        return (last[which] - back)[order]


def order_names(names: np.ndarray, blocks: int) -> np.ndarray:
    """Order of the suffixes of a sequence of names by their first ``blocks`` names.

    Two neighbouring names make a name of twice the length; the sequence of these is sorted in turn.
    """
    if blocks <= 1 or int(names.max()) + 1 == names.size:
        return np.argsort(names, kind="stable")

    def renamed(ranks: np.ndarray, step: int) -> np.ndarray:
        nxt = np.zeros(ranks.size, np.int64)
        nxt[:-step] = ranks[step:] + 1
        both = ranks.astype(np.int64) * (int(ranks.max()) + 2) + nxt
        order = np.argsort(both)
        new = np.concatenate([[0], np.cumsum(both[order][1:] != both[order][:-1])])
        out = np.empty(ranks.size, np.int64)
        out[order] = new
        return out if 2 * step >= blocks or int(new[-1]) + 1 == ranks.size or 2 * step >= ranks.size \
            else renamed(out, 2 * step)
    return np.argsort(renamed(names, 1) if names.size > 1 else names, kind="stable")


def suffix_array(text: np.ndarray, depth: int, prefixes: Prefixes | None = None) -> np.ndarray:
    """Positions of ``text`` (small unsigned integers) in the order of their first ``depth`` characters."""
    if text.size < 2:
        return np.arange(text.size, dtype=np.int32)
    # a unique smallest character ends the text
    whole = np.append(text.astype(np.uint16) + 1, 0).astype(np.uint16)
    shape = _Text(whole)
    lms = np.append(shape.lms, text.size).astype(np.int32)
    rough = shape.induce(lms)
    is_lms = np.zeros(whole.size, bool)
    is_lms[lms] = True
    ordered = rough[is_lms[rough]]
    # LMS substrings, each up to and including the next one's first character, get names by their order
    following = np.zeros(whole.size, np.int32)
    following[lms[:-1]] = lms[1:] + 1
    following[lms[-1]] = whole.size
    hashes = (prefixes or Prefixes(text))
    ends = np.minimum(following[ordered], text.size)
    content = hashes(np.minimum(ordered, text.size), ends) + mix((following[ordered] - ordered).astype(np.uint64))
    names = np.empty(whole.size, np.int64)
    names[ordered] = np.concatenate([[0], np.cumsum(content[1:] != content[:-1])])
    order = order_names(names[lms], -(-depth // 2))
    exact = shape.induce(lms[order])
    return exact[exact < text.size]


def permuted_matches(order: np.ndarray, prefixes: Prefixes, length: int, size: int) -> np.ndarray:
    """For each text position, whether it shares ``length`` characters with its predecessor in the suffix array."""
    before = np.full(size, -1, np.int32)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero((before >= 0) & (np.arange(size) + length <= size) & (before + length <= size))
    out = np.zeros(size, bool)
    out[at] = prefixes(at, at + length) == prefixes(before[at], before[at] + length)
    return out
