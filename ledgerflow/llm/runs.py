"""Finding runs: stretches of a text that repeat the same few words over and over.

A run with period p and length l is the pair of its suffixes that start p words apart: they agree
on l - p words and differ in the word before and after. Such maximal pairs are enumerated bottom
up in the tree of LCP intervals, so a run's bounds are known from the pair alone.
"""

from __future__ import annotations

from bisect import bisect, insort
from fractions import Fraction
from itertools import chain, count

import numpy as np
from pyspark.sql import DataFrame

from ledgerflow.llm.texts import WORDS, map_texts

SCHEMA = (
    "n_words long, runs array<struct<start:long,length:long,period:long>>, "
    "strongest struct<start:long,length:long,period:long>, collapsed string"
)


def repeated_suffixes(words: np.ndarray, min_common: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share many words with another one, sorted, and how many words each shares with
    the one before it (0 where that is less than ``min_common``). All that share ``min_common`` words are there.

    Suffixes are ranked by their first 1, 2, 4, ... words. Those that are alone with theirs are
    settled, so later steps only sort what is still repeated.
    """
    n = len(words)
    # A suffix is ranked by the place at which the group of its equals starts in sorted order.
    rank = np.full(n + 1, -1, np.int64)
    levels, width, left, key = [], 1, np.arange(n), words
    while len(left):
        at = np.argsort(key)
        left, key = left[at], key[at]
        old, place = rank[left], np.arange(len(left))
        first = lambda values: np.maximum.accumulate(np.where(np.r_[True, values[1:] != values[:-1]], place, 0))
        rank[left] = (old + first(key) - first(old)) if levels else first(key)
        ranks = rank[left]
        same = ranks[1:] == ranks[:-1]
        left = left[np.r_[same, False] | np.r_[False, same]]
        if width <= min_common:
            suffixes = left
        members = np.sort(left)
        levels.append((width, members, rank[members]))
        key = rank[left] * (n + 1) + rank[np.minimum(left + width, n)] + 1
        width *= 2
    suffixes = suffixes[np.argsort(rank[suffixes])] if n else left
    common = np.zeros(len(suffixes), np.int64)
    a, b = suffixes[:-1], suffixes[1:]
    for width, members, ranks in reversed(levels):
        if len(members):
            i, j = (np.minimum(np.searchsorted(members, x), len(members) - 1) for x in (a, b))
            same = (members[i] == a) & (members[j] == b) & (ranks[i] == ranks[j])
            common[1:] += width * same
            a, b = a + width * same, b + width * same
    return suffixes, np.where(common >= min_common, common, 0)


def maximal_pairs(suffixes: list[int], common: list[int], before: list[int], min_length: int, min_repeats: int) -> dict[tuple[int, int], int]:
    """The runs as {(start, length): period}.

    Visits the LCP intervals bottom up. Each keeps the places of its suffixes in order, and the
    smaller of two joined lists is looked up in the larger one. Of the pairs with different words
    before them only neighbours are taken: pairs further apart give a multiple of the run's period.
    """
    found: dict[tuple[int, int], int] = {}
    open_lists: list[tuple[list[int], int]] = []
    for k, suffix in enumerate(suffixes):
        shared = common[k + 1] if k + 1 < len(suffixes) else 0
        places = [suffix]
        while open_lists and open_lists[-1][1] >= shared:
            others, size = open_lists.pop()
            if len(places) > len(others):
                places, others = others, places
            for x in places:
                at = bisect(others, x)
                for y in others[max(at - 1, 0) : at + 1]:
                    period = abs(x - y)
                    if size + period >= max(min_length, min_repeats * period) and before[x] != before[y]:
                        run = (min(x, y), size + period)
                        found[run] = min(period, found.get(run, period))
            for x in places:
                insort(others, x)
            places = others
        if shared:
            open_lists.append((places, shared))
    return found


def measure(texts: list, min_length: int, min_repeats: int) -> dict[str, list]:
    """The columns of ``SCHEMA`` for a list of texts."""
    words = [WORDS.findall(t) if t else [] for t in texts]
    starts = np.cumsum([0, *[len(w) + 1 for w in words]])
    # All texts are searched at once. A word of its own ends each, so nothing is shared across it.
    flat = chain.from_iterable(chain(text, (i,)) for i, text in enumerate(words))
    ids = np.fromiter(map({}.setdefault, flat, count()), np.int64, starts[-1])
    # A pair shares its length less one period, which is least when the period is largest.
    min_common = max(1, -(-min_length * (min_repeats - 1) // min_repeats))
    suffixes, common = repeated_suffixes(ids, min_common)
    before = np.roll(ids, 1).tolist()
    runs: list[list] = [[] for _ in texts]
    found = maximal_pairs(suffixes.tolist(), common.tolist(), before, min_length, min_repeats)
    owner = np.searchsorted(starts, np.array([start for start, _ in found], np.int64), side="right") - 1
    for text, ((start, length), period) in zip(owner.tolist(), found.items()):
        runs[text].append((start - int(starts[text]), length, period))
    strongest, collapsed = [], []
    for i, (text, own) in enumerate(zip(words, runs)):
        own.sort(key=lambda r: (r[0], r[2]))
        strongest.append(max(own, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2])) if own else None)
        if own:
            edges = np.zeros(len(text) + 1, np.int64)
            for start, length, period in own:
                edges[start + period] += 1
                edges[start + length] -= 1
            text = [w for w, inside in zip(text, np.cumsum(edges[:-1]).tolist()) if not inside]
        collapsed.append(None if texts[i] is None else " ".join(text))
    named = lambda r: r and dict(zip(("start", "length", "period"), r))
    return {
        "n_words": [len(w) for w in words], "runs": [list(map(named, own)) for own in runs],
        "strongest": [named(r) for r in strongest], "collapsed": collapsed,
    }


def find_runs(rows: DataFrame, *, text: str = "text", min_length: int = 24, min_repeats: int = 3) -> DataFrame:
    """Find the runs in every whole text and take their repetitions out.

    A run is a stretch of consecutive words in which words ``period`` apart are equal, that no
    neighbouring word extends, and that has ``min_length`` words and ``min_repeats`` periods or more.
    Periods are the smallest possible. Returns the columns of ``rows`` but for the text, and

    * ``n_words``, the words of the text;
    * ``runs``, by start and period, in word numbers from 0;
    * ``strongest``, the run with the most repetitions (of several the first, then the shortest period);
    * ``collapsed``, the words joined by blanks without those inside a run after its first period.

    ``rows`` must not already have columns of these names. A null text has no runs and stays null;
    an empty one stays empty. Repeated rows are treated alike.
    """
    return map_texts(rows, lambda texts: measure(texts, min_length, min_repeats), SCHEMA, text=text)
