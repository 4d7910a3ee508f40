"""Runs of words that repeat with a fixed period, and texts without the repetition.

A run is a stretch of words in which words one period apart are equal, and which
no neighbouring word extends.  A suffix tree of the text and one of its reversal
(Ukkonen's construction) tell how far two places agree forwards and backwards:
that is the depth of their lowest common ancestor, found in constant time on the
tree's Euler tour.  Every run has a period that is a Lyndon word under the usual
or the inverted order of words, so the longest Lyndon word at each place is all
that needs extending in both directions.
"""

from __future__ import annotations

from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_REPEATS = 4
LEAST_WORDS = 6
SHORTENING_ROUNDS = 8   # more of them shorten little, and results do not depend on them

RUN = "struct<start: bigint, length: bigint, period: bigint>"


class SuffixTree:
    """Suffix tree of a sequence of positive numbers, closed by an end mark below all of them.

    Leaves have the number of the place where their suffix begins; the root and
    all other inner nodes have higher numbers.
    """

    def __init__(self, sequence: list[int]):
        self.length = len(sequence)
        self.root = self.length + 1
        self.alphabet = max(sequence, default=0) + 1
        self._build([*sequence, 0])
        self._walk()

    def _build(self, text: list[int]) -> None:
        """Add the text's symbols one by one, keeping all suffixes so far in the tree."""
        total, alphabet, root = len(text), self.alphabet, self.root
        nodes = 2 * total + 1
        first, last, link, depth = [0] * nodes, [total] * nodes, [root] * nodes, [0] * nodes
        child: dict[int, int] = {}
        leaf, inner = 0, root + 1
        node, edge, along = root, 0, 0      # where the longest suffix that occurred before ends
        for place, symbol in enumerate(text):
            unlinked = 0
            while leaf <= place:
                if not along:
                    edge = place
                key = node * alphabet + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = leaf
                    first[leaf] = place
                    if unlinked:
                        link[unlinked], unlinked = node, 0
                else:
                    start = first[below]
                    span = last[below] - start
                    if along >= span:
                        edge, along, node = edge + span, along - span, below
                        continue
                    if text[start + along] == symbol:
                        along += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    middle, inner = inner, inner + 1
                    first[middle], last[middle], depth[middle] = start, start + along, depth[node] + along
                    first[below] = start + along
                    child[key] = middle
                    child[middle * alphabet + text[start + along]] = below
                    child[middle * alphabet + symbol] = leaf
                    first[leaf] = place
                    if unlinked:
                        link[unlinked] = middle
                    unlinked = middle
                leaf += 1
                if node != root:
                    node = link[node]
                elif along:
                    edge, along = edge + 1, along - 1
        self._child, self._depth, self._nodes = child, np.array(depth, np.int32), nodes

    def _children(self, inverted: bool) -> tuple[list[int], list[int], np.ndarray]:
        """Where each node's children begin and end among all children, the first in order last."""
        keys = np.fromiter(self._child.keys(), np.int64, len(self._child))
        nodes, symbols = np.divmod(keys, self.alphabet)
        # The end mark comes first in either order.
        order = np.lexsort((np.where(symbols == 0, self.alphabet, symbols) if inverted else -symbols, nodes))
        counts = np.bincount(nodes, minlength=self._nodes)
        ends = np.cumsum(counts)
        found = np.fromiter(self._child.values(), np.int64, len(keys))[order]
        return (ends - counts).tolist(), ends.tolist(), np.stack([found, nodes[order] + self._nodes], 1).ravel()

    def _tour(self, inverted: bool) -> np.ndarray:
        """Nodes in the order of an Euler tour; a node that is returned to is raised by the number of nodes."""
        begin, end, visits = self._children(inverted)
        visits = visits.tolist()
        leaves, nodes = self.length, self._nodes
        waiting, tour = [self.root], []
        while waiting:
            node = waiting.pop()
            tour.append(node)
            if leaves < node < nodes:
                waiting += visits[2 * begin[node]:2 * end[node] - 1]
        return np.array(tour)

    def _walk(self) -> None:
        tour = self._tour(inverted=False)
        at = np.flatnonzero(tour <= self.length)
        self.ranks = self._ranks(tour)
        # The tour is lowest between two neighbouring leaves at their common ancestor.
        depths = self._depth[tour % self._nodes]
        depths[at] = self.length + 1
        lowest = np.minimum.reduceat(depths, at)[:-1]
        self._lowest = [lowest]
        while 2 ** len(self._lowest) <= len(lowest):
            half = 2 ** (len(self._lowest) - 1)
            self._lowest.append(np.minimum(self._lowest[-1][:-half], self._lowest[-1][half:]))

    def _ranks(self, tour: np.ndarray) -> np.ndarray:
        leaves = tour[tour <= self.length]
        ranks = np.empty(len(leaves), np.int64)
        ranks[leaves] = np.arange(len(leaves))
        return ranks

    def inverted_ranks(self) -> np.ndarray:
        """Rank of each suffix if the order of the symbols is inverted."""
        return self._ranks(self._tour(inverted=True))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at two different places have in common, for many pairs at once."""
        low, high = np.minimum(self.ranks[a], self.ranks[b]), np.maximum(self.ranks[a], self.ranks[b])
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(low), np.int64)
        for number, lowest in enumerate(self._lowest):
            here = np.flatnonzero(level == number)
            found[here] = np.minimum(lowest[low[here]], lowest[high[here] - (1 << number)])
        return found


def lyndon_ends(ranks: np.ndarray) -> np.ndarray:
    """Where the longest Lyndon word from each place ends: at the next smaller suffix."""
    ranks = ranks.tolist()
    ends, waiting = [0] * len(ranks), []
    for place, rank in enumerate(ranks):
        while waiting and ranks[waiting[-1]] > rank:
            ends[waiting.pop()] = place
        waiting.append(place)
    return np.array(ends[:-1])


def runs_of(sequence: list[int], least_repeats: int, least_length: int) -> np.ndarray:
    """All runs of a sequence of positive numbers as rows (start, length, period), in order."""
    n = len(sequence)
    forwards, backwards = SuffixTree(sequence), SuffixTree(sequence[::-1])
    found = []
    for ranks in (forwards.ranks, forwards.inverted_ranks()):
        starts = np.arange(n)
        ends = lyndon_ends(ranks)
        before, after = backwards.common(n - starts, n - ends), forwards.common(starts, ends)
        periods = ends - starts
        found.append(np.stack([starts - before, before + periods + after, periods], 1))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(least_length, least_repeats * runs[:, 2])]
    return np.unique(runs, axis=0)


def _recurring(words: list, least_repeats: int, least_length: int) -> np.ndarray:
    """A number for each word that may lie in a run, 0 for all others.

    Each word of a run occurs in it once a period.  A word that occurs less often
    in its stretch is in no run and ends the stretch, which makes others rare.
    """
    often = [word for word, count in Counter(words).items() if count >= least_repeats]
    numbers = np.fromiter(map(dict(zip(often, range(1, len(often) + 1))).get, words, repeat(0)), np.int64, len(words))
    for _ in range(SHORTENING_ROUNDS):
        at = np.flatnonzero(numbers)
        stretch = np.cumsum(np.diff(at, prepend=-2) != 1)
        _, kind, counts = np.unique(stretch * (len(often) + 1) + numbers[at], return_inverse=True, return_counts=True)
        rare = (counts[kind] < least_repeats) | (np.bincount(stretch)[stretch] < least_length)
        if not rare.any():
            break
        numbers[at[rare]] = 0
    return numbers


def word_runs(words: list, least_repeats: int = LEAST_REPEATS, least_length: int = LEAST_WORDS) -> np.ndarray:
    """Runs of a list of words as rows (start, length, period), by start and period."""
    numbers = _recurring(words, max(2, least_repeats), least_length)
    at = np.flatnonzero(numbers)
    if not len(at):
        return np.empty((0, 3), np.int64)
    # Words in no run are left out; a symbol of its own for each gap keeps runs from crossing it.
    gaps = np.flatnonzero(np.diff(at) != 1) + 1
    symbols = np.insert(numbers[at], gaps, numbers.max() + 1 + np.arange(len(gaps)))
    places = np.insert(at, gaps, -1)
    _, symbols = np.unique(symbols, return_inverse=True)
    runs = runs_of((symbols + 1).tolist(), max(2, least_repeats), least_length)
    runs[:, 0] = places[runs[:, 0]]
    return runs


def without_repetition(words: list, runs: np.ndarray) -> list:
    """The words that are in no run, or only in the first period of each."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def periodic_runs(text: Column, least_repeats: int = LEAST_REPEATS, least_length: int = LEAST_WORDS) -> Column:
    """Column with a text's ``runs`` and its ``collapsed`` text.

    Words are separated by ASCII white space.  ``runs`` has ``start`` (number of
    the first word, from 0), ``length`` and smallest ``period`` in words of every
    run with at least ``least_repeats`` periods (2 or more) and ``least_length``
    words.  ``collapsed`` keeps one period of each run, words joined by one space.
    A null or blank text has no run and an empty collapsed text.  Memory grows
    with the number of words of one text that recur often enough to be in a run.
    """
    @F.arrow_udf(f"struct<runs: array<{RUN}>, collapsed: string>")
    def find(texts: pa.Array) -> pa.Array:
        found, collapsed = [], []
        for text in texts.cast(pa.large_binary()).to_pylist():
            words = (text or b"").split()
            runs = word_runs(words, least_repeats, least_length)
            found.append(runs)
            collapsed.append(b" ".join(without_repetition(words, runs) if len(runs) else words))
        offsets = np.cumsum([0, *map(len, found)])
        fields = np.concatenate([np.empty((0, 3), np.int64), *found]).T
        runs = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
                                           pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return find(text)


def strongest_run(runs: Column) -> Column:
    """The run with most periods, compared exactly; of equal ones the first, then that of the shortest period."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.aggregate(runs, F.lit(None).cast(RUN), lambda best, run: F.when(best.isNull() | more(run, best), run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the strongest run, and digests of all runs and of the collapsed text.

    Repeated rows are reported as often as they come; an empty table gives an
    empty report.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found"))
    found = found.select("doc_id", "found.runs", "found.collapsed").withColumn("best", strongest_run(F.col("runs")))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
