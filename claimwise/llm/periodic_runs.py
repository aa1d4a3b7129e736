"""Periodic runs of words: places where a text repeats the same few words over and over.

Two suffixes of a text that agree in their first ``l`` words and begin ``d`` words
apart, with ``d`` at most ``l``, lie in a run of period ``d``. To find every run
once, the suffixes are sorted and then united into classes, as Kruskal's method
unites trees, from the longest common prefix down. Each class keeps its positions
in order. When two classes meet at ``l``, the positions that become neighbours share
exactly ``l`` words, and no shorter period can lie between them: they seed a run,
which begins there if the words before them differ.

A run worth reporting has a least length and a least number of periods, so classes
need not meet below the common prefix that such a run has. Texts without any words
that repeat to that length are done after one pass.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from claimwise.llm.text_arrays import BASE, mix, prefix_sums, range_hashes, text_slices, windows

LEAST_WORDS = 6
LEAST_PERIODS = 4


def _common_from(least_words: int, least_periods: int) -> int:
    """The shortest common prefix of suffixes one period apart in a run that counts."""
    lengths = [max(least_words, least_periods * period) - period for period in range(1, least_words + 1)]
    return max(min(lengths), 1)


def _busy(words: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Whether each text has ``size`` words in a row that it repeats anywhere."""
    starts, owner = windows(first, size)
    found = mix(range_hashes(prefix_sums(words), starts, starts + size) + owner.astype(np.uint64) * np.uint64(BASE))
    order = np.argsort(found)
    busy = np.zeros(len(first) - 1, dtype=bool)
    busy[owner[order[1:][found[order[1:]] == found[order[:-1]]]]] = True
    return busy


def suffix_order(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of all texts in order, text by text, and how many words each shares with the one before it.

    Ranks by the first 1, 2, 4, ... words follow from each other; only suffixes that
    still tie are sorted again. ``owner`` numbers the text of each word, in order.
    """
    count = len(words)

    def ranked(order: np.ndarray, new: np.ndarray, at: np.ndarray) -> np.ndarray:
        return at[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]

    order = np.lexsort((words, owner))
    new = np.ones(count, dtype=bool)
    new[1:] = (words[order[1:]] != words[order[:-1]]) | (owner[order[1:]] != owner[order[:-1]])
    rank = np.empty(count, dtype=np.int32)
    rank[order] = ranked(order, new, np.arange(count))
    levels, step = [rank], 1
    ends = np.searchsorted(owner, owner, side="right")  # where the text of each word ends
    while True:
        sizes = np.bincount(rank, minlength=count)
        tied = order[sizes[rank[order]] > 1]
        if not len(tied):
            break
        later = tied + step
        key = np.where(later < ends[tied], rank[np.minimum(later, count - 1)] + 1, 0)
        places = np.flatnonzero(sizes[rank[order]] > 1)
        inner = np.lexsort((key, rank[tied]))
        tied, key = tied[inner], key[inner]
        order[places] = tied
        new = np.ones(len(tied), dtype=bool)
        new[1:] = (rank[tied[1:]] != rank[tied[:-1]]) | (key[1:] != key[:-1])
        finer = rank.copy()
        finer[tied] = ranked(tied, new, places)
        rank, step = finer, 2 * step
        levels.append(rank)
    one, two = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(one), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        inside = (one < ends[order[:-1]]) & (two < ends[order[1:]])
        at_one, at_two = np.minimum(one, count - 1), np.minimum(two, count - 1)
        equal = inside & (levels[level][at_one] == levels[level][at_two])
        for values in (one, two, shared):
            values[equal] += 1 << level
    return order, np.concatenate([[0], shared]) if count else shared


class PositionSets:
    """Classes of suffixes, each with its positions in order."""

    def __init__(self):
        self.parent: dict[int, int] = {}
        self.members: dict[int, list[int]] = {}

    def find(self, position: int) -> int:
        parent = self.parent
        if position not in parent:
            parent[position] = position
            self.members[position] = [position]
            return position
        root = position
        while parent[root] != root:
            root = parent[root]
        while parent[position] != root:
            parent[position], position = root, parent[position]
        return root

    def unite(self, one: int, two: int) -> Iterator[tuple[int, int]]:
        """Join the classes of two positions and name the pairs that become neighbours."""
        one, two = self.find(one), self.find(two)
        if len(self.members[one]) < len(self.members[two]):
            one, two = two, one
        large, small = self.members[one], self.members.pop(two)
        self.parent[two] = one
        before = -1
        for number, position in enumerate(small):
            at = bisect_left(large, position) if position < large[-1] else len(large)
            if at and large[at - 1] != before:
                yield large[at - 1], position
            if at < len(large) and not (number + 1 < len(small) and small[number + 1] < large[at]):
                yield position, large[at]
            large.insert(at, position)
            before = position


def find_runs(words: np.ndarray, first: np.ndarray, least_words: int = LEAST_WORDS,
              least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Rows of text, start, length and period, in this order, for the words of several texts in a row.

    ``first`` holds the number of each text's first word, and the number of all words last.
    """
    least_common, found = _common_from(least_words, least_periods), []
    busy = np.flatnonzero(_busy(words, first, least_common))
    if len(busy):
        counts = np.diff(first)[busy]
        owner = np.repeat(busy, counts)
        begin = np.cumsum(counts) - counts
        picked = np.arange(len(owner)) + np.repeat(first[busy] - begin, counts)
        own = np.unique(words[picked], return_inverse=True)[1]
        order, shared = suffix_order(own, owner)
        edges = np.flatnonzero(shared >= least_common)
        edges = edges[np.argsort(-shared[edges], kind="stable")]
        starts = np.repeat(begin, counts)
        sets, tokens = PositionSets(), own.tolist()
        for one, two, common in zip(order[edges - 1].tolist(), order[edges].tolist(), shared[edges].tolist(), strict=True):
            for left, right in sets.unite(one, two):
                period = right - left
                length = common + period
                if length >= least_words and length >= least_periods * period and (
                        left == starts[left] or tokens[left - 1] != tokens[right - 1]):
                    found.append((owner[left], left - starts[left], length, period))
    rows = np.array(found, dtype=np.int64).reshape(-1, 4)
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def periodic_runs(docs: DataFrame, text_column: str = "text", least_words: int = LEAST_WORDS,
                  least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Find all runs of each whole text and write the text with one period of each.

    A run is a stretch of words with a smallest period, at least ``least_words`` long
    and ``least_periods`` periods long (2 or more), that goes on in neither direction. Words are what
    stands between white space, compared exactly.

    Adds ``runs``, an array of ``start`` (number of a word, from 0), ``length`` and
    ``period``, by start, then period; and ``collapsed``, the words that no run holds
    after its first period, joined by one space. Null and empty texts have no runs
    and collapse to ''. Existing columns of these names are replaced; all others and
    all rows stay.
    """
    kept = docs.drop("runs", "collapsed")
    schema = StructType([*kept.schema.fields, StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables, collapsed = [np.zeros((0, 4), dtype=np.int64)], []
            for part in text_slices(batch.column(text_column)):
                starts, ends, first = part.words()
                found = find_runs(range_hashes(part.byte_sums(), starts, ends), first, least_words, least_periods)
                cuts = np.searchsorted(found[:, 0], np.arange(part.count + 1)).tolist()
                body, bounds = part.data.tobytes(), part.bounds.tolist()
                for i in range(part.count):
                    words = body[bounds[i]:bounds[i + 1]].split()
                    if cuts[i] < cuts[i + 1]:
                        keep = np.ones(len(words), dtype=bool)
                        for _, start, length, period in found[cuts[i]:cuts[i + 1]].tolist():
                            keep[start + period:start + length] = False
                        words = [words[k] for k in np.flatnonzero(keep)]
                    collapsed.append(b" ".join(words))
                tables.append(found + np.array([part.first, 0, 0, 0]))
            rows = np.concatenate(tables)
            offsets = np.searchsorted(rows[:, 0], np.arange(batch.num_rows + 1))
            values = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in (1, 2, 3)], names=RUN.names)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], names=schema.names)

    return kept.mapInArrow(run, schema)
