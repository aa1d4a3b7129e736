"""Benchmark passages inside training texts, found with spaced seeds.

A seed is a fixed mask over a few neighbouring words: it hashes the words it
selects and ignores the others, so a passage with some words replaced still
shares hashes with the original. Every shared hash lines a benchmark item up
with a place in a document; the words around it are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from claimwise.llm.text_arrays import BASE, mix, range_hashes, text_slices

#: A leak covers this many words of an item (or all of a shorter one) ...
LEAST_WORDS = 13
#: ... of which this share is equal.
LEAST_EQUAL = 0.8
#: Masks over eight words for items that long; each selects five. The first tolerates no replacement among its words,
#: but any after them.
SEEDS = ("11111000", "11101001", "11010011", "10110101", "11001101")
#: Benchmark text searched for in one pass over the documents; larger benchmarks take several passes.
BYTES_PER_PASS = 32 << 20


def _word_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First text, hashes of all lower-case words, and the index of each text's first word, slice by slice."""
    for part in text_slices(column):
        part = part.lowered()
        starts, ends, first = part.words()
        yield part.first, range_hashes(part.byte_sums(), starts, ends), first


def item_seeds(words: int) -> tuple[str, ...]:
    """Masks that find an item of this many words, whichever words are replaced, as long as it still is a leak.

    A short item is cut into two blocks more than it may have replaced words. At least
    two blocks then stay whole, and there is a mask for every two.
    """
    if words >= LEAST_WORDS:
        return SEEDS
    blocks = words - least_equal(words) + 2
    if blocks == 2:
        return ("1" * words,)
    block = [i * blocks // words for i in range(words)]
    return tuple("".join("01"[b in chosen] for b in block) for chosen in combinations(range(blocks), 2))


def least_equal(words: int) -> int:
    """Equal words that a stretch of this many needs to be a leak."""
    return -int(-LEAST_EQUAL * words // 1)


def _seed_hashes(words: np.ndarray, seed: str) -> np.ndarray:
    """Hash of the selected words at every place where the whole mask fits."""
    places = max(len(words) - len(seed) + 1, 0)
    total = np.full(places, int(f"1{seed}", 2), dtype=np.uint64)
    for i, used in enumerate(seed):
        if used == "1":
            total = total * np.uint64(BASE) + words[i:i + places]
    return mix(total)


@dataclass
class BenchmarkIndex:
    """Words of all items one after another, and every seed hash with the places it comes from, sorted."""

    words: np.ndarray
    first: np.ndarray
    seeds: list[str]
    hashes: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> BenchmarkIndex:
        parts = list(_word_hashes(pa.array(texts, pa.string())))
        words = np.concatenate([part[1] for part in parts] or [np.zeros(0, np.uint64)])
        first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(part[2]) for part in parts] or [[]]))])
        first = first.astype(np.int64)
        lengths = np.diff(first)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        of_seed: dict[str, list[int]] = {}
        for length in np.unique(np.minimum(lengths[lengths > 0], LEAST_WORDS)).tolist():
            for seed in item_seeds(length):
                of_seed.setdefault(seed, []).append(length)
        hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for seed, sizes in of_seed.items():
            own = _seed_hashes(words, seed)
            inside = np.flatnonzero((owner[:len(own)] == owner[len(words) - len(own):])
                                    & np.isin(np.minimum(lengths, LEAST_WORDS), sizes)[owner[:len(own)]])
            hashes.append(own[inside])
            places.append(inside)
        all_hashes, all_places = np.concatenate(hashes), np.concatenate(places)
        order = np.argsort(all_hashes, kind="stable")
        return cls(words, first, list(of_seed), all_hashes[order], all_places[order])

    def matches(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Document, item, equal words and first document word of each lined-up stretch that is a leak."""
        if not len(self.hashes):
            return
        found = []
        for seed in self.seeds:
            own = _seed_hashes(words, seed)
            low = np.searchsorted(self.hashes, own)
            hit = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == own)
            counts = np.searchsorted(self.hashes, own[hit], side="right") - low[hit]
            at = np.repeat(low[hit], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            found.append(np.stack([np.repeat(hit, counts), self.places[at]], axis=1))
        pairs = np.concatenate(found)
        document = np.searchsorted(first, pairs[:, 0], side="right") - 1
        item = np.searchsorted(self.first, pairs[:, 1], side="right") - 1
        aligned = np.unique(np.stack([document, item, pairs[:, 0] - pairs[:, 1]], axis=1), axis=0)
        # An item that tolerates no replacement is equal wherever it is found; its first place will do.
        again = np.zeros(len(aligned), dtype=bool)
        again[1:] = (aligned[1:, :2] == aligned[:-1, :2]).all(axis=1)
        length = np.diff(self.first)[aligned[:, 1]]
        strict = np.array([least_equal(n) == n for n in range(LEAST_WORDS + 1)])[np.minimum(length, LEAST_WORDS)]
        for doc, own, shift in aligned[~(again & strict)]:
            begin = max(self.first[own], first[doc] - shift)
            end = min(self.first[own + 1], first[doc + 1] - shift)
            need = min(LEAST_WORDS, int(self.first[own + 1] - self.first[own]))
            if end - begin < need:
                continue
            sums = np.concatenate([[0], np.cumsum(self.words[begin:end] == words[begin + shift:end + shift])])
            if (sums[need:] - sums[:-need]).max() >= least_equal(need):
                yield int(doc), int(own), int(sums[-1]), int(begin + shift - first[doc])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", item_text_column: str = "text",
                    least_item_words: int = 1, bytes_per_pass: int = BYTES_PER_PASS) -> DataFrame:
    """Documents that hold a passage of the benchmark, also with some words replaced.

    Returns a row per document and item: both ids, ``equal_words`` of the best
    alignment, ``item_words``, and ``first_word``, where that alignment begins
    in the document. Words are compared in lower case. An item counts as found
    when 13 words in a row, or all of a shorter item, agree in at least 80 %.
    A phrase of a few words stands in many texts by chance, so callers that drop
    documents may leave items below ``least_item_words`` out. Null texts hold and
    find nothing, as does an empty benchmark. Other columns are ignored.
    """
    id_field, item_field = docs.schema[id_column], benchmark.schema[item_column]
    words = F.size(F.filter(F.split(item_text_column, r"[\x20\x09-\x0D]+"), lambda word: word != ""))
    items = benchmark.where(words >= least_item_words).select(item_column, item_text_column)
    size = items.agg(F.sum(F.octet_length(item_text_column))).first()[0] or 0
    passes = size // bytes_per_pass + 1
    schema = StructType([StructField(id_column, id_field.dataType), StructField("_item", item_field.dataType),
                         *[StructField(name, LongType()) for name in ("equal_words", "item_words", "first_word")]])
    source, result = docs.select(id_column, text_column), None
    for number in range(passes):
        part = items if passes == 1 else items.where(
            F.pmod(F.xxhash64(item_text_column), F.lit(passes)) == number)
        rows = part.orderBy(item_column, item_text_column).collect()  # about bytes_per_pass of text
        index, names = BenchmarkIndex.of([row[1] for row in rows]), [row[0] for row in rows]
        found = source.mapInArrow(_search(index, names, to_arrow_type(item_field.dataType)), schema)
        result = found if result is None else result.unionAll(found)
    return result.withColumnRenamed("_item", item_column if item_column != id_column else "benchmark_id")


def _search(index: BenchmarkIndex, names: list, name_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for start, words, first in _word_hashes(batch.column(1)):
                best: dict[tuple[int, int], tuple[int, int]] = {}
                for doc, item, equal, at in index.matches(words, first):
                    best[doc, item] = max(best.get((doc, item), (0, 0)), (equal, -at))
                rows += [(start + doc, item, equal, -at) for (doc, item), (equal, at) in best.items()]
            doc, item, equal, at = np.array(rows, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(doc)), pa.array([names[i] for i in item], name_type),
                pa.array(equal), pa.array(np.diff(index.first)[item]), pa.array(at)],
                names=[batch.schema.names[0], "_item", "equal_words", "item_words", "first_word"])

    return run
