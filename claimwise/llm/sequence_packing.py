"""Token sequences of one length, filled with whole documents by best-two-fit.

A sequence takes the longest document left and then, again and again, the
longest one that still fits. If a gap stays, the smallest document of the
sequence makes way for two unpacked ones that fill the wider gap more tightly.

What a sequence takes depends only on which lengths are left, not on which
documents have them. So the plan is made from the number of documents of each
length, and a pattern of lengths is repeated until one of them runs out. Every
pattern uses some length up or leaves less of it than the pattern took, which
bounds the plan by the capacity, whatever the size of the corpus. Documents then
look up their sequence by their length and their number among those of that length.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from claimwise.llm.stored import stored

CAPACITY = 4096
#: Words whose ids a worker remembers; it starts afresh beyond that.
REMEMBERED_WORDS = 800_000
#: Texts whose distinct words are looked up together.
GROUP_BYTES = 1 << 22
#: ASCII signs, digits and letters, and composed Latin letters.
_LATIN = "".join(map(chr, (*range(0x21, 0x7F), *range(0xC0, 0x100))))
#: A document's number among those of its length stays below this.
_MOST_ALIKE = 1 << 40


class WordEncoder:
    """Ids of texts under a tokenizer that drops white space, so that white space always parts what is encoded.

    Each distinct word is encoded once and then remembered. If the tokenizer has a pattern for the parts of
    words, words of Latin letters, digits and ASCII signs, which most are, are put together from their parts:
    far fewer parts than words are distinct, and they need neither normalising nor splitting.
    """

    def __init__(self, tokenizer_file: bytes):
        self.tokenizer = _plain(Tokenizer.from_buffer(tokenizer_file))
        self.known: dict[str, bytes] = {}
        settings = json.loads(tokenizer_file)
        steps = settings["pre_tokenizer"].get("pretokenizers", [settings["pre_tokenizer"]])
        self.parts = _parts_pattern(steps[0])
        normal = self.tokenizer.normalizer.normalize_str(_LATIN) if self.tokenizer.normalizer else _LATIN
        if normal not in (_LATIN, _LATIN.lower()):
            self.parts = None
        if self.parts:
            self.lower = normal != _LATIN
            rest = {"type": "Sequence", "pretokenizers": steps[1:]} if steps[1:] else None
            self.part_tokenizer = _plain(Tokenizer.from_str(json.dumps(
                settings | {"normalizer": None, "pre_tokenizer": rest, "added_tokens": []})))
            added = "".join(token["content"][0] for token in settings["added_tokens"])  # may begin a special string
            simple = sorted(set(_LATIN) - set(added.lower() + added.upper()))
            self.is_simple = re.compile(f"[{re.escape(''.join(simple))}]+").fullmatch

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        ids = pa.array(self._words(words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
        _, ends, joined = ids.buffers()
        first = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        cuts = np.frombuffer(ends, dtype=np.int64)[first].tolist()
        joined = memoryview(joined or b"")
        return (bytes(joined[start:end]) for start, end in pairwise(cuts))

    def _words(self, words: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = set(words).difference(self.known)
        if self.parts:
            simple = list(filter(self.is_simple, new))
            new.difference_update(simple)
            self._put_together(simple)
        _remember(self.known, self.tokenizer, list(new))
        return list(map(self.known.__getitem__, words))

    def _put_together(self, words: list[str]) -> None:
        """Remember words by the ids of their parts, which are the same alone as within a word."""
        split = [self.parts(word.lower() if self.lower else word) for word in words]
        _remember(self.known, self.part_tokenizer, list(set().union(*split).difference(self.known)))
        self.known.update([(word, self.known[own[0]] if len(own) == 1 else b"".join(map(self.known.__getitem__, own)))
                           for word, own in zip(words, split, strict=True)])


def _parts_pattern(step: dict) -> Callable[[str], list[str]] | None:
    """Splits words of ``_LATIN`` as ``step`` does, if it keeps what a pattern of letters and digits finds."""
    pattern = step.get("pattern", {}).get("Regex")
    if not pattern or not step["invert"] or step["behavior"] != "Removed":
        return None
    for named, latin in ((r"\p{L}", "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"), (r"\p{N}", "0-9")):
        if named in re.sub(r"\[[^\]]*\]", "", pattern):  # the ranges stand for it in brackets only
            return None
        pattern = pattern.replace(named, latin)
    return None if r"\p" in pattern else re.compile(pattern).findall


def _remember(known: dict[str, bytes], tokenizer: Tokenizer, new: list[str]) -> None:
    if new:
        found = tokenizer.encode_batch_fast(new, add_special_tokens=False)
        known.update((text, array("I", own.ids).tobytes()) for text, own in zip(new, found, strict=True))


def _groups(texts: pa.Array) -> Iterator[pa.Array]:
    """Successive texts, about ``GROUP_BYTES`` at a time."""
    until = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(until // GROUP_BYTES)) + 1).tolist(), len(texts)]
    return (texts.slice(start, end - start) for start, end in pairwise(cuts))


def _plain(tokenizer: Tokenizer) -> Tokenizer:
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: bytes) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task already; more threads only wait for each other
    return WordEncoder(tokenizer_file)


def _longest_upto(left: np.ndarray) -> np.ndarray:
    """For every length, the longest one up to it of which something is left (0: none)."""
    return np.maximum.accumulate(np.where(left > 0, np.arange(len(left)), 0))


def _pattern(left: np.ndarray) -> np.ndarray:
    """How many documents of each length the next sequence takes."""
    left, used = left.copy(), np.zeros_like(left)
    gap, upto = len(left) - 1, _longest_upto(left)
    while gap and (length := int(upto[gap])):
        count = min(gap // length, int(left[length]))
        used[length] += count
        left[length] -= count
        gap -= count * length
        upto[length:] = np.where(upto[length:] == length, upto[length - 1] if not left[length] else length, upto[length:])
    while gap:
        smallest = int(np.flatnonzero(used)[0])
        room, upto = gap + smallest, _longest_upto(left)
        first = np.flatnonzero(left[:room])
        second = upto[room - first]
        same = (second == first) & (left[first] < 2)
        second[same] = upto[first[same] - 1]
        together = np.where(second > 0, first + second, 0)
        if not len(first) or together.max() <= smallest:
            break
        best = int(np.argmax(together))
        for length, change in ((smallest, -1), (int(first[best]), 1), (int(second[best]), 1)):
            used[length] += change
            left[length] -= change
        gap = room - int(together[best])
    return used


@dataclass
class PackingPlan:
    """Places of documents, by length and number among those of that length.

    Entry ``i`` serves the numbers of its length from ``start[i]`` on. They fill
    ``each[i]`` places, from ``offset[i]`` on, in every sequence from ``sequence[i]`` on.
    """

    length: np.ndarray
    start: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    @classmethod
    def of(cls, counts: np.ndarray) -> PackingPlan:
        """Plan for ``counts[n]`` documents of each length ``n``; the last length is the capacity."""
        left, given = counts.astype(np.int64), np.zeros(len(counts), dtype=np.int64)
        rows, sequences = [], 0
        while left.any():
            used = _pattern(left)
            lengths = np.flatnonzero(used)[::-1]
            each = used[lengths]
            times = int((left[lengths] // each).min())
            size = lengths * each
            rows.append(np.stack([lengths, given[lengths], each, np.full(len(lengths), sequences),
                                  np.cumsum(size) - size]))
            given[lengths] += each * times
            left[lengths] -= each * times
            sequences += times
        table = np.concatenate(rows, axis=1) if rows else np.zeros((5, 0), dtype=np.int64)
        return cls(*table[:, np.lexsort((table[1], table[0]))], sequences)

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of documents."""
        at = np.searchsorted(self.length * _MOST_ALIKE + self.start, length * _MOST_ALIKE + number, side="right") - 1
        later = number - self.start[at]
        return self.sequence[at] + later // self.each[at], self.offset[at] + later % self.each[at] * length


def _pieces(docs: DataFrame, tokenizer_file: bytes, end_id: int, capacity: int, id_column: str,
            text_column: str) -> DataFrame:
    """Stored pieces with their ids, numbered within each length and task."""
    fields = [docs.schema[id_column], StructField("piece", IntegerType()), StructField("start", LongType()),
              StructField("length", LongType()), StructField("token_ids", BinaryType()),
              StructField("_task", IntegerType()), StructField("_number", LongType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(tokenizer_file), TaskContext.get().partitionId()
        seen, end, step = [0] * (capacity + 1), np.array([end_id], dtype="<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows, ids = [], []
            encoded = chain.from_iterable(map(encoder.encode, _groups(batch.column(1))))
            for row, own in enumerate(encoded):
                own += end
                for piece, at in enumerate(range(0, len(own), step)):
                    length = min(len(own) - at, step) // 4
                    rows.append((row, piece, at // 4, length, seen[length]))
                    ids.append(own[at:at + step])
                    seen[length] += 1
            row, piece, start, length, number = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                 pa.array(ids, pa.binary()), pa.array([task] * len(row), pa.int32()), pa.array(number)],
                names=[field.name for field in fields])

    found = docs.select(id_column, text_column).mapInArrow(run, StructType(fields))
    return stored(found.withColumn("ids_crc32", F.crc32("token_ids")), "token-pieces")


def pack_sequences(docs: DataFrame, tokenizer_file: bytes, end_id: int, capacity: int = CAPACITY,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise whole texts, close each with ``end_id``, and pack them into sequences of at most ``capacity`` ids.

    ``tokenizer_file`` is the content of a ``tokenizers`` JSON file whose
    splitting drops white space. Only a document longer than the capacity is cut,
    into pieces of that length and a rest.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``token_ids`` (packed little-endian unsigned
    32-bit integers), their ``ids_crc32``, ``sequence_id``, and ``offset`` in the
    sequence. Null and empty texts have the end id alone. Ids may be null or
    repeat. Other columns are ignored; an empty table gives no rows.
    """
    pieces = _pieces(docs, tokenizer_file, end_id, capacity, id_column, text_column)
    per_task = pieces.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("_count"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in per_task.groupBy("length").agg(F.sum("_count").alias("count")).collect():  # a row per length
        counts[row["length"]] = row["count"]
    plan = PackingPlan.of(counts)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.places(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    first = per_task.select("length", "_task", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_first"))
    placed = pieces.join(first, ["length", "_task"]).withColumn("_place", place("length", F.col("_first") + F.col("_number")))
    return placed.select(id_column, "piece", "start", "length", "token_ids", "ids_crc32", "_place.sequence_id",
                         "_place.offset")


def packed_ids(pieces: DataFrame) -> DataFrame:
    """One row per sequence: ``sequence_id`` and the ids of its pieces in order, ready for a training loader."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))  # at most ``capacity`` pieces
    return pieces.groupBy("sequence_id").agg(F.aggregate(
        ordered, F.lit(b""), lambda done, piece: F.concat(done, piece["token_ids"])).alias("token_ids"))
