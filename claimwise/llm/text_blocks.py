"""Questions that every part of a corpus asks about its hashes, answered where equal hashes meet.

To find what repeats somewhere in a large corpus, all places with an equal hash
have to meet. One row per hash would cost several times the size of the texts,
so documents are packed into blocks first: a block asks about all its hashes at
once, in one row of packed numbers for each range of hashes, and gets one byte
per hash back. What a block holds many times it asks only once, which keeps
ranges even when one passage fills a third of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.stored import stored

BLOCK_BYTES = 2 << 20
#: Text per range of hashes; fixes how many hashes meet in one task, whatever the size of the corpus.
TEXT_PER_RANGE = 24 << 20

#: A block's ids and texts, and earlier answers, to rows of 64-bit words (one row per question) and a value for each.
Question = Callable[[pa.RecordBatch, list[np.ndarray]], tuple[np.ndarray, np.ndarray]]
#: Words, values and block numbers of one range, to a byte for each.
Resolver = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def text_blocks(docs: DataFrame, id_column: str, text_column: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pack ids and texts into stored blocks of about ``block_bytes``; a longer text has a block of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = pa.ipc.IpcWriteOptions(compression="zstd")
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.array([len(x) for x in batch.column(1).cast(pa.binary()).fill_null(b"").to_pylist()])
            total, first = np.cumsum(sizes), 0
            while first < len(sizes):
                done = total[first] - sizes[first]
                last = max(int(np.searchsorted(total, done + block_bytes, side="right")), first + 1)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=squeeze) as writer:
                    writer.write_batch(batch.slice(first, last - first))
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([int(total[last - 1] - done)]),
                                                  pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                                 names=["block", "n_bytes", "body"])
                number, first = number + 1, last

    source = docs.select(F.col(id_column), F.col(text_column))
    return stored(source.mapInArrow(run, "block long, n_bytes long, body binary"), "text-blocks")


def opened(body: bytes) -> pa.RecordBatch:
    with pa.ipc.open_stream(body) as reader:
        return reader.read_all().combine_chunks().to_batches()[0]


def even_ranges(blocks: DataFrame) -> np.ndarray:
    """Where ranges of evenly spread hashes begin, after the first; their number follows the size of the corpus."""
    size = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    count = size // TEXT_PER_RANGE + 1
    return np.array([(i << 64) // count for i in range(1, count)], dtype=np.uint64)


def sampled_ranges(blocks: DataFrame, question: Question, per_range: int = 200) -> np.ndarray:
    """Where ranges begin that hold about equally many first words, from a bounded sample of whole blocks."""
    count = len(even_ranges(blocks)) + 1
    size = blocks.count()
    share = min(1.0, max(8, count // 4) / max(size, 1))
    picked = blocks.where(F.pmod(F.xxhash64("block"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body in batch.column(0):
                first = np.sort(question(opened(body.as_py()), [])[0][:, 0])
                kept = first[::max(len(first) // (4 * per_range), 1)]
                yield pa.RecordBatch.from_arrays([pa.array(kept.view(np.int64))], names=["word"])

    words = np.sort(picked.select("body").mapInArrow(run, "word long").toPandas()["word"].to_numpy(
        dtype=np.int64).view(np.uint64))
    return np.unique(words[np.arange(1, count) * len(words) // count]) if len(words) else words


def _ordered(words: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    part = np.searchsorted(ranges, words[:, 0], side="right")
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(len(ranges) + 2))


def aligned(words: np.ndarray, ranges: np.ndarray, answers: list[bytes]) -> np.ndarray:
    """One answer per question of a block, in the order in which it asked them."""
    result = np.zeros(len(words), dtype=np.uint8)
    result[_ordered(words, ranges)[0]] = np.frombuffer(b"".join(answers), dtype=np.uint8)
    return result


def ask(blocks: DataFrame, question: Question, resolve: Resolver, ranges: np.ndarray) -> DataFrame:
    """Add the answers to each block's questions as the next column ``answers_<n>``."""
    earlier = [name for name in blocks.columns if name.startswith("answers_")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                words, values = question(opened(batch.column("body")[i].as_py()),
                                         [batch.column(name)[i].as_py() or [] for name in earlier])
                order, cuts = _ordered(words, ranges)
                full = np.flatnonzero(np.diff(cuts))
                words, values = words[order], values[order]
                yield pa.RecordBatch.from_arrays([
                    pa.array(full, pa.int32()), pa.array([batch.column("block")[i].as_py()] * len(full), pa.int64()),
                    pa.array([words[cuts[p]:cuts[p + 1]].tobytes() for p in full], pa.binary()),
                    pa.array([values[cuts[p]:cuts[p + 1]].tobytes() for p in full], pa.binary()),
                    pa.array([words.shape[1]] * len(full), pa.int32())],
                    names=["part", "block", "words", "vals", "width"])

    def meet(table: pa.Table) -> pa.Table:
        width = table["width"][0].as_py()
        words = np.frombuffer(b"".join(table["words"].to_pylist()), dtype=np.uint64).reshape(-1, width)
        values = np.frombuffer(b"".join(table["vals"].to_pylist()), dtype=np.int64)
        counts = np.array([len(x) // 8 // width for x in table["words"].to_pylist()])
        numbers = table["block"].to_numpy()
        answers = resolve(words, values, np.repeat(numbers, counts)).astype(np.uint8)
        ends = np.cumsum(counts)
        return pa.table({"part": table["part"], "block": table["block"], "answers": pa.array(
            [answers[e - n:e].tobytes() for n, e in zip(counts, ends, strict=True)], pa.binary())})

    asked = blocks.mapInArrow(run, "part int, block long, words binary, vals binary, width int")
    found = asked.groupBy("part").applyInArrow(meet, "part int, block long, answers binary")
    answers = stored(found.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "answers"))).alias("own"))
                     .select("block", F.col("own.answers").alias(f"answers_{len(earlier)}")), "answers")
    return blocks.join(answers.hint("shuffle_hash"), "block", "left")  # answers grow with the corpus


def multikey_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows by their first word, then only rows that still tie by the next, and so on.

    Returns the order and, for each place in it, the number of its group of equal rows.
    """
    order = np.argsort(words[:, 0], kind="stable")
    group = _groups(words[order, 0])
    for column in range(1, words.shape[1]):
        tied = np.flatnonzero(np.bincount(group)[group] > 1) if len(group) else group
        if not len(tied):
            break
        inner = np.lexsort((words[order[tied], column], group[tied]))
        order[tied] = order[tied][inner]
        new = np.concatenate([[True], group[1:] != group[:-1]])
        new[1:] |= words[order[1:], column] != words[order[:-1], column]
        group = np.cumsum(new) - 1
    return order, group


def _groups(ordered: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]])[:len(ordered)]).astype(np.int64)


ELSEWHERE, SMALLER_ELSEWHERE = 1, 2


def repeats(words: np.ndarray, values: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Whether another block asks the same, and whether one does with a smaller value; blocks ask each thing once."""
    order, group = multikey_order(words)
    least = np.full(int(group[-1]) + 1 if len(group) else 0, np.iinfo(np.int64).max)
    np.minimum.at(least, group, values[order])
    answers = np.zeros(len(words), dtype=np.uint8)
    answers[order] = (np.bincount(group)[group] > 1) * ELSEWHERE + (values[order] > least[group]) * SMALLER_ELSEWHERE
    return answers
