"""Word windows that an earlier document already holds, found from difference-cover anchors.

The positions 0, 1 and 3 modulo 7 are a difference cover: whatever places of
two documents match, among the next seven positions there is one that both
count as a cover position. Seven-word windows are therefore hashed at cover
positions only, and any match of thirteen words shares one of them. Only
windows around shared anchors are then extended to full length and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimwise.llm.text_arrays import TextSlice, prefix_sums, range_hashes, text_slices, windows
from claimwise.llm.text_blocks import ELSEWHERE, SMALLER_ELSEWHERE, aligned, ask, even_ranges, repeats, text_blocks, opened

PERIOD, COVER = 7, (0, 1, 3)
WINDOW_WORDS = 13
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1
_NO_ID = np.iinfo(np.int64).max


class _Block:
    """Words of a block's documents with the hashes of their anchors and windows."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch.column(0).cast(pa.int64()).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        self.text: TextSlice = next(text_slices(batch.column(1), slice_bytes=1 << 62))
        self.starts, self.ends, self.first = self.text.words()
        self.sums = prefix_sums(range_hashes(self.text.byte_sums(), self.starts, self.ends))

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Places of all anchors; the distinct hashes, which of them each anchor has, and if two documents share it."""
        at, owner = windows(self.first, ANCHOR_WORDS)
        chosen = np.isin((at - self.first[owner]) % PERIOD, COVER)
        at, owner = at[chosen], owner[chosen]
        hashes, which = np.unique(range_hashes(self.sums, at, at + ANCHOR_WORDS), return_inverse=True)
        low, high = np.full(len(hashes), len(self.ids)), np.full(len(hashes), -1)
        np.minimum.at(low, which, owner)
        np.maximum.at(high, which, owner)
        return at, hashes, which, low < high

    def candidates(self, ranges: np.ndarray, answers: list[bytes]):
        """Windows with a shared anchor, their distinct hashes, and the smallest id in the block of each."""
        at, hashes, which, here = self.anchors()
        shared = here | (aligned(hashes[:, None], ranges, answers) & ELSEWHERE > 0)
        marks = np.zeros(len(self.starts) + 1, dtype=np.int64)
        marks[at[shared[which]] + 1] = 1
        marks = np.cumsum(marks)
        place, owner = windows(self.first, WINDOW_WORDS)
        chosen = marks[place + PERIOD] > marks[place]
        place, owner = place[chosen], owner[chosen]
        distinct, which = np.unique(range_hashes(self.sums, place, place + WINDOW_WORDS), return_inverse=True)
        least = np.full(len(distinct), _NO_ID)
        np.minimum.at(least, which, self.ids[owner])
        return place, owner, distinct, which, least


def repeated_words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Take out every word that a thirteen-word window covers which also starts in a document with a smaller id.

    Returns a row per input row: the id, ``n_words``, ``n_removed``,
    ``kept_text`` (the other words, joined by one space) and ``kept_sha256``
    of it. Windows are judged on the input, not on what is left. Ids are whole
    numbers; a null id counts as the largest, and rows with the same id do not
    remove words of one another. A null text has no words. Other columns are ignored.
    """
    blocks = text_blocks(docs, id_column, text_column)
    ranges = even_ranges(blocks)

    def anchors(batch: pa.RecordBatch, _: list) -> tuple[np.ndarray, np.ndarray]:
        hashes = _Block(batch).anchors()[1]
        return hashes[:, None], np.zeros(len(hashes), dtype=np.int64)

    def candidates(batch: pa.RecordBatch, answers: list) -> tuple[np.ndarray, np.ndarray]:
        _, _, distinct, _, least = _Block(batch).candidates(ranges, answers[0])
        return distinct[:, None], least

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                body = opened(batch.column("body")[i].as_py())
                block = _Block(body)
                place, owner, distinct, which, least = block.candidates(
                    ranges, batch.column("answers_0")[i].as_py() or [])
                smaller = aligned(distinct[:, None], ranges, batch.column("answers_1")[i].as_py() or [])
                gone = (smaller & SMALLER_ELSEWHERE > 0)[which] | (least[which] < block.ids[owner])
                steps = np.zeros(len(block.starts) + 1, dtype=np.int64)
                np.add.at(steps, place[gone], 1)
                np.add.at(steps, place[gone] + WINDOW_WORDS, -1)
                removed = np.cumsum(steps[:-1]) > 0
                texts, data = [], block.text.data.tobytes()
                for begin, end in zip(block.first[:-1], block.first[1:], strict=True):
                    kept = np.flatnonzero(~removed[begin:end]) + begin
                    texts.append(b" ".join([data[a:b] for a, b in zip(
                        block.starts[kept].tolist(), block.ends[kept].tolist(), strict=True)]))
                sums = np.concatenate([[0], np.cumsum(removed)])
                yield pa.RecordBatch.from_arrays([
                    body.column(0).cast(pa.int64()), pa.array(np.diff(block.first)),
                    pa.array(np.diff(sums[block.first])), pa.array(texts, pa.binary()).cast(pa.string()),
                    pa.array([hashlib.sha256(text).hexdigest() for text in texts], pa.string())],
                    names=[id_column, "n_words", "n_removed", "kept_text", "kept_sha256"])

    asked = ask(ask(blocks, anchors, repeats, ranges), candidates, repeats, ranges)
    return asked.mapInArrow(
        finish, f"`{id_column}` long, n_words long, n_removed long, kept_text string, kept_sha256 string")
