"""Long byte strings that occur more than once anywhere in a corpus, from a sparse suffix array.

Sorting every suffix would take many times the room of the texts. Of each
window of ``LENGTH`` bytes only one suffix is sorted: the one that starts at
the window's anchor, the place whose next ``LEAD`` bytes have the smallest
hash. Equal windows have their anchors at the same place, so suffixes of
repeated strings still end up side by side. Sampled splitters divide suffixes
into ranges by their leading bytes, and each range is sorted by itself with a
multikey quicksort over eight bytes at a time. Suffixes with equal leading
bytes always fall into one range, so no match crosses a boundary.

Neighbours are then compared beyond their leading bytes. All windows with one
anchor form a zone. Zones that are equal as a whole are settled at once; where
only the anchors' bytes agree, the windows are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimwise.llm.text_arrays import TextSlice, range_hashes, text_slices, windows
from claimwise.llm.text_blocks import (
    ELSEWHERE,
    aligned,
    ask,
    even_ranges,
    multikey_order,
    opened,
    repeats,
    sampled_ranges,
    text_blocks,
)

LENGTH = 200
LEAD = 32

SAME_ZONE_ELSEWHERE, OTHER_ZONES, FOUND_EARLIER = 1, 2, 4


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from running minima within fixed stretches."""
    places = len(values) - width + 1
    if places <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).reshape(-1)
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(after[:places], before[width - 1:width - 1 + places])


class _Block:
    """A block's texts with the zones of their windows."""

    def __init__(self, batch: pa.RecordBatch):
        self.text: TextSlice = next(text_slices(batch.column(1), slice_bytes=1 << 62))
        self.sums = self.text.byte_sums()
        at = np.arange(max(len(self.text.data) - LEAD + 1, 0))
        ranked = (range_hashes(self.sums, at, at + LEAD) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        lowest = sliding_minimum(ranked, LENGTH - LEAD + 1)
        place, owner = windows(self.text.bounds, LENGTH)
        anchor = (lowest[place] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.ones(len(place), dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
        begins = np.flatnonzero(new)
        self.starts = place[begins]
        self.ends = place[np.append(begins[1:], len(place)) - 1] + 1 if len(place) else self.starts
        zones = range_hashes(self.sums, self.starts, self.ends + LENGTH - 1)
        self.zones, self.example, self.which, self.counts = np.unique(
            zones, return_index=True, return_inverse=True, return_counts=True)
        self.anchors = anchor[begins][self.example]

    def leads(self) -> np.ndarray:
        """The leading bytes of one suffix per distinct zone, as big-endian words that sort like the bytes."""
        spread = self.text.data[self.anchors[:, None] + np.arange(LEAD)]
        return np.ascontiguousarray(spread).view(">u8").astype(np.uint64).reshape(-1, LEAD // 8)

    def open_windows(self, ranges: np.ndarray, answers: list[bytes]):
        """Answers per distinct zone, and the windows to compare one by one with their distinct hashes."""
        told = aligned(self.leads(), ranges, answers)
        asked = self.example[(told & OTHER_ZONES > 0) & (told & FOUND_EARLIER == 0)]
        sizes = self.ends[asked] - self.starts[asked]
        place = np.repeat(self.starts[asked] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        hashes, which, counts = np.unique(range_hashes(self.sums, place, place + LENGTH),
                                          return_inverse=True, return_counts=True)
        return told, place, hashes, which, counts


def compare_zones(leads: np.ndarray, zones: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """For suffixes of one range: is the same zone elsewhere, do other zones share its lead, did a block have it before."""
    order, group = multikey_order(leads)
    inner = np.lexsort((blocks[order], zones[order], group))
    order, group = order[inner], group[inner]
    zone = zones[order]
    new = np.ones(len(zone), dtype=bool)
    new[1:] = (zone[1:] != zone[:-1]) | (group[1:] != group[:-1])
    same = np.cumsum(new) - 1
    kinds = np.bincount(group[new])
    answers = np.zeros(len(zone), dtype=np.uint8)
    answers[order] = ((np.bincount(same)[same] > 1) * SAME_ZONE_ELSEWHERE + (kinds[group] > 1) * OTHER_ZONES
                      + ~new * FOUND_EARLIER)
    return answers


def repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Take out every byte covered by a 200-byte string that also starts at another place of the corpus.

    Returns a row per input row: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes), ``kept`` (the other bytes, which may
    cut a character in two) and ``kept_sha256`` of them. Strings may overlap
    their repetition and never reach across documents. They are judged on the
    input, not on what is left, so every copy of a repeated string goes. A
    null text has no bytes. Ids may be null or repeat. Other columns are ignored.
    """
    blocks = text_blocks(docs, id_column, text_column)

    def suffixes(batch: pa.RecordBatch, _: list) -> tuple[np.ndarray, np.ndarray]:
        block = _Block(batch)
        return block.leads(), block.zones.view(np.int64)

    by_lead, by_hash = sampled_ranges(blocks, suffixes), even_ranges(blocks)

    def open_windows(batch: pa.RecordBatch, answers: list) -> tuple[np.ndarray, np.ndarray]:
        hashes = _Block(batch).open_windows(by_lead, answers[0])[2]
        return hashes[:, None], np.zeros(len(hashes), dtype=np.int64)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                body = opened(batch.column("body")[i].as_py())
                block = _Block(body)
                told, place, hashes, which, counts = block.open_windows(
                    by_lead, batch.column("answers_0")[i].as_py() or [])
                told_windows = aligned(hashes[:, None], by_hash, batch.column("answers_1")[i].as_py() or [])
                single = place[((told_windows & ELSEWHERE > 0) | (counts > 1))[which]]
                whole = ((told & SAME_ZONE_ELSEWHERE > 0) | (block.counts > 1))[block.which]
                steps = np.zeros(len(block.text.data) + 1, dtype=np.int32)
                for starts, ends in ((single, single + LENGTH),
                                     (block.starts[whole], block.ends[whole] + LENGTH - 1)):
                    np.add.at(steps, starts, 1)
                    np.add.at(steps, ends, -1)
                removed = np.cumsum(steps[:-1]) > 0
                spans, kept = [], []
                for begin, end in zip(block.text.bounds[:-1], block.text.bounds[1:], strict=True):
                    own = removed[begin:end]
                    spans.append((int(own.sum()), int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())))
                    kept.append(block.text.data[begin:end][~own].tobytes())
                gone, runs = np.array(spans, dtype=np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays([
                    body.column(0), pa.array(np.diff(block.text.bounds)), pa.array(gone), pa.array(runs),
                    pa.array(kept, pa.binary()),
                    pa.array([hashlib.sha256(data).hexdigest() for data in kept], pa.string())],
                    names=[id_column, "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    asked = ask(ask(blocks, suffixes, compare_zones, by_lead), open_windows, repeats, by_hash)
    id_type = docs.schema[id_column].dataType.simpleString()
    return asked.mapInArrow(finish, f"`{id_column}` {id_type}, n_bytes long, n_removed long, n_spans long, "
                                    "kept binary, kept_sha256 string")
