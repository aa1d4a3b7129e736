"""Exact copies apart from white space, found with counting quotient filters.

Every partition counts the fingerprints of its texts in a quotient filter: the
high bits of a fingerprint (its quotient) say where it belongs, the low bits
(its remainder) are stored in order. Filters of different partitions therefore
merge like sorted lists, without loss. Only fingerprints counted more than once
send their texts on to a comparison byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.stored import stored
from claimwise.llm.text_arrays import text_slices
from claimwise.operators.joins import bounded_broadcast

REMAINDER_BITS = 48
#: Texts whose fingerprints meet in one merge, on average.
MERGED_TOGETHER = 1_000_000
#: Repeated fingerprints are broadcast up to this number of rows (8 bytes each), and joined by a shuffle beyond.
BROADCAST_ROWS = 1_000_000

_WHITE_SPACE = np.array([9, 10, 11, 12, 13, 32], dtype=np.uint8)


@dataclass
class CountingQuotientFilter:
    """Sorted remainders with counts; ``ends[q]`` is where the run of quotient ``first + q`` ends."""

    first: int
    ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray | None = None) -> CountingQuotientFilter:
        if counts is None:
            counts = np.ones(len(fingerprints), dtype=np.int64)
        order = np.argsort(fingerprints, kind="stable")
        ordered = fingerprints[order]
        new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else order
        summed = np.add.reduceat(counts[order], new) if len(new) else counts
        distinct = ordered[new]
        quotients = (distinct >> np.uint64(REMAINDER_BITS)).astype(np.int64)
        first = int(quotients[0]) if len(quotients) else 0
        last = int(quotients[-1]) if len(quotients) else -1
        ends = np.searchsorted(quotients, np.arange(first, last + 1), side="right")
        return cls(first, ends, distinct & np.uint64((1 << REMAINDER_BITS) - 1), summed)

    def fingerprints(self) -> np.ndarray:
        runs = np.diff(self.ends, prepend=0)
        quotients = np.repeat(np.arange(self.first, self.first + len(runs)), runs).astype(np.uint64)
        return (quotients << np.uint64(REMAINDER_BITS)) | self.remainders

    def merged(self, other: CountingQuotientFilter) -> CountingQuotientFilter:
        return CountingQuotientFilter.of(np.concatenate([self.fingerprints(), other.fingerprints()]),
                                         np.concatenate([self.counts, other.counts]))


def _filter_rows(parts: int):
    """Build one filter per partition, and cut it into ranges of quotients to merge with the others'."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = CountingQuotientFilter.of(np.zeros(0, dtype=np.uint64))
        for batch in batches:
            own = own.merged(CountingQuotientFilter.of(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)))
        prints = own.fingerprints()
        part = ((prints >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        cuts = np.searchsorted(part, np.arange(parts + 1))
        full = [p for p in range(parts) if cuts[p] < cuts[p + 1]]
        yield pa.RecordBatch.from_arrays([
            pa.array(full, pa.int32()),
            pa.array([prints[cuts[p]:cuts[p + 1]].tobytes() for p in full], pa.binary()),
            pa.array([own.counts[cuts[p]:cuts[p + 1]].tobytes() for p in full], pa.binary())],
            names=["part", "prints", "counts"])

    return run


def _merge(table: pa.Table) -> pa.Table:
    """Fingerprints that all filters of one range together count more than once."""
    prints = np.frombuffer(b"".join(table["prints"].to_pylist()), dtype=np.uint64)
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), dtype=np.int64)
    merged = CountingQuotientFilter.of(prints, counts)
    return pa.table({"fingerprint": merged.fingerprints()[merged.counts > 1].view(np.int64)})


def repeated_fingerprints(prints: DataFrame, rows: int) -> DataFrame:
    """Values that occur more than once in the only column, a long, of a table with about ``rows`` rows."""
    parts = rows // MERGED_TOGETHER + 1
    filters = prints.mapInArrow(_filter_rows(parts), "part int, prints binary, counts binary")
    return filters.groupBy("part").applyInArrow(_merge, "fingerprint long")


def _normalise(id_type: pa.DataType, with_body: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, digests, bodies = [], [], []
            for part in text_slices(batch.column(1)):
                for begin, end in zip(part.bounds[:-1], part.bounds[1:], strict=True):
                    data = part.data[begin:end]
                    body = data[~np.isin(data, _WHITE_SPACE)].tobytes()
                    points.append(int(np.count_nonzero((data & 0xC0) != 0x80)))
                    digests.append(hashlib.sha256(body).digest())
                    if with_body:
                        bodies.append(body)
            prints = [int.from_bytes(digest[:8], "little", signed=True) for digest in digests]
            columns = [batch.column(0), pa.array(points, pa.int64()), pa.array(prints, pa.int64()),
                       pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(bodies, pa.binary())] * with_body,
                                             names=["id", "points", "fingerprint", "digest", "body"][:4 + with_body])

    return run


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find texts that are equal once white space is taken out, and choose one document of each group.

    Returns one row per input row: the id, ``keep_id`` (of the group's text
    with the most characters, then the smallest id), ``group_size``, ``kept``
    and ``text_sha256`` of the text without white space. A null text counts as
    empty. A null id comes after all others. Rows that repeat the id that stays
    are all marked as kept. Other columns are ignored.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    source = docs.select(F.col(id_column), F.col(text_column))
    schema = f"id {id_type}, points long, fingerprint long, digest binary"
    texts = stored(source.mapInArrow(_normalise(id_type, False), schema), "text-digests")
    repeated = repeated_fingerprints(texts.select("fingerprint"), texts.count())
    repeated = stored(repeated, "repeated-fingerprints")

    # Equal fingerprints are a hint only; grouping by the bytes themselves settles what is equal.
    suspects = source.mapInArrow(_normalise(id_type, True), schema + ", body binary").join(
        bounded_broadcast(repeated, BROADCAST_ROWS), "fingerprint", "left_semi")
    best = F.min(F.struct((-F.col("points")).alias("points"), F.col("id").isNull().alias("missing"), "id"))
    groups = (suspects.groupBy("body").agg(F.first("digest").alias("digest"), F.count(F.lit(1)).alias("group_size"),
                                           best.alias("best"))
              .select("digest", "group_size", F.col("best.id").alias("keep_id"), F.lit(True).alias("grouped")))
    joined = texts.join(groups, "digest", "left")
    keep_id = F.when(F.col("grouped"), F.col("keep_id")).otherwise(F.col("id"))
    return joined.select(F.col("id").alias(id_column), keep_id.alias("keep_id"),
                         F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                         F.col("id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
