"""Fill-in-the-middle training examples: a text's middle moves to its end, behind marks.

Cuts lie between units: a word with the white space before it, or the white space
at the end of a text. To find a cut, units must be counted from the start of
the text. A rolling hash cuts every text into chunks where its content says so, so
passages that many documents share fall into equal chunks. Each distinct chunk is
summarised once per worker, in a table looked up by the chunk's whole content; the
summaries' counts add up to the place of a cut, and only the chunk that holds it
is read again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from claimwise.llm.text_arrays import TextSlice, range_hashes, text_slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Bytes that decide whether a chunk ends after them, and the chunks' mean length.
ROLLING_BYTES = 16
CHUNK_BYTES = 512
#: Bytes of chunks whose summaries a worker remembers; it starts afresh beyond that. Longer chunks are not kept.
REMEMBERED_BYTES = 64 << 20
LONGEST_REMEMBERED = 16 * CHUNK_BYTES

_SPACE = frozenset(b" \t\n\v\f\r")


def chunk_cuts(part: TextSlice) -> np.ndarray:
    """Where chunks end inside the slice, at the ends of texts too; never within a character."""
    at = np.arange(ROLLING_BYTES, len(part.data))
    hashes = range_hashes(part.byte_sums(), at - ROLLING_BYTES, at)
    found = at[(hashes & np.uint64(CHUNK_BYTES - 1) == 0) & (part.data[at] & 0xC0 != 0x80)]
    return np.union1d(found, part.bounds[1:])


@dataclass(frozen=True, slots=True)
class Summary:
    """Words and characters of a chunk, and whether it begins or ends inside a word."""

    words: int
    chars: int
    opens: bool
    closes: bool

    @classmethod
    def of(cls, chunk: bytes) -> Summary:
        return cls(len(chunk.split()), len(chunk.decode()), chunk[0] not in _SPACE, chunk[-1] not in _SPACE)


class Summaries:
    """Summaries of chunks by their content."""

    def __init__(self):
        self.known: dict[bytes, Summary] = {}
        self.remembered = 0

    def of(self, chunk: bytes) -> Summary:
        found = self.known.get(chunk)
        if found is None:
            found = Summary.of(chunk)
            if len(chunk) <= LONGEST_REMEMBERED:
                if self.remembered > REMEMBERED_BYTES:
                    self.known.clear()
                    self.remembered = 0
                self.known[chunk] = found
                self.remembered += len(chunk)
        return found


def word_end(chunk: bytes, number: int) -> int:
    """Where the word with this number, from 1, ends in a chunk."""
    rest = chunk.split(None, number)[number:]
    return len(chunk[:len(chunk) - len(rest[0])].rstrip()) if rest else len(chunk.rstrip())


class ChunkedText:
    """Finds the ends of a text's units from the summaries of its chunks."""

    def __init__(self, chunks: list[bytes], summaries: Summaries):
        self.chunks, self.parts = chunks, [summaries.of(chunk) for chunk in chunks]
        #: Words that have ended by the end of each chunk; one that the next chunk goes on with has not.
        self.ended, total = [], 0
        for at, part in enumerate(self.parts):
            goes_on = part.closes and at + 1 < len(chunks) and self.parts[at + 1].opens
            total += part.words - goes_on
            self.ended.append(total)
        self.units = total + (bool(chunks) and not self.parts[-1].closes)

    def end_of(self, unit: int) -> tuple[int, int]:
        """Bytes and characters up to the end of the unit with this number; none for 0."""
        size = chars = before = 0
        if unit == 0:
            return 0, 0
        for chunk, part, ended in zip(self.chunks, self.parts, self.ended, strict=True):
            if unit <= ended:
                end = word_end(chunk, unit - before)
                return size + end, chars + len(chunk[:end].decode())
            size, chars, before = size + len(chunk), chars + part.chars, ended
        return size, chars


def draws(seed: int, key: object) -> list[int]:
    """Four numbers of 32 bits that depend on nothing but the seed and the key."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


COLUMNS = [StructField("units", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()),
           StructField("middle_chars", LongType()), StructField("output", StringType())]


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 42,
                   changed_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Cut about ``changed_percent`` of the texts into prefix, middle and suffix, and move the middle to the end.

    The seed and a document's id alone decide its cuts and its ``form``: ``psm``
    (prefix, suffix, middle), ``spm`` (suffix, prefix, middle), or ``plain``, the
    text as it is. Texts that are null, empty or hold one of the marks stay plain.
    Rows with equal ids are cut by the same draws; a null id draws like an empty one.

    Adds ``units``, ``form``, ``prefix_chars``, ``middle_chars`` (both null for
    plain texts) and ``output``; existing columns of these names are replaced,
    all others and all rows stay.
    """
    kept = docs.drop(*[field.name for field in COLUMNS])
    schema = StructType([*kept.schema.fields, *COLUMNS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = Summaries()
        for batch in batches:
            keys, rows = batch.column(id_column).to_pylist(), []
            for part in text_slices(batch.column(text_column)):
                body, cuts = part.data.tobytes(), chunk_cuts(part).tolist()
                start = at = 0
                for i, end in enumerate(part.bounds[1:].tolist()):
                    chunks, begin = [], start
                    while at < len(cuts) and cuts[at] <= end:
                        if cuts[at] > begin:
                            chunks.append(body[begin:cuts[at]])
                            begin = cuts[at]
                        at += 1
                    rows.append(_transformed(body[start:end], ChunkedText(chunks, summaries),
                                             draws(seed, keys[part.first + i]), changed_percent, suffix_first_percent))
                    start = end
            added = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(
                [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=schema.names)

    return kept.mapInArrow(run, schema)


def _transformed(text: bytes, chunked: ChunkedText, drawn: list[int], changed_percent: int,
                 suffix_first_percent: int) -> tuple[int, str, int | None, int | None, str]:
    units = chunked.units
    if not text or drawn[2] % 100 >= changed_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return units, "plain", None, None, text.decode()
    (one, one_chars), (two, two_chars) = map(chunked.end_of, sorted(draw % (units + 1) for draw in drawn[:2]))
    prefix, middle, suffix = PREFIX + text[:one], MIDDLE + text[one:two], SUFFIX + text[two:]
    suffix_first = drawn[3] % 100 < suffix_first_percent
    output = suffix + prefix + middle if suffix_first else prefix + suffix + middle
    return units, "spm" if suffix_first else "psm", one_chars, two_chars - one_chars, output.decode()


def restored(output: str | Column = "output", form: str | Column = "form") -> Column:
    """The original text, from a transformed one and its form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "<[PSM]>", -1)  # nothing stands before the first mark
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])))
